"""Coverage-audit jobs over a folder of landed tables.

Each function takes a session and the folder holding ``<table>.parquet``
files and returns a DataFrame.  ``coverage_audit`` and
``chart_download_report`` are whole jobs: they also write their tables to the
session's shared output folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.text import extension, first_dot_stem, last_dot_stem
from cadenza.operators import coverage as cov
from cadenza.sources.csv import write_table_csv
from cadenza.sources.folders import list_files
from cadenza.sources.outputs import materialize, run_dir
from cadenza.sources.tables import Tables

# First and last chart year of the study.
FIRST_YEAR, LAST_YEAR = 1960, 2023


# Expected results as DuckDB SQL over views named after the tables, used by the tests.
_SLOTS_CTE = """
WITH slots AS (
    SELECT DISTINCT chart, year, position, country, genre,
           replace(coalesce(song, 'nan') || '-' || coalesce(artist, 'nan'), ' ', '') AS song_key
    FROM chart_entries
), stems AS (
    SELECT DISTINCT split_part(filename, '.', 1) AS stem FROM files WHERE folder = 'downloaded_audios'
), missing AS (
    SELECT * FROM slots s WHERE NOT EXISTS (SELECT 1 FROM stems WHERE stems.stem = s.song_key)
), chart_rows AS (
    SELECT DISTINCT * FROM chart_entries
), matched AS (
    SELECT d.filename, r.chart, r.year, r.position, r.song_key
    FROM (SELECT filename, split_part(filename, '.', 1) AS stem FROM files WHERE folder = 'downloaded_audios') d
    JOIN (SELECT chart, year, position,
                 replace(coalesce(song, 'nan') || '-' || coalesce(artist, 'nan'), ' ', '') AS song_key
          FROM chart_rows) r
      ON d.stem = r.song_key
)
"""
COVERAGE_AUDIT_SQL = _SLOTS_CTE + "SELECT * FROM missing"
MISSING_PER_YEAR_SQL = _SLOTS_CTE + "SELECT year, count(*) AS missing FROM missing GROUP BY year"
MISSING_PER_POSITION_SQL = _SLOTS_CTE + """
SELECT position, count(*) AS missing FROM missing WHERE position BETWEEN 1 AND 10 GROUP BY position"""
MISSING_BY_COUNTRY_GENRE_SQL = _SLOTS_CTE + """
SELECT country, genre, count(*) AS missing FROM missing GROUP BY country, genre"""
COVERAGE_AUDIT_LAST_DOT_SQL = r"""
WITH slots AS (
    SELECT DISTINCT chart, year, position, country, genre,
           replace(coalesce(song, 'nan') || '-' || coalesce(artist, 'nan'), ' ', '') AS song_key
    FROM chart_entries
), stems AS (
    SELECT DISTINCT CASE WHEN regexp_matches(filename, '^\.*[^.].*\.[^.]*$')
                         THEN regexp_extract(filename, '^(\.*[^.].*)\.[^.]*$', 1) ELSE filename END AS stem
    FROM files WHERE folder = 'downloaded_audios'
)
SELECT * FROM slots s WHERE NOT EXISTS (SELECT 1 FROM stems WHERE stems.stem = s.song_key)"""
CHART_SONG_KEYS_SQL = """
SELECT song, artist, replace(coalesce(song, 'nan') || '-' || coalesce(artist, 'nan'), ' ', '') AS song_key
FROM (SELECT DISTINCT song, artist FROM chart_entries)"""
FILE_NAME_PARTS_SQL = r"""
SELECT folder, filename, split_part(filename, '.', 1) AS first_dot_stem,
       CASE WHEN regexp_matches(filename, '^\.*[^.].*\.[^.]*$')
            THEN regexp_extract(filename, '^(\.*[^.].*)\.[^.]*$', 1) ELSE filename END AS stem,
       CASE WHEN regexp_matches(filename, '^\.*[^.].*\.[^.]*$')
            THEN regexp_extract(filename, '^\.*[^.].*(\.[^.]*)$', 1) ELSE '' END AS extension
FROM files"""
MATCHED_DOWNLOADS_SQL = _SLOTS_CTE + "SELECT * FROM matched"
MATCHED_PER_YEAR_SQL = _SLOTS_CTE + "SELECT year, count(*) AS matched FROM matched GROUP BY year"
LEAST_COVERED_YEARS_SQL = _SLOTS_CTE + """, per_year AS (SELECT year, count(*) AS matched FROM matched GROUP BY year)
SELECT * FROM per_year WHERE matched = (SELECT min(matched) FROM per_year)"""
YEARS_WITHOUT_MATCH_SQL = _SLOTS_CTE + """
SELECT CAST(y AS INTEGER) AS year FROM range(1960, 2024) t(y)
WHERE y NOT IN (SELECT year FROM matched)"""
EARLIEST_MATCHED_YEAR_ROWS_SQL = _SLOTS_CTE + """
SELECT * FROM matched WHERE year = (SELECT min(year) FROM matched)"""
COVERAGE_RATE_BY_YEAR_SQL = _SLOTS_CTE + """, r AS (
    SELECT year, count(*) AS rows FROM chart_rows GROUP BY ROLLUP (year)
), m AS (
    SELECT year, count(*) AS missing FROM missing GROUP BY ROLLUP (year)
)
SELECT r.year, r.rows, coalesce(m.missing, 0) AS missing, 1 - coalesce(m.missing, 0) / r.rows AS coverage
FROM r LEFT JOIN m ON r.year IS NOT DISTINCT FROM m.year"""
COVERAGE_BY_DECADE_SQL = _SLOTS_CTE + """, r AS (
    SELECT year - year % 10 AS decade, count(*) AS rows FROM chart_rows GROUP BY 1
), m AS (
    SELECT year - year % 10 AS decade, count(*) AS missing FROM missing GROUP BY 1
)
SELECT r.decade, r.rows, coalesce(m.missing, 0) AS missing, 1 - coalesce(m.missing, 0) / r.rows AS coverage
FROM r LEFT JOIN m ON r.decade = m.decade"""
YEAR_COUNTRY_MAX_SQL = """
WITH sizes AS (
    SELECT year, country, count(*) AS entries FROM (SELECT DISTINCT * FROM chart_entries)
    WHERE country IS NOT NULL GROUP BY year, country
)
SELECT year, max(country) AS country, max(entries) AS entries FROM sizes GROUP BY year"""
DUPLICATE_CHART_ROWS_SQL = """
SELECT chart, year, position, song, artist, country, genre, count(*) AS copies
FROM chart_entries GROUP BY ALL HAVING count(*) > 1"""
ORPHAN_DOWNLOADS_SQL = """
SELECT filename, length FROM files
WHERE folder = 'downloaded_audios'
  AND split_part(filename, '.', 1) NOT IN (
      SELECT replace(coalesce(song, 'nan') || '-' || coalesce(artist, 'nan'), ' ', '') FROM chart_entries)"""
ARTISTS_MOST_MISSING_SQL = _SLOTS_CTE + """, artists AS (
    SELECT DISTINCT chart, year, position, artist FROM chart_entries
), counts AS (
    SELECT a.artist, count(*) AS missing
    FROM missing m JOIN artists a USING (chart, year, position)
    WHERE a.artist IS NOT NULL GROUP BY a.artist
)
SELECT CAST(row_number() OVER (ORDER BY missing DESC, artist) AS INTEGER) AS rank, artist, missing
FROM counts QUALIFY rank <= 20"""
RETRY_CANDIDATES_SQL = _SLOTS_CTE + """, hits AS (
    SELECT search_text, link FROM search_hits
    QUALIFY row_number() OVER (PARTITION BY search_text ORDER BY rank) = 1
)
SELECT m.song_key, h.link, count(*) AS rows
FROM missing m JOIN hits h ON h.search_text = m.song_key GROUP BY m.song_key, h.link"""
MISSING_RETRY_REPORT_SQL = f"""
SELECT song_key, link,
       CASE WHEN song_key || '.mp3' IN (SELECT filename FROM files WHERE folder = 'downloaded_audios') THEN 'already there'
            WHEN song_key || '.mp3' IN (SELECT filename FROM retry_files WHERE folder = 'downloaded_audios') THEN 'recovered'
            ELSE 'failed' END AS status
FROM ({RETRY_CANDIDATES_SQL})"""
CHART_DOWNLOAD_REPORT_SQL = """
WITH keys AS (
    SELECT DISTINCT replace(song || '-' || artist, ' ', '') AS song_key
    FROM chart_entries WHERE song IS NOT NULL AND artist IS NOT NULL
), hits AS (
    SELECT search_text, link FROM search_hits
    QUALIFY row_number() OVER (PARTITION BY search_text ORDER BY rank) = 1
), landed AS (
    SELECT DISTINCT filename FROM files WHERE folder = 'downloaded_audios'
)
SELECT k.song_key, h.link,
       CASE WHEN h.link IS NULL THEN 'not found'
            WHEN EXISTS (SELECT 1 FROM landed l WHERE l.filename = k.song_key || '.mp3') THEN 'downloaded'
            ELSE 'failed' END AS status
FROM keys k LEFT JOIN hits h ON h.search_text = k.song_key"""


def _missing(spark: SparkSession, root: str, stem: str = "first_dot") -> DataFrame:
    t = Tables(spark, root)
    return cov.missing_songs(t.chart_entries, t.files, stem=stem)


def run_coverage_audit(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the missing-songs table (Parquet and header CSV) and its per-year counts under ``out_dir``."""
    missing = materialize(_missing(spark, root), f"{out_dir}/missing_songs")
    write_table_csv(missing, f"{out_dir}/missing_songs_csv")
    write_table_csv(cov.per_year(missing, "missing"), f"{out_dir}/missing_per_year_csv")
    return missing


def coverage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct chart row whose song has no downloaded audio file, written as a table."""
    return run_coverage_audit(spark, root, run_dir(spark, "coverage_audit"))


def missing_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Missing chart rows per year; years without any are absent."""
    return cov.per_year(_missing(spark, root), "missing")


def missing_per_position(spark: SparkSession, root: str, lo: int = 1, hi: int = 10) -> DataFrame:
    """Missing chart rows per position, for positions ``lo`` to ``hi``."""
    rows = _missing(spark, root).filter(F.col("position").between(lo, hi))
    return rows.groupBy("position").agg(F.count(F.lit(1)).alias("missing"))


def coverage_audit_last_dot(spark: SparkSession, root: str) -> DataFrame:
    """The audit with stems cut at the last dot, so keys with dots can match."""
    return _missing(spark, root, stem="last_dot")


def missing_by_country_genre(spark: SparkSession, root: str) -> DataFrame:
    """Missing chart rows per (country, genre) as stored; null is its own group."""
    return _missing(spark, root).groupBy("country", "genre").agg(F.count(F.lit(1)).alias("missing"))


def chart_song_keys(spark: SparkSession, root: str) -> DataFrame:
    """Download key of every distinct (song, artist) pair."""
    return cov.chart_song_keys(Tables(spark, root).chart_entries)


def file_name_parts(spark: SparkSession, root: str) -> DataFrame:
    """Each listed file with its first-dot stem, last-dot stem and extension."""
    f = Tables(spark, root).files
    return f.select(
        "folder", "filename",
        first_dot_stem("filename").alias("first_dot_stem"),
        last_dot_stem("filename").alias("stem"),
        extension("filename").alias("extension"),
    )


def matched_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Download files paired with the distinct chart rows whose key equals their stem."""
    t = Tables(spark, root)
    return cov.match_downloads(t.chart_entries, t.files)


def matched_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Matched (file, chart row) pairs per year, counted without forming them."""
    t = Tables(spark, root)
    return cov.matched_per_year(t.chart_entries, t.files)


def least_covered_years(spark: SparkSession, root: str) -> DataFrame:
    """Years tied at the smallest matched count among years with a match."""
    return cov.rows_at_minimum(matched_per_year(spark, root), "matched")


def years_without_match(spark: SparkSession, root: str, start: int = FIRST_YEAR, end: int = LAST_YEAR) -> DataFrame:
    """Years of ``[start, end]`` with no matched download."""
    return cov.years_without(matched_per_year(spark, root), start, end)


def earliest_matched_year_rows(spark: SparkSession, root: str) -> DataFrame:
    """Matched pairs of the earliest year that has a match; only that year's chart rows are paired."""
    t = Tables(spark, root)
    first = matched_per_year(spark, root).agg(F.min("year")).scalar()
    return cov.match_downloads(t.chart_entries.filter(F.col("year") == first), t.files)


def coverage_rate_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Share of distinct chart rows with audio per year, plus an all-years row with a null year."""
    t = Tables(spark, root)
    return cov.coverage_rates(t.chart_entries, t.files, by="year", total=True)


def coverage_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Share of distinct chart rows with audio per decade."""
    t = Tables(spark, root)
    return cov.coverage_rates(t.chart_entries, t.files, by="decade", total=False)


def year_country_max(spark: SparkSession, root: str) -> DataFrame:
    """Per year, the greatest country name and the greatest country count, taken independently."""
    return cov.year_country_max(Tables(spark, root).chart_entries, mode="columnwise")


def duplicate_chart_rows(spark: SparkSession, root: str) -> DataFrame:
    """Chart rows landed more than once, with their number of copies."""
    return cov.find_duplicate_rows(Tables(spark, root).chart_entries)


def orphan_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Download files whose stem matches no chart key."""
    t = Tables(spark, root)
    return cov.orphan_downloads(t.chart_entries, t.files)


def artists_most_missing(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The artists with the most missing chart rows."""
    t = Tables(spark, root)
    return cov.missing_by_artist(cov.missing_songs(t.chart_entries, t.files), t.chart_entries, k)


def retry_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Missing song keys that have a search hit, worth a second download attempt."""
    t = Tables(spark, root)
    return cov.retry_candidates(cov.missing_songs(t.chart_entries, t.files), t.search_hits)


def run_chart_download_report(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the chart acquisition report and its counts per status under ``out_dir``."""
    t = Tables(spark, root)
    report = materialize(cov.chart_download_report(t.chart_entries, t.search_hits, t.files), f"{out_dir}/report")
    write_table_csv(report.groupBy("status").agg(F.count(F.lit(1)).alias("rows")), f"{out_dir}/status_counts_csv")
    return report


def chart_download_report(spark: SparkSession, root: str) -> DataFrame:
    """Per chart key, its top video link and whether its audio landed, written as a table."""
    return run_chart_download_report(spark, root, run_dir(spark, "chart_download_report"))


def run_missing_retry_report(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the retry report and its songs per status under ``out_dir``."""
    t = Tables(spark, root)
    candidates = cov.retry_candidates(cov.missing_songs(t.chart_entries, t.files), t.search_hits)
    report = materialize(cov.retry_report(candidates.select("song_key", "link"), t.files, t.retry_files), f"{out_dir}/report")
    write_table_csv(report.groupBy("status").agg(F.count(F.lit(1)).alias("songs")), f"{out_dir}/status_counts_csv")
    return report


def missing_retry_report(spark: SparkSession, root: str) -> DataFrame:
    """Whether each retry candidate's audio landed in the second download run, written as a table."""
    return run_missing_retry_report(spark, root, run_dir(spark, "missing_retry_report"))


def missing_in_folder(spark: SparkSession, root: str, downloads: str) -> DataFrame:
    """The audit against the files that a real folder ``downloads`` holds, instead of a landed listing."""
    listing = list_files(spark, downloads)
    return cov.missing_songs(Tables(spark, root).chart_entries, listing, folder=downloads.rstrip("/").rsplit("/", 1)[-1])
