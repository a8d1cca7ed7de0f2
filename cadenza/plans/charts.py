"""Chart-analytics jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import charts as ch
from cadenza.operators.basic import project, union_sources
from cadenza.sources.csv import read_text_csv
from cadenza.sources.outputs import materialize, run_dir
from cadenza.sources.tables import CHART_ENTRIES, Tables


# Expected results as DuckDB SQL over views named after the tables, used by the tests.
COUNTRY_YEAR_COUNTS_SQL = """
SELECT year, count(*) AS entries FROM (SELECT DISTINCT * FROM chart_entries)
WHERE country = 'Brazil' GROUP BY year"""
COUNTRY_DECADE_SQL = """
SELECT year - year % 10 AS decade, year, count(*) AS entries FROM (SELECT DISTINCT * FROM chart_entries)
WHERE country = 'Brazil' AND year - year % 10 IN (1960, 1970, 1980, 1990, 2000, 2010, 2020)
GROUP BY year"""
GENRE_YEAR_COUNTS_SQL = """
SELECT genre, year, count(*) AS entries FROM (SELECT DISTINCT * FROM chart_entries)
WHERE country = 'United States' AND genre IS NOT NULL GROUP BY genre, year"""
GENRE_TOTALS_SQL = """
SELECT genre, count(*) AS entries FROM (SELECT DISTINCT * FROM chart_entries)
WHERE country = 'United States' AND genre IN ('pop', 'folk', 'rock', 'hip hop', 'jazz', 'rap') GROUP BY genre"""
GENRE_DECADE_TOTALS_SQL = """
SELECT year - year % 10 AS decade, genre, count(*) AS entries FROM (SELECT DISTINCT * FROM chart_entries)
WHERE country = 'United States' AND genre IN ('pop', 'folk', 'rock', 'hip hop', 'jazz', 'rap')
  AND year - year % 10 IN (1960, 1970, 1980, 1990, 2000, 2010, 2020)
GROUP BY 1, 2"""
GENRE_TRENDS_SQL = """
SELECT genre, year, count(*) AS entries FROM (SELECT DISTINCT * FROM chart_entries)
WHERE country = 'United States' AND genre IN ('pop', 'samba', 'rock', 'sertanejo', 'funk', 'rap')
GROUP BY genre, year"""
TOP_WEEKLY_ARTISTS_SQL = """
WITH counts AS (
    SELECT artist, count(song) AS rows FROM (SELECT DISTINCT * FROM weekly_chart)
    WHERE artist IS NOT NULL GROUP BY artist
)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, artist) AS INTEGER) AS rank, artist, rows
FROM counts QUALIFY rank <= 10"""
TOP_WEEKS_ON_BOARD_SQL = """
WITH counts AS (
    SELECT weeks_on_board, count(song) AS rows FROM (SELECT DISTINCT * FROM weekly_chart)
    WHERE weeks_on_board IS NOT NULL GROUP BY weeks_on_board
)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, weeks_on_board) AS INTEGER) AS rank, weeks_on_board, rows
FROM counts QUALIFY rank <= 10"""
CHART_ROWS_FILTER_SQL = """
SELECT DISTINCT * FROM chart_entries WHERE country = 'Brazil' AND year = 2017"""
DECADE_CHART_ROWS_SQL = """
SELECT DISTINCT * FROM chart_entries
WHERE year BETWEEN 1980 AND 1989 AND genre IN ('pop', 'samba', 'rock', 'sertanejo', 'funk', 'rap')"""
_ENRICHED_CTE = """
WITH best AS (
    SELECT artist, area, tags FROM (SELECT DISTINCT * FROM artist_hits)
    QUALIFY row_number() OVER (PARTITION BY artist ORDER BY rank) = 1
), enriched AS (
    SELECT c.chart, c.year, c.position, c.song, c.artist,
           coalesce(b.area, 'Unknown') AS country, coalesce(b.tags[1], 'Unknown') AS genre
    FROM (SELECT DISTINCT * FROM chart_entries) c LEFT JOIN best b ON c.artist = b.artist
)
"""
ARTIST_ENRICHMENT_SQL = _ENRICHED_CTE + "SELECT * FROM enriched"
ENRICHED_COUNTRY_YEAR_COUNTS_SQL = _ENRICHED_CTE + """
SELECT year, count(*) AS entries FROM enriched WHERE country = 'Brazil' GROUP BY year"""
ARTIST_LOOKUP_GAPS_SQL = """
SELECT artist, count(*) AS rows FROM (SELECT DISTINCT * FROM chart_entries)
WHERE artist IS NOT NULL AND artist NOT IN (SELECT artist FROM artist_hits WHERE artist IS NOT NULL)
GROUP BY artist"""
COUNTRY_SHARE_BY_DECADE_SQL = """
WITH rows AS (SELECT DISTINCT * FROM chart_entries),
totals AS (SELECT year - year % 10 AS decade, count(*) AS n FROM rows GROUP BY 1)
SELECT r.year - r.year % 10 AS decade, r.country, count(*) AS entries, count(*) / any_value(t.n) AS share
FROM rows r JOIN totals t ON t.decade = r.year - r.year % 10
WHERE r.country IS NOT NULL GROUP BY 1, 2"""
GENRE_SHARE_BY_DECADE_SQL = """
WITH rows AS (SELECT DISTINCT * FROM chart_entries WHERE country = 'Brazil' AND genre IS NOT NULL),
totals AS (SELECT year - year % 10 AS decade, count(*) AS n FROM rows GROUP BY 1)
SELECT r.year - r.year % 10 AS decade, r.genre, count(*) AS entries, count(*) / any_value(t.n) AS share
FROM rows r JOIN totals t ON t.decade = r.year - r.year % 10 GROUP BY 1, 2"""
# Exact distinct counts; the approximate query is checked against them within 5%.
DISTINCT_SONGS_PER_YEAR_SQL = """
SELECT year, count(DISTINCT replace(song || '-' || artist, ' ', '')) AS songs FROM chart_entries
WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY year"""


WEEKLY_CHART_RUNS_SQL = """
WITH weeks AS (
    SELECT chart, song, artist, chart_date, min(rank) AS rank FROM (
        SELECT chart, song, artist, chart_date, rank FROM weekly_chart
        UNION ALL SELECT chart, song, artist, chart_date, rank FROM market_weekly_chart)
    WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY ALL
), starts AS (
    SELECT *, CASE WHEN chart_date - lag(chart_date) OVER w = 7 THEN 0 ELSE 1 END AS new
    FROM weeks WINDOW w AS (PARTITION BY chart, song, artist ORDER BY chart_date)
), runs AS (
    SELECT *, sum(new) OVER (PARTITION BY chart, song, artist ORDER BY chart_date) AS run FROM starts
)
SELECT chart, song, artist, min(chart_date) AS first_week, max(chart_date) AS last_week,
       min(rank) AS peak_rank, count(*) AS weeks
FROM runs GROUP BY chart, song, artist, run"""
MARKET_DEBUT_LAGS_SQL = """
WITH debuts AS (
    SELECT song, artist, market, min(chart_date) AS debut FROM market_weekly_chart
    WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY ALL
)
SELECT a.market AS leader, b.market AS follower, count(*) AS songs, avg(b.debut - a.debut) / 7 AS mean_lag_weeks
FROM debuts a JOIN debuts b ON a.song = b.song AND a.artist = b.artist AND a.debut < b.debut GROUP BY ALL"""
PROFILES_CTE = """
WITH hits AS (
    SELECT * FROM artist_hits QUALIFY row_number() OVER (PARTITION BY artist ORDER BY rank) = 1
), countries AS (
    SELECT unnest(['Brazil', 'United States', 'United Kingdom', 'Portugal', 'Argentina', 'Colombia', 'Puerto Rico',
                   'Canada', 'Angola', 'Sweden', 'Mexico', 'Jamaica', 'France', 'Germany', 'Australia']) AS country
), areas AS (
    SELECT lower(country) AS area, country FROM countries
    UNION ALL SELECT lower(unnest(['Brasil', 'Rio de Janeiro', 'São Paulo', 'Minas Gerais', 'Bahia'])), 'Brazil'
    UNION ALL SELECT 'nashville', 'United States'
), profiles AS (
    SELECT h.artist, coalesce(a.country, 'Unknown') AS country,
           coalesce(list_filter(list_transform(h.tags, lambda t: lower(trim(t))), lambda t: t IN (
               'pop', 'folk', 'rock', 'hip hop', 'jazz', 'rap', 'samba', 'sertanejo', 'funk'))[1], 'Unknown') AS genre
    FROM hits h LEFT JOIN areas a ON lower(trim(h.area)) = a.area
)
"""
ARTIST_PROFILES_SQL = PROFILES_CTE + "SELECT artist, country, genre FROM profiles"
GENRE_EXPORTS_SQL = PROFILES_CTE + """, songs AS (
    SELECT DISTINCT market, song, artist FROM market_weekly_chart WHERE song IS NOT NULL AND artist IS NOT NULL
), counts AS (
    SELECT p.country AS origin, s.market, p.genre, count(*) AS songs
    FROM songs s JOIN profiles p USING (artist) WHERE p.country NOT IN ('Unknown', s.market) GROUP BY ALL
)
SELECT *, songs / sum(songs) OVER (PARTITION BY origin, market) AS share FROM counts"""
FOREIGN_INFLUENCE_SQL = PROFILES_CTE + """, places AS (
    SELECT DISTINCT market, chart, chart_date, rank, artist FROM market_weekly_chart
), counts AS (
    SELECT market, year(chart_date)::INTEGER AS year, coalesce(country, 'Unknown') AS origin, count(*) AS places
    FROM places LEFT JOIN profiles USING (artist) GROUP BY ALL
)
SELECT *, places / sum(places) OVER (PARTITION BY market, year) AS share FROM counts"""
YEAR_END_CHARTS_SQL = PROFILES_CTE + """, weeks AS (
    SELECT chart, chart_date, song, artist, min(rank) AS rank FROM (
        SELECT chart, chart_date, song, artist, rank FROM weekly_chart
        UNION ALL SELECT chart, chart_date, song, artist, rank FROM market_weekly_chart)
    WHERE song IS NOT NULL AND artist IS NOT NULL AND rank BETWEEN 1 AND 100 GROUP BY ALL
), years AS (
    SELECT chart, year(chart_date)::INTEGER AS year, song, artist, sum(101 - rank)::BIGINT AS points, min(rank) AS best
    FROM weeks GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY chart, year ORDER BY points DESC, best, song, artist)::INTEGER AS position FROM years
)
SELECT chart, year, position, song, placed.artist, coalesce(country, 'Unknown') AS country, coalesce(genre, 'Unknown') AS genre, points
FROM placed LEFT JOIN profiles ON profiles.artist = placed.artist WHERE position <= 100"""


def country_year_counts(spark: SparkSession, root: str, country: str = "Brazil") -> DataFrame:
    """Distinct chart rows of one country per year."""
    return ch.country_year_counts(Tables(spark, root).chart_entries, country)


def country_decade_series(spark: SparkSession, root: str, country: str = "Brazil") -> DataFrame:
    """The one-country yearly series labelled by decade, 1960 to 2020."""
    return ch.country_decade_series(Tables(spark, root).chart_entries, country)


def genre_year_counts(spark: SparkSession, root: str, country: str = "United States") -> DataFrame:
    """Entries per genre and year for one country."""
    return ch.genre_year_counts(Tables(spark, root).chart_entries, country)


def genre_totals(spark: SparkSession, root: str, country: str = "United States") -> DataFrame:
    """Entries per allow-listed genre for one country, all years."""
    return ch.genre_totals(Tables(spark, root).chart_entries, country, ch.US_GENRES)


def genre_decade_totals(spark: SparkSession, root: str, country: str = "United States") -> DataFrame:
    """Entries per decade and allow-listed genre for one country."""
    return ch.genre_decade_totals(Tables(spark, root).chart_entries, country, ch.US_GENRES)


def genre_trends(spark: SparkSession, root: str, country: str = "United States") -> DataFrame:
    """Yearly series of the Brazilian genre list over one country's rows."""
    return ch.genre_trends(Tables(spark, root).chart_entries, country, ch.BRAZIL_GENRES)


def top_weekly_artists(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Artists with the most weekly chart rows."""
    return ch.top_artists(Tables(spark, root).weekly_chart, k)


def top_weeks_on_board(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Most frequent weeks-on-board values."""
    return ch.top_weeks_on_board(Tables(spark, root).weekly_chart, k)


def chart_rows_filter(spark: SparkSession, root: str, artist=None, country="Brazil", year=2017,
                      position=None) -> DataFrame:
    """Distinct chart rows equal to the given values."""
    return ch.filter_chart(Tables(spark, root).chart_entries.distinct(), artist, country, year, position)


def decade_chart_rows(spark: SparkSession, root: str, decade: int = 1980) -> DataFrame:
    """Distinct chart rows of one decade with a Brazilian-list genre."""
    return ch.decade_chart_rows(Tables(spark, root).chart_entries, decade, ch.BRAZIL_GENRES)


def run_artist_enrichment(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the chart with country and genre taken from the artist lookup under ``out_dir``."""
    t = Tables(spark, root)
    return materialize(ch.enrich_artists(t.chart_entries, t.artist_hits), f"{out_dir}/enriched_chart")


def artist_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Chart rows with country and genre from each artist's best lookup hit, written as a table."""
    return run_artist_enrichment(spark, root, run_dir(spark, "artist_enrichment"))


def artist_lookup_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Chart artists the lookup never answered, with their chart rows."""
    t = Tables(spark, root)
    return ch.artist_lookup_gaps(t.chart_entries, t.artist_hits)


def enriched_country_year_counts(spark: SparkSession, root: str, country: str = "Brazil") -> DataFrame:
    """Entries per year for one country after enrichment replaced the chart's countries."""
    t = Tables(spark, root)
    enriched = ch.enrich_artists(t.chart_entries, t.artist_hits)
    return enriched.filter(F.col("country") == country).groupBy("year").agg(F.count(F.lit(1)).alias("entries"))


def approx_distinct_songs_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct songs per year, within about 1% relative standard error."""
    return ch.approx_distinct_songs_per_year(Tables(spark, root).chart_entries)


def country_share_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Share of each origin country among the distinct chart rows of each decade."""
    return ch.country_share_by_decade(Tables(spark, root).chart_entries)


def genre_share_by_decade(spark: SparkSession, root: str, country: str = "Brazil") -> DataFrame:
    """Share of each genre among one country's chart rows with a genre, per decade."""
    return ch.genre_share_by_decade(Tables(spark, root).chart_entries, country)


def run_artist_profiles(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the artist table, and those left with an unknown country or genre to a review table, under ``out_dir``."""
    profiles = materialize(ch.artist_profiles(Tables(spark, root).artist_hits), f"{out_dir}/profiles")
    unknown = (F.col("country") == "Unknown") | (F.col("genre") == "Unknown")
    profiles.filter(unknown).write.mode("overwrite").parquet(f"{out_dir}/review")
    return profiles.select("artist", "country", "genre")


def artist_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One usable country and genre per looked-up artist, written as a table."""
    return run_artist_profiles(spark, root, run_dir(spark, "artist_profiles"))


def weekly_chart_runs(spark: SparkSession, root: str) -> DataFrame:
    """How long songs stay on weekly charts: each unbroken run of weeks with its peak."""
    t = Tables(spark, root)
    columns = ["chart", "chart_date", "rank", "song", "artist"]
    return ch.weekly_runs(union_sources(*(project(table, keep=columns) for table in (t.weekly_chart, t.market_weekly_chart))))


def market_debut_lags(spark: SparkSession, root: str) -> DataFrame:
    """Which markets' charts pick songs up first, and by how long."""
    return ch.market_debut_lags(Tables(spark, root).market_weekly_chart)


def genre_exports(spark: SparkSession, root: str) -> DataFrame:
    """Which genres each country exports to each foreign market's charts, and in what proportion."""
    t = Tables(spark, root)
    return ch.genre_exports(t.market_weekly_chart, ch.artist_profiles(t.artist_hits))


def foreign_influence(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each origin's music is present in every market's weekly charts, by year."""
    t = Tables(spark, root)
    return ch.foreign_influence(t.market_weekly_chart, ch.artist_profiles(t.artist_hits))


def run_year_end_charts(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write yearly charts made from the weekly ones, with the columns of the chart table, under ``out_dir``."""
    t = Tables(spark, root)
    columns = ["chart", "chart_date", "rank", "song", "artist"]
    weekly = union_sources(*(project(table, keep=columns) for table in (t.weekly_chart, t.market_weekly_chart)))
    charts = materialize(ch.year_end_charts(weekly, ch.artist_profiles(t.artist_hits)), f"{out_dir}/with_points")
    charts.select(*CHART_ENTRIES.names).write.mode("overwrite").parquet(f"{out_dir}/chart_entries.parquet")
    return charts


def year_end_charts(spark: SparkSession, root: str) -> DataFrame:
    """Yearly top-100 charts from weekly ones, so the yearly studies cover countries without a yearly chart."""
    return run_year_end_charts(spark, root, run_dir(spark, "year_end_charts"))


def run_chart_import(spark: SparkSession, folders: list[str], out_dir: str) -> DataFrame:
    """Load chart exports from folders of CSV files into the typed chart table under ``out_dir``.

    Columns are found by their header names, which may have another order in
    each folder.  Records whose year or position is no whole number are
    written to a rejects table as they came.  Null and empty text are null.
    """
    names = CHART_ENTRIES.names
    text = union_sources(*(read_text_csv(spark, folder, names) for folder in folders))
    text = materialize(text, f"{out_dir}/records")
    whole = F.col("year").rlike("^-?[0-9]+$") & F.col("position").rlike("^-?[0-9]+$")
    whole = F.coalesce(whole & F.col("year").try_cast("int").isNotNull() & F.col("position").try_cast("int").isNotNull(), F.lit(False))
    text.filter(~whole).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    typed = text.filter(whole).select(*(F.col(f.name).try_cast(f.dataType).alias(f.name) for f in CHART_ENTRIES))
    return materialize(typed, f"{out_dir}/chart")
