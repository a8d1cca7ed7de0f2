"""Catalogue, acquisition, reconcile and scoring jobs over a folder of landed tables.

The chain is: crawl the song site into a catalogue, plan one search per song,
pick each search's hit, report what landed, mark recovered working copies as
verified, and score how well each found title matches its query.  The
``catalogue_ingest``, ``download_report``, ``verified_report``,
``match_scoring``, ``playlist_ingest`` and ``playlist_download_report`` jobs
write their tables to the session's shared output folder and return what they
wrote; the other functions return a DataFrame only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.fuzzy import with_token_set_ratio
from cadenza.functions.text import clean_title
from cadenza.operators import catalogue as cat
from cadenza.operators import matching as m
from cadenza.operators import reports as rep
from cadenza.sources import playlists as pl
from cadenza.sources.csv import write_table_csv
from cadenza.sources.outputs import materialize, run_dir
from cadenza.sources.tables import Tables

# Site the song catalogue is crawled from.
SITE_BASE = "https://standards-archive.test"


# Expected results as DuckDB SQL for the queries SQL can state, used by the tests.
DUPLICATE_FILE_PLAN_SQL = r"""
WITH copies AS (
    SELECT folder, filename,
           CASE WHEN regexp_matches(filename, '^\.*[^.].*\.[^.]*$')
                THEN regexp_extract(filename, '^(\.*[^.].*)\.[^.]*$', 1) ELSE filename END AS stem,
           CASE WHEN regexp_matches(filename, '^\.*[^.].*\.[^.]*$')
                THEN regexp_extract(filename, '^\.*[^.].*(\.[^.]*)$', 1) ELSE '' END AS ext
    FROM files WHERE folder IN ('busca_completa', 'busca_por_titulo') AND starts_with(filename, 'temp_')
), groups AS (
    SELECT folder, stem, bool_or(ext = '.mp3') AS has_mp3 FROM copies GROUP BY folder, stem
)
SELECT c.folder, c.filename, c.stem,
       CASE WHEN NOT g.has_mp3 THEN 'leave' WHEN c.ext = '.mp3' THEN 'keep' ELSE 'remove' END AS action,
       CASE WHEN g.has_mp3 THEN replace(replace(c.stem, 'temp_', ''), ' - ', ' ') END AS recovered_key
FROM copies c JOIN groups g USING (folder, stem)"""
CLEAN_VIDEO_TITLES_SQL = r"""
WITH t AS (SELECT DISTINCT title FROM search_hits),
lowered AS (SELECT title, lower(coalesce(title, '')) AS s FROM t),
words AS (
    SELECT title,
           replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
           replace(replace(s, 'official', ''), 'video', ''), 'audio', ''), 'lyric', ''), 'lyrics', ''), 'hd', ''),
           '4k', ''), 'remastered', ''), 'clipe', ''), 'oficial', ''), 'full', ''), 'album', ''), 'hq', ''),
           'live', '') AS s
    FROM lowered
), brackets AS (
    SELECT title, regexp_replace(regexp_replace(s, '\[[^\n]*?\]', '', 'g'), '\([^\n]*?\)', '', 'g') AS s FROM words
), kept AS (
    SELECT title, regexp_replace(s, '[^\p{L}\p{N}_\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g') AS s FROM brackets
)
SELECT title,
       regexp_replace(regexp_replace(s, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'),
                      '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS title_clean
FROM kept"""


class _Chain:
    """The stages of one run of the catalogue chain, each built at most once.

    The parsed pages (links and latest fetches) and the scored report are
    written once into the run's own folder and read back, so every branch of
    a query reads files instead of parsing pages or scoring titles again.
    """

    def __init__(self, spark: SparkSession, root: str, base: str = SITE_BASE):
        self.spark, self.root, self.base = spark, root, base
        self.tables = Tables(spark, root)
        self.out = run_dir(spark, "catalogue")
        self._cache: dict[str, object] = {}

    def _once(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def crawl(self):
        return self._once("crawl", lambda: cat.crawl(
            self.tables.web_pages, self.base, stage=lambda df, name: materialize(df, f"{self.out}/{name}")))

    def catalogue(self) -> DataFrame:
        return self._once("catalogue", lambda: cat.dedupe_catalogue(self.crawl()[1]))

    def plan(self) -> DataFrame:
        return self._once("plan", lambda: rep.plan_searches(self.catalogue()))

    def resolved(self) -> DataFrame:
        return self._once("resolved", lambda: rep.resolve_search_hits(
            self.plan().filter(F.col("folder").isNotNull()), self.tables.search_hits))

    def report(self) -> DataFrame:
        return self._once("report", lambda: rep.build_report(self.plan(), self.resolved(), self.tables.files))

    def verified(self) -> DataFrame:
        return self._once("verified", lambda: rep.verify_report(
            self.report(), rep.duplicate_file_plan(self.tables.files)))

    def scored(self) -> DataFrame:
        return self._once("scored", lambda: materialize(m.scored_report(self.verified()), f"{self.out}/scored_report"))


def scored_table(spark: SparkSession, root: str) -> DataFrame:
    """The scored report of one run of the chain."""
    return _Chain(spark, root).scored()


# Crawl


def index_song_links(spark: SparkSession, root: str, base: str = SITE_BASE) -> DataFrame:
    """Distinct song links found in the container sections of the index pages."""
    return cat.extract_links(Tables(spark, root).web_pages, base)


def song_page_details(spark: SparkSession, root: str) -> DataFrame:
    """Title, author and composition year of every fetched song page."""
    return cat.song_page_details(Tables(spark, root).web_pages)


def run_catalogue_ingest(spark: SparkSession, root: str, out_dir: str, base: str = SITE_BASE) -> DataFrame:
    """Write the catalogue, the rejected links and the crawl counts under ``out_dir``."""
    links, details, rejects = cat.crawl(
        Tables(spark, root).web_pages, base, stage=lambda df, name: materialize(df, f"{out_dir}/{name}")
    )
    details = materialize(details, f"{out_dir}/details")
    rejects = materialize(rejects, f"{out_dir}/rejects")
    catalogue = materialize(cat.dedupe_catalogue(details), f"{out_dir}/catalogue")
    write_table_csv(catalogue, f"{out_dir}/catalogue_csv")
    write_table_csv(cat.ingest_counts(links, catalogue, rejects), f"{out_dir}/counts_csv")
    return catalogue


def catalogue_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Whole crawl: index links to a deduplicated catalogue, failed links set aside."""
    return run_catalogue_ingest(spark, root, run_dir(spark, "catalogue_ingest"))


def crawl_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Linked URLs that gave no catalogue entry, with the reason."""
    return _Chain(spark, root).crawl()[2]


def catalogue_ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Unique links, saved catalogue songs and failed links of the crawl."""
    chain = _Chain(spark, root)
    links, _, rejects = chain.crawl()
    return cat.ingest_counts(links, chain.catalogue(), rejects)


# Acquisition


def search_plan(spark: SparkSession, root: str) -> DataFrame:
    """Each catalogue song's query, folder, stored file name and search mode."""
    return _Chain(spark, root).plan()


def search_mode_counts(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue songs searched with and without an author."""
    return rep.search_mode_counts(_Chain(spark, root).catalogue())


def resolved_search_hits(spark: SparkSession, root: str) -> DataFrame:
    """Top hit per planned query, trying the query with ' audio' first."""
    return _Chain(spark, root).resolved()


def run_download_report(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the acquisition report and its run summary under ``out_dir``."""
    report = materialize(_Chain(spark, root).report(), f"{out_dir}/report")
    write_table_csv(rep.run_summary(report), f"{out_dir}/run_summary_csv")
    return report


def download_report(spark: SparkSession, root: str) -> DataFrame:
    """Status of each catalogue song's search and download, written as a table."""
    return run_download_report(spark, root, run_dir(spark, "download_report"))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Successes and failures of the acquisition report."""
    return rep.run_summary(_Chain(spark, root).report())


# Reconcile


def duplicate_file_plan(spark: SparkSession, root: str) -> DataFrame:
    """Cleanup plan of working-copy downloads: keep, remove or leave each file."""
    return rep.duplicate_file_plan(Tables(spark, root).files)


def run_verified_report(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the reconciled report to a new table and the number of updated rows."""
    verified = materialize(_Chain(spark, root).verified(), f"{out_dir}/verified_report")
    write_table_csv(verified.agg(F.count_if("verified").alias("updated")), f"{out_dir}/updated_csv")
    return verified


def verified_report(spark: SparkSession, root: str) -> DataFrame:
    """The acquisition report with recovered working copies marked as verified successes."""
    return run_verified_report(spark, root, run_dir(spark, "verified_report"))


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per status of the verified report."""
    return rep.status_counts(_Chain(spark, root).verified())


# Scoring


def run_match_scoring(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the scored report and the good matches (CSV with header) under ``out_dir``."""
    scored = materialize(_Chain(spark, root).scored(), f"{out_dir}/scored_report")
    write_table_csv(m.good_matches(scored), f"{out_dir}/good_matches_csv")
    return scored


def match_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Whole scoring job: relabel, keep verified rows, score, write scored report and good matches."""
    return run_match_scoring(spark, root, run_dir(spark, "match_scoring"))


def run_better_video_hits(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the replacement videos, and how many of them are good matches, under ``out_dir``."""
    chain = _Chain(spark, root)
    planned = chain.plan().filter(F.col("folder").isNotNull())
    better = materialize(m.better_hits(planned, chain.tables.search_hits), f"{out_dir}/replacements")
    counts = better.agg(F.count(F.lit(1)).alias("replacements"), F.count_if(F.col("score") > m.GOOD_CUT).alias("good"))
    write_table_csv(counts, f"{out_dir}/counts_csv")
    return better


def better_video_hits(spark: SparkSession, root: str) -> DataFrame:
    """For songs whose chosen video is a poor match, a better one among all search hits, to download instead."""
    return run_better_video_hits(spark, root, run_dir(spark, "better_video_hits"))


def clean_video_titles(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct video title with its normalised form."""
    titles = Tables(spark, root).search_hits.select("title").distinct()
    return titles.select("title", clean_title("title").alias("title_clean"))


def title_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Token-set similarity of each distinct (search text, title) pair after cleaning."""
    # Scoring costs CPU, not bytes, so adaptive coalescing would put too much into one task.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = Tables(spark, root).search_hits.select("search_text", "title").distinct().repartition(parts)
    cleaned = pairs.select("search_text", "title", clean_title("search_text").alias("a"), clean_title("title").alias("b"))
    return with_token_set_ratio(cleaned, F.col("a"), F.col("b"), "score").select("search_text", "title", "score")


def quality_bands(spark: SparkSession, root: str) -> DataFrame:
    """Each scored row with its quality band."""
    return scored_table(spark, root).select("query", "video_title", "score", m.quality_band("score").alias("band"))


def band_shares(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share of each quality band; always three rows."""
    return m.band_shares(scored_table(spark, root))


def good_matches(spark: SparkSession, root: str) -> DataFrame:
    """Scored rows with similarity above 85."""
    return m.good_matches(scored_table(spark, root))


def rank_by_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Scored rows best first, with their rank."""
    return m.rank_by_similarity(scored_table(spark, root))


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Twenty equal-width bins of the scores."""
    return m.score_histogram(scored_table(spark, root))


def score_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian density of the scores on 200 points, scaled to the histogram."""
    return m.score_density(scored_table(spark, root))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of the scores."""
    return m.approx_score_quantiles(scored_table(spark, root))


def good_match_rate_by_search_mode(spark: SparkSession, root: str) -> DataFrame:
    """Share of good matches among scored searches with and without an author."""
    chain = _Chain(spark, root)
    return m.good_match_rate_by_mode(chain.plan(), chain.scored())


# Playlists


def run_playlist_ingest(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the playlist video table and the videos per playlist and in total."""
    payloads = Tables(spark, root).playlist_payloads
    videos = materialize(pl.flatten_playlists(payloads), f"{out_dir}/videos")
    per_playlist = pl.videos_per_playlist(payloads, videos)
    write_table_csv(per_playlist.rollup("playlist_url").agg(F.sum("videos").alias("videos")), f"{out_dir}/counts_csv")
    return videos


def playlist_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One row per video of each playlist's latest listing, written as a table."""
    return run_playlist_ingest(spark, root, run_dir(spark, "playlist_ingest"))


def playlist_video_counts(spark: SparkSession, root: str) -> DataFrame:
    """Videos found per playlist."""
    payloads = Tables(spark, root).playlist_payloads
    return pl.videos_per_playlist(payloads, pl.flatten_playlists(payloads))


def run_playlist_download_report(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the playlist acquisition report and its run summary under ``out_dir``."""
    t = Tables(spark, root)
    report = materialize(rep.playlist_report(pl.flatten_playlists(t.playlist_payloads), t.files), f"{out_dir}/report")
    write_table_csv(rep.run_summary(report), f"{out_dir}/run_summary_csv")
    return report


def playlist_download_report(spark: SparkSession, root: str) -> DataFrame:
    """Validation and landing status of each playlist video, written as a table."""
    return run_playlist_download_report(spark, root, run_dir(spark, "playlist_download_report"))
