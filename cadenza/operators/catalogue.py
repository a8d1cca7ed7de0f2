"""Song catalogue from crawled pages: index links, song details, rejects and counts.

Only the HTML parsing runs in Python (see ``cadenza.sources.html``); it runs
once per fetched page, as a narrow step, and returns a few short strings, so
page bodies never cross a shuffle.  Choosing the latest fetch, link
resolution, credit parsing, joins and deduplication are native.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import parse_credit, resolve_link
from cadenza.sources.html import section_links, song_fields

INDEX_MARKER = "/indice/"


def is_index(url="url") -> Column:
    """Whether a page lists links; every other page is a song page."""
    return F.col(url).contains(INDEX_MARKER)


def fetch_summaries(pages: DataFrame) -> DataFrame:
    """Each fetch reduced to small columns: status, whether html came back, and parsed song fields.

    Only successful fetches of song pages are parsed; the raw HTML is
    dropped here, so nothing downstream shuffles page bodies.
    """
    ok = (F.col("status_code") == 200) & F.col("html").isNotNull()
    to_parse = F.when(ok & ~is_index(), F.col("html"))
    return pages.select(
        "url", "fetched_at", "status_code", F.col("html").isNotNull().alias("has_html"),
        song_fields(to_parse).alias("fields"),
    )


def latest_fetch(summaries: DataFrame) -> DataFrame:
    """The latest fetch of each URL: (url, status_code, has_html, fields)."""
    latest = F.max_by(F.struct("status_code", "has_html", "fields"), "fetched_at")
    return summaries.groupBy("url").agg(latest.alias("f")).select("url", "f.*")


def extract_links(pages: DataFrame, base: str, container_class: str = "letter-section") -> DataFrame:
    """Distinct resolved URLs of the links inside the container divs of the index pages."""
    index = pages.filter(
        (F.col("status_code") == 200) & F.col("html").isNotNull() & is_index()
    )
    hrefs = index.select(F.explode(section_links(F.col("html"), container_class)).alias("href"))
    return hrefs.select(resolve_link("href", base).alias("url")).filter(F.col("url").isNotNull()).distinct()


def song_details(latest: DataFrame) -> DataFrame:
    """Title, author and year of each song page whose latest fetch succeeded and has a title."""
    ok = (F.col("status_code") == 200) & F.col("has_html") & ~is_index()
    titled = latest.filter(ok & F.col("fields.title").isNotNull() & (F.col("fields.title") != ""))
    credit = parse_credit(F.col("fields.credit"))
    return titled.select(
        "url", F.col("fields.title").alias("title"), credit["author"].alias("author"), credit["year"].alias("year")
    )


def song_page_details(pages: DataFrame) -> DataFrame:
    """Details of every song page, from the latest fetch of each URL."""
    return song_details(latest_fetch(fetch_summaries(pages.filter(~is_index()))))


def crawl(pages: DataFrame, base: str,
          stage: Callable[[DataFrame, str], DataFrame] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Links, details of the linked song pages, and rejected links with a reason.

    A link is rejected with ``'fetch failed'`` when it has no fetch or its
    latest fetch failed, else with ``'no title'``.  ``stage(df, name)`` may
    persist the two intermediates that feed several branches (``'links'``
    and ``'latest'``), so each page is parsed once per job.
    """
    stage = stage or (lambda df, name: df)
    links = stage(extract_links(pages, base), "links")
    latest = stage(latest_fetch(fetch_summaries(pages)), "latest")
    details = song_details(latest).join(links, "url", "left_semi")
    failed = links.join(details, "url", "left_anti").join(latest, "url", "left")
    reason = F.when(
        F.col("status_code").isNull() | (F.col("status_code") != 200) | ~F.col("has_html"), F.lit("fetch failed")
    ).otherwise(F.lit("no title"))
    rejects = failed.select("url", reason.alias("reason"))
    return links, details, rejects


def dedupe_catalogue(details: DataFrame) -> DataFrame:
    """Distinct (title, author, year); nulls compare equal."""
    return details.select("title", "author", "year").distinct()


def ingest_counts(links: DataFrame, catalogue: DataFrame, rejects: DataFrame) -> DataFrame:
    """One row: unique links, saved catalogue songs and failed links.

    The three inputs are tagged and unioned, so one aggregate counts them all.
    """
    tagged = (
        links.select(F.lit("link").alias("kind"))
        .unionByName(catalogue.select(F.lit("saved").alias("kind")))
        .unionByName(rejects.select(F.lit("failed").alias("kind")))
    )
    return tagged.agg(
        F.count_if(F.col("kind") == "link").alias("unique_links"),
        F.count_if(F.col("kind") == "saved").alias("saved_songs"),
        F.count_if(F.col("kind") == "failed").alias("failed_links"),
    )
