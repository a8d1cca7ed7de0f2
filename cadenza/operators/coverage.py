"""Coverage audit: which chart songs have a downloaded audio file.

A chart row's download key is ``song-artist`` without spaces; a downloaded
file's stem is its name cut at a dot.  A row whose key equals no stem is
missing.  Every operator here is a plain DataFrame transformation:

* keys are reduced with ``distinct`` before they are joined, so a hot key
  sends one row per map task through the shuffle (partial aggregation);
* joins of the chart on the song key are salted (``basic.salted_join``): a
  key holding a large share of the chart is spread over many tasks instead
  of landing in one, and a side whose runtime size is small is still
  broadcast by the planner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.text import file_stem, song_key
from cadenza.operators.basic import salted_join
from cadenza.operators.reports import best_hits

DOWNLOAD_FOLDER = "downloaded_audios"


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Each distinct row that occurs more than once, with its number of ``copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def chart_song_keys(chart: DataFrame, nulls: str = "nan") -> DataFrame:
    """One row per distinct (song, artist) pair with its download key."""
    return chart.select("song", "artist").distinct().withColumn("song_key", song_key("song", "artist", nulls))


def downloaded_stems(files: DataFrame, stem: str = "first_dot", folder: str = DOWNLOAD_FOLDER) -> DataFrame:
    """Distinct stems of the files in the download folder (column ``stem``)."""
    return (
        files.filter(F.col("folder") == folder)
        .select(file_stem("filename", stem).alias("stem"))
        .filter(F.col("stem").isNotNull())
        .distinct()
    )


def chart_slots(chart: DataFrame, nulls: str = "nan") -> DataFrame:
    """Distinct chart rows as (chart, year, position, country, genre, song_key)."""
    return chart.select(
        "chart", "year", "position", "country", "genre", song_key("song", "artist", nulls).alias("song_key")
    ).distinct()


def missing_songs(
    chart: DataFrame, files: DataFrame, stem: str = "first_dot", nulls: str = "nan", folder: str = DOWNLOAD_FOLDER
) -> DataFrame:
    """Distinct chart rows whose key equals no downloaded stem.

    A song missing in two years stays as two rows; repeated landings of one
    chart row count once.
    """
    stems = downloaded_stems(files, stem, folder).withColumnRenamed("stem", "song_key")
    slots = chart_slots(chart, nulls)
    keys = chart.select(song_key("song", "artist", nulls).alias("song_key"))
    missing = salted_join(slots, stems, "song_key", "left_anti", hot_from=keys)
    return missing.select("chart", "year", "position", "country", "genre", "song_key")


def match_downloads(
    chart: DataFrame, files: DataFrame, stem: str = "first_dot", nulls: str = "nan", folder: str = DOWNLOAD_FOLDER
) -> DataFrame:
    """Inner many-to-many pairing of download files with distinct chart rows by stem = key."""
    downloads = files.filter(F.col("folder") == folder).select(
        "filename", file_stem("filename", stem).alias("song_key")
    )
    rows = chart.distinct().select("chart", "year", "position", song_key("song", "artist", nulls).alias("song_key"))
    keys = chart.select(song_key("song", "artist", nulls).alias("song_key"))
    pairs = salted_join(rows, downloads, "song_key", "inner", hot_from=keys)
    return pairs.select("filename", "chart", "year", "position", "song_key")


def slots_per_key(chart: DataFrame, nulls: str = "nan") -> DataFrame:
    """(year, song_key, rows): distinct chart rows per year and key.  Copies of a row agree in chart, year and position."""
    slots = chart.select("chart", "year", "position", song_key("song", "artist", nulls).alias("song_key")).distinct()
    return slots.groupBy("year", "song_key").agg(F.count(F.lit(1)).alias("rows"))


def matched_per_year(
    chart: DataFrame, files: DataFrame, stem: str = "first_dot", nulls: str = "nan", folder: str = DOWNLOAD_FOLDER
) -> DataFrame:
    """Number of pairs that ``match_downloads`` would form per year, as column ``matched``.

    No pair is formed: for each key, the number of its files is multiplied by
    the number of its chart rows.
    """
    per_key = files.filter(F.col("folder") == folder).groupBy(file_stem("filename", stem).alias("song_key")).agg(F.count(F.lit(1)).alias("files"))
    both = slots_per_key(chart, nulls).join(per_key, "song_key")
    return both.groupBy("year").agg(F.sum(F.col("rows") * F.col("files")).alias("matched"))


def per_year(df: DataFrame, name: str) -> DataFrame:
    """Rows of ``df`` per year, as column ``name``; years without rows are absent."""
    return df.groupBy("year").agg(F.count(F.lit(1)).alias(name))


def rows_at_minimum(df: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals its minimum; ties all stay.

    The minimum is a scalar subquery, computed once, so no window gathers the
    table into one partition.
    """
    return df.filter(F.col(column) == df.agg(F.min(column)).scalar())


def years_without(years: DataFrame, start: int, end: int) -> DataFrame:
    """Integer years in ``[start, end]`` absent from the ``year`` column."""
    spark = years.sparkSession
    span = spark.range(start, end + 1).select(F.col("id").cast("int").alias("year"))
    present = years.select("year").distinct()
    return span.join(present, "year", "left_anti")


def coverage_rates(chart: DataFrame, files: DataFrame, by: str = "year", total: bool = True) -> DataFrame:
    """Distinct chart rows, those without audio and the share with audio per ``by`` value.

    ``by`` is ``'year'`` or ``'decade'``; with ``total`` one more row with a null
    key covers all rows.  Chart rows are counted per key before they are joined.
    """
    stems = downloaded_stems(files).select(F.col("stem").alias("song_key"), F.lit(True).alias("there"))
    counted = slots_per_key(chart).join(stems, "song_key", "left")
    if by == "decade":
        counted = counted.withColumn("decade", (F.col("year") - F.pmod(F.col("year"), F.lit(10))).cast("int"))
    grouped = counted.rollup(by) if total else counted.groupBy(by)
    out = grouped.agg(F.sum("rows").alias("rows"), F.sum(F.when(F.col("there"), 0).otherwise(F.col("rows"))).alias("missing"))
    return out.withColumn("coverage", F.lit(1.0) - F.try_divide(F.col("missing"), F.col("rows"))).filter("rows IS NOT NULL")


def year_country_max(chart: DataFrame, mode: str = "columnwise") -> DataFrame:
    """Per year the largest country count, with a country.

    ``'columnwise'`` takes the two maxima independently: the greatest country
    name and the greatest count.  ``'argmax'`` returns the country that has the
    greatest count (ties go to the greatest name).
    """
    sizes = (
        chart.filter(F.col("country").isNotNull())
        .select("chart", "year", "position", "country").distinct()
        .groupBy("year", "country")
        .agg(F.count(F.lit(1)).alias("entries"))
    )
    if mode == "columnwise":
        return sizes.groupBy("year").agg(F.max("country").alias("country"), F.max("entries").alias("entries"))
    if mode == "argmax":
        best = F.max(F.struct("entries", "country"))
        return sizes.groupBy("year").agg(best.alias("b")).select(
            "year", F.col("b.country").alias("country"), F.col("b.entries").alias("entries")
        )
    raise ValueError("mode must be 'columnwise' or 'argmax'")


def orphan_downloads(
    chart: DataFrame, files: DataFrame, stem: str = "first_dot", nulls: str = "nan", folder: str = DOWNLOAD_FOLDER
) -> DataFrame:
    """Download files whose stem equals no chart key, with their length."""
    keys = chart.select(song_key("song", "artist", nulls).alias("song_key")).distinct()
    downloads = files.filter(F.col("folder") == folder).select(
        "filename", "length", file_stem("filename", stem).alias("stem")
    )
    return downloads.join(keys, downloads["stem"] == keys["song_key"], "left_anti").select("filename", "length")


def top_k(df: DataFrame, order: list, k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    The limit runs as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition; only those rows are ranked.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def missing_by_artist(missing: DataFrame, chart: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` artists with the most missing chart rows."""
    artists = chart.select("chart", "year", "position", "artist").distinct()
    joined = missing.select("chart", "year", "position").join(artists, ["chart", "year", "position"], "inner")
    counts = joined.filter(F.col("artist").isNotNull()).groupBy("artist").agg(F.count(F.lit(1)).alias("missing"))
    return top_k(counts, [F.desc("missing"), F.asc("artist")], k).select("rank", "artist", "missing")


def retry_candidates(missing: DataFrame, search_hits: DataFrame) -> DataFrame:
    """Missing keys that have a search hit: the top link and the number of missing rows."""
    keys = missing.groupBy("song_key").agg(F.count(F.lit(1)).alias("rows"))
    hits = best_hits(search_hits)
    return keys.join(hits, keys["song_key"] == hits["search_text"], "inner").select("song_key", "link", "rows")


def chart_download_report(chart: DataFrame, search_hits: DataFrame, files: DataFrame,
                          folder: str = DOWNLOAD_FOLDER) -> DataFrame:
    """Per chart key (non-null song and artist): top video link and download status.

    status is ``'not found'`` without a link, ``'downloaded'`` when the folder
    holds ``<key>.mp3``, and ``'failed'`` otherwise.
    """
    keys = (
        chart.filter(F.col("song").isNotNull() & F.col("artist").isNotNull())
        .select(song_key("song", "artist", "propagate").alias("song_key"))
        .distinct()
    )
    hits = best_hits(search_hits).select("search_text", "link")
    landed = (
        files.filter((F.col("folder") == folder) & F.col("filename").endswith(".mp3"))
        .select(F.expr("substring(filename, 1, char_length(filename) - 4)").alias("landed_key"))
        .distinct()
    )
    out = keys.join(hits, keys["song_key"] == hits["search_text"], "left").join(
        landed, keys["song_key"] == landed["landed_key"], "left"
    )
    status = (
        F.when(F.col("link").isNull(), F.lit("not found"))
        .when(F.col("landed_key").isNotNull(), F.lit("downloaded"))
        .otherwise(F.lit("failed"))
    )
    return out.select("song_key", "link", status.alias("status"))


def retry_report(candidates: DataFrame, files: DataFrame, retry_files: DataFrame, folder: str = DOWNLOAD_FOLDER) -> DataFrame:
    """Whether the audio of each retry candidate (song_key, link) landed in a second download run.

    ``'already there'`` when the first listing holds ``<key>.mp3``, else
    ``'recovered'`` when the second does, else ``'failed'``.
    """
    def landed(listing: DataFrame, name: str) -> DataFrame:
        mp3 = listing.filter((F.col("folder") == folder) & F.col("filename").endswith(".mp3"))
        return mp3.select(F.expr("left(filename, char_length(filename) - 4)").alias("song_key"), F.lit(True).alias(name)).distinct()

    out = candidates.join(landed(files, "before"), "song_key", "left").join(landed(retry_files, "after"), "song_key", "left")
    status = F.when(F.col("before"), "already there").when(F.col("after"), "recovered").otherwise("failed")
    return out.select("song_key", "link", status.alias("status"))
