"""Flat playlist listings landed as JSON text, one payload per playlist fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Only the fields the jobs read; other keys of a payload or an entry are ignored.  Entries are
# first read as raw JSON text, so one malformed element cannot void its whole playlist.
PAYLOAD_SCHEMA = T.ArrayType(T.StructType([T.StructField("entries", T.ArrayType(T.StringType()))]))
ENTRY_SCHEMA = T.StructType([T.StructField("url", T.StringType()), T.StructField("title", T.StringType())])


def latest_payloads(payloads: DataFrame) -> DataFrame:
    """The latest fetch of each playlist: (playlist_url, payload)."""
    return payloads.groupBy("playlist_url").agg(F.max_by("payload", "fetched_at").alias("payload"))


def flatten_playlists(payloads: DataFrame) -> DataFrame:
    """One row per non-null entry of each playlist's latest payload.

    Invalid JSON, a payload that is not an object, and a missing, null or
    non-array ``entries`` give no rows.  ``entry_index`` is the 0-based
    position of the entry in its array, counting null entries.
    """
    # Read as the only element of an array, a payload with text after its object is no longer valid, nor is a list of objects.
    wrapped = F.concat(F.lit("["), F.col("payload"), F.lit("]"))
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    parsed = latest_payloads(payloads).select("playlist_url", F.from_json(wrapped, PAYLOAD_SCHEMA, options).alias("docs"))
    parsed = parsed.filter(F.size("docs") == 1).select("playlist_url", F.col("docs")[0].alias("doc"))
    entries = parsed.select("playlist_url", F.posexplode(F.col("doc.entries")).alias("entry_index", "raw"))
    entry = F.from_json("raw", ENTRY_SCHEMA, {"mode": "PERMISSIVE"})
    return entries.filter(F.col("raw").isNotNull()).select(
        "playlist_url",
        F.col("entry_index").cast("int").alias("entry_index"),
        entry["url"].alias("url"),
        entry["title"].alias("title"),
    )


def videos_per_playlist(payloads: DataFrame, videos: DataFrame) -> DataFrame:
    """Videos found per distinct playlist URL, 0 for playlists that gave none."""
    urls = payloads.select("playlist_url").distinct()
    counts = videos.groupBy("playlist_url").agg(F.count(F.lit(1)).alias("videos"))
    return urls.join(counts, "playlist_url", "left").select(
        "playlist_url", F.coalesce(F.col("videos"), F.lit(0)).cast("long").alias("videos")
    )
