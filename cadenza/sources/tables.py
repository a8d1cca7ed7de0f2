"""Explicit schemas of the landed tables and readers for them.

Every table is read with a fixed schema, never inferred, so a drifting file
fails loudly instead of silently changing a column type.  A folder of tables
holds one ``<name>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cadenza.sources.csv import read_table_csv
from cadenza.sources.outputs import exists

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CHART_ENTRIES = _schema(
    ("chart", S), ("year", I), ("position", I), ("song", S), ("artist", S), ("country", S), ("genre", S)
)
WEEKLY_CHART = _schema(
    ("chart", S), ("chart_date", T.DateType()), ("rank", I), ("song", S), ("artist", S),
    ("last_week", I), ("peak_rank", I), ("weeks_on_board", I),
)
MARKET_WEEKLY_CHART = _schema(
    ("chart", S), ("market", S), ("chart_date", T.DateType()), ("rank", I), ("song", S), ("artist", S)
)
ARTIST_HITS = _schema(("artist", S), ("rank", I), ("area", S), ("tags", T.ArrayType(S)), ("fetched_at", TS))
WEB_PAGES = _schema(("url", S), ("fetched_at", TS), ("status_code", I), ("html", S))
SEARCH_HITS = _schema(
    ("search_text", S), ("rank", I), ("link", S), ("title", S), ("duration_s", I), ("searched_at", TS)
)
FILES = _schema(("folder", S), ("filename", S), ("length", L), ("modified_at", TS))
PLAYLIST_PAYLOADS = _schema(("playlist_url", S), ("fetched_at", TS), ("payload", S))
MEDIA = _schema(("path", S), ("modified_at", TS), ("length", L), ("content", T.BinaryType()))
LATENTS = _schema(
    ("clip_name", S), ("latent", T.ArrayType(T.FloatType())), ("shape", T.ArrayType(I)), ("error", S)
)
SONG_SOUNDS = _schema(("song_key", S), ("sound", T.ArrayType(T.FloatType())), ("error", S))

SCHEMAS: dict[str, T.StructType] = {
    "chart_entries": CHART_ENTRIES,
    "weekly_chart": WEEKLY_CHART,
    "market_weekly_chart": MARKET_WEEKLY_CHART,
    "artist_hits": ARTIST_HITS,
    "web_pages": WEB_PAGES,
    "search_hits": SEARCH_HITS,
    "files": FILES,
    "retry_files": FILES,
    "playlist_payloads": PLAYLIST_PAYLOADS,
    "media": MEDIA,
    "latents": LATENTS,
    "song_sounds": SONG_SOUNDS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root`` with its explicit schema.

    A table that is only there as header CSV (``<name>.csv``, a file or a
    folder) is read from that.
    """
    path = table_path(root, name)
    text = path.removesuffix(".parquet") + ".csv"
    if not exists(spark, path) and exists(spark, text):
        return read_table_csv(spark, text, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """The tables of one folder, read lazily by attribute: ``Tables(spark, root).chart_entries``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
