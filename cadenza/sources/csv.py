"""CSV exchange format: UTF-8 with a header row and quoted fields.

Titles hold commas, quotes and sometimes newlines, so fields are escaped with
a doubled quote, read with ``multiLine`` and written without trimming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}
_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_table_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV with an explicit schema; a missing path is an error."""
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)


def write_table_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV under ``path``, replacing what was there."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_text_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The named columns of header CSV files as text, in any order of columns; empty text is null.

    All files of ``path`` have the same header.
    """
    raw = spark.read.options(**_READ_OPTIONS).option("inferSchema", "false").csv(path)
    return raw.select(*(F.nullif(F.col(f"`{name}`"), F.lit("")).alias(name) for name in columns))


CATALOGUE_TEXT = T.StructType(
    [T.StructField("title", T.StringType()), T.StructField("author", T.StringType()),
     T.StructField("year", T.StringType())]
)


def read_catalogue_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a (title, author, year) catalogue CSV whose year may be written as ``1959.0``.

    The year is read as text and converted through a double, so a float-formatted
    year or an empty cell gives an integer or null instead of failing the read.
    """
    raw = read_table_csv(spark, path, CATALOGUE_TEXT)
    return raw.select("title", "author", F.col("year").try_cast("double").cast("int").alias("year"))
