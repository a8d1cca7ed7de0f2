"""Small table operators shared by the workflows: projection, union, rejects and joins on skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, keep: Iterable[str] | None = None, drop: Iterable[str] = (),
            add: Mapping[str, Column | object] | None = None) -> DataFrame:
    """Select and order ``keep`` (all columns when None), drop ``drop``, then add columns.

    Values in ``add`` are Columns or constants.
    """
    out = df.select(*keep) if keep is not None else df
    out = out.drop(*drop)
    if add:
        out = out.withColumns({k: v if isinstance(v, Column) else F.lit(v) for k, v in add.items()})
    return out


def union_sources(*frames: DataFrame) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def split_rejects(df: DataFrame, error: str = "error") -> tuple[DataFrame, DataFrame]:
    """Rows without an error, and the rejects that carry one (both keep every column).

    Persist or write ``df`` first when both halves are used, so it is computed once.
    """
    return df.filter(F.col(error).isNull()), df.filter(F.col(error).isNotNull())


def salted_join(big: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner",
                hot_from: DataFrame | None = None) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``on`` with the rows of hot keys of ``big`` dealt over many tasks.

    With n shuffle partitions, a key is hot when it holds more than 1/(16n) of
    the rows of ``hot_from`` (``big`` by default; pass the raw table when
    ``big`` is costly to recompute).  A sketch of fixed size finds the hot keys
    in one pass, and their list, of at most 16n rows, is broadcast.  Each gets
    salts in proportion to its share, so that no salt has over a sixteenth
    of what a task gets on average, however large the key is; rows of
    ``small`` are repeated once per salt of their key.  Rows of ``big`` with a null key
    match nothing and are salted too; every other row keeps salt 0.  The
    result equals the plain join for ``inner``, ``left``, ``left_semi`` and
    ``left_anti``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    parts = 16 * int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tracked = min(8 * parts, 1_000_000)
    source = (hot_from if hot_from is not None else big).select(F.xxhash64(*keys).alias("__key"))
    top = source.agg(F.expr(f"approx_top_k(__key, {min(parts, tracked)}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    hot = top.select("n", F.explode("top").alias("top")).select(
        F.col("top.item").alias("__key"), F.least(F.ceil(F.col("top.count") * parts / F.col("n")), F.lit(parts)).cast("int").alias("__salts"))
    hot = F.broadcast(hot.filter("__salts > 1"))

    def marked(df: DataFrame) -> DataFrame:
        return df.withColumn("__key", F.xxhash64(*keys)).join(hot, "__key", "left").drop("__key")

    no_key = reduce(Column.__or__, [F.col(k).isNull() for k in keys])
    salts = F.when(no_key, F.lit(parts)).otherwise(F.coalesce("__salts", F.lit(1)))
    row = F.xxhash64(*[F.col(c) for c in big.columns])
    big_salted = marked(big).withColumn("__salt", F.pmod(row, salts).cast("int")).drop("__salts")
    every_salt = F.sequence(F.lit(0), F.coalesce("__salts", F.lit(1)) - 1)
    small_salted = marked(small).withColumn("__salt", F.explode(every_salt)).drop("__salts")
    return big_salted.join(small_salted, keys + ["__salt"], how).drop("__salt")


def likely_matches(df: DataFrame, column: str, keys: DataFrame, on: str, bits: int = 1 << 28) -> DataFrame:
    """The rows of ``df`` whose ``column`` is among ``keys[on]``, and a few others.

    The keys are hashed into bitmaps, built where the keys are and broadcast
    (at most ``bits / 8`` bytes, 32 MB), so rows are picked in the scan of a
    table of any size and never shuffled.  With ten million keys, one other
    row in 27 passes.  Join the (small) results to ``keys`` afterwards to drop
    those.
    """
    def place(value) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(bits))

    maps = keys.filter(F.col(on).isNotNull()).groupBy(F.bitmap_bucket_number(place(on)).alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place(on))).alias("__bits"))
    placed = df.withColumn("__bucket", F.bitmap_bucket_number(place(column))).join(F.broadcast(maps), "__bucket")
    at = F.bitmap_bit_position(place(column))
    byte = F.conv(F.hex(F.substr("__bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return placed.filter(F.getbit(byte, (at % 8).cast("int")) == 1).select(*df.columns)
