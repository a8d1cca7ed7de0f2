"""Helpers for jobs over skewed data on a cluster: a join that spreads every key, and shared checkpoints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadenza.sources.outputs import shared_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder, which outlives lost executors."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        folder = shared_dir(df.sparkSession)
        if not context.getCheckpointDir():
            context.setCheckpointDir(f"{folder}/checkpoints")
    return df.checkpoint()


def schema_of(df: DataFrame, more: str) -> StructType:
    """The schema of ``df`` with further columns, given as "name type, ..."."""
    return StructType([*df.schema.fields, *StructType.fromDDL(more).fields])


def spread_join(large: DataFrame, small: DataFrame, keys: list[str], by: Column, how: str = "left", parts: int = 16) -> DataFrame:
    """Equi-join on ``keys``, with the rows of each key of ``large`` dealt over ``parts`` tasks by a hash of ``by``.

    Each row of ``small`` is repeated for every part, so it should hold few
    rows next to ``large``.  The result is that of the plain join, for inner,
    left, left_semi and left_anti joins.
    """
    dealt = large.withColumn("__part", F.pmod(F.xxhash64(by), F.lit(parts)).cast("int"))
    repeated = small.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(repeated, [*keys, "__part"], how).drop("__part")
