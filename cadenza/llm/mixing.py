"""Mixing sources to target weights: how often each document is taken so that sources reach their shares.

Every document draws a number, the hash of its row.  A source that needs more
than it holds takes all its documents once or several times; of the rest of
its target it takes the documents whose draw lies below a threshold.
Thresholds come from histograms: sizes are summed by source and by the first
bits of the draw, and only the bucket in which a target is reached is split
by the next bits, until it holds one document.  Nothing is sorted, and a
larger budget takes all that a smaller one does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.skew import checkpointed, spread_join
from cadenza.operators.matching import rank_rows

DRAW_BITS = 60
BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """The number of words, runs without ASCII white space; 0 for null."""
    marks = F.regexp_replace(text, r"[^\x20\x09-\x0D]++", "w")
    return F.coalesce(F.length(F.translate(marks, " \t\n\x0b\f\r", "")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...], budget: float, most_copies: int) -> DataFrame:
    """Add ``target`` to (from, source_size): shares by weight, in the order of ``from``, of ``budget`` times all sizes.

    No target exceeds ``most_copies`` times its source's size; what is over
    goes to the other sources by weight.
    """
    place = F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int")
    weighed = checkpointed(rank_rows(sources, ["from"], "place").withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1)))
    most = F.col("source_size") * most_copies
    level, full = 0.0, -1
    while True:
        # At this many words per unit of weight, some sources are used up; the others share what these leave.
        used_up = most <= F.col("weight") * level
        sums = weighed.agg(F.count_if(used_up).alias("full"), F.sum("source_size").alias("all"), F.sum(F.when(used_up, most)).alias("given"),
                           F.sum(F.when(~used_up, F.col("weight"))).alias("weight")).first()
        if sums.full == full or not sums.weight:
            return weighed.select("from", "source_size", F.least(most.cast("double"), F.col("weight") * F.lit(level)).alias("target"))
        level, full = (budget * sums.all - (sums.given or 0)) / sums.weight, sums.full


def thresholds(rows: DataFrame, needs: DataFrame) -> DataFrame:
    """(from, below): rows of a source whose draw is under ``below`` have sizes that add up to about its ``need``."""
    open_ = needs.filter("need > 0").select("from", "need", F.lit(0).cast("long").alias("bucket"))
    done = needs.filter("need <= 0").select("from", F.lit(0).cast("long").alias("below"))
    for bits in range(BUCKET_BITS, DRAW_BITS + 1, BUCKET_BITS):
        width = 1 << DRAW_BITS - bits
        inside = rows.withColumn("bucket", F.shiftright("draw", DRAW_BITS - bits + BUCKET_BITS)).join(open_, ["from", "bucket"])
        filled = inside.groupBy("from", "need", F.shiftright("draw", DRAW_BITS - bits).alias("bucket")).agg(
            F.sum("size").alias("size"), F.min("draw").alias("least"), F.max("draw").alias("most"))
        until = F.sum("size").over(Window.partitionBy("from").orderBy("bucket"))
        crossed = filled.withColumn("before", until - F.col("size")).filter((F.col("before") < F.col("need")) & (F.col("before") + F.col("size") >= F.col("need")))
        crossed = checkpointed(crossed.withColumn("need", F.col("need") - F.col("before")))
        # One draw can't be split: it is taken if that comes closer to the target.
        one = crossed.filter((F.col("least") == F.col("most")) | F.lit(width == 1))
        done = done.unionByName(one.select("from", F.when(F.col("need") * 2 >= F.col("size"), F.col("most") + 1).otherwise(F.col("least")).alias("below")))
        open_ = crossed.filter((F.col("least") < F.col("most")) & F.lit(width > 1)).select("from", "need", "bucket")
        if open_.isEmpty():
            break
    return done


def mix_sources(docs: DataFrame, size: str = "size", source: str = "source", weights: tuple[int, ...] = (1, 2, 3),
                budget: float = 1.0, most_copies: int = 3) -> DataFrame:
    """Add source_size, target and taken to every row of ``docs``; ``taken`` is its size times how often it is taken.

    Sources get shares of ``budget`` times all sizes.  In the order of their
    names, nulls last, they weigh as ``weights`` say, over and over.  A null or negative size
    counts as 0.  The draw depends on the whole row, so reruns agree, and rows
    that are equal in every column are taken or left together.  Columns of
    ``docs`` with the names of the added ones are replaced.
    """
    added = {"source_size", "target", "taken"}
    kept = [c for c in docs.columns if c not in added]
    key = F.struct(F.col(source).isNull().alias("none"), F.coalesce(source, F.lit("")).alias("name"))
    words = F.greatest(F.coalesce(size, F.lit(0)), F.lit(0)).cast("long")
    draw = F.shiftrightunsigned(F.xxhash64(*kept), 64 - DRAW_BITS)
    rows = checkpointed(docs.select(F.struct(*kept).alias("row"), key.alias("from"), words.alias("size"), draw.alias("draw")))
    sources = checkpointed(source_targets(rows.groupBy("from").agg(F.sum("size").alias("source_size")), weights, budget, most_copies))
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    planned = sources.withColumn("copies", whole)
    cuts = thresholds(rows.select("from", "size", "draw"), planned.select("from", (F.col("target") - F.col("copies") * F.col("source_size")).alias("need")))
    placed = spread_join(rows, planned.join(cuts, "from", "left"), ["from"], F.col("draw"))
    copies = F.col("copies") + F.when(F.col("draw") < F.col("below"), 1).otherwise(0)
    return placed.select("row.*", "source_size", "target", (F.col("size") * copies).cast("long").alias("taken"))
