"""Match quality: how well the found video title matches what was searched.

Scores come from the native token-set similarity of
``cadenza.functions.fuzzy``; bands, shares, histograms and density curves are
small aggregates over the scored rows.  Nothing here gathers the scored
table into one task: ranking uses a range-partitioned sort with per-partition
offsets, and the density sums over the at most 101 distinct integer scores.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.fuzzy import with_token_set_ratio
from cadenza.functions.text import clean_title
from cadenza.operators.reports import STATUS_DOWNLOAD_ERROR, STATUS_VERIFIED
from cadenza.sources.outputs import materialize, run_dir

# Score cuts of the quality bands and their labels, best band first.
GOOD_CUT = 85
FAIR_CUT = 60
BAND_GOOD = "Boas (>85)"
BAND_FAIR = "Razoáveis (60-85)"
BAND_BAD = "Ruins (<60)"
BANDS = (BAND_GOOD, BAND_FAIR, BAND_BAD)
# Labels of the alternative rule that counts a score of exactly 85 as good.
CUT_GOOD, CUT_FAIR, CUT_BAD = "Bom (>85)", "Razoável (60-85)", "Ruim (<60)"


def recode_status(report: DataFrame, old: str = STATUS_DOWNLOAD_ERROR, new: str = STATUS_VERIFIED) -> DataFrame:
    """Replace status ``old`` by ``new``."""
    return report.withColumn("status", F.when(F.col("status") == old, F.lit(new)).otherwise(F.col("status")))


def filter_status(report: DataFrame, statuses=(STATUS_VERIFIED,)) -> DataFrame:
    """Rows whose status is one of ``statuses``."""
    return report.filter(F.col("status").isin(list(statuses)))


def score_report(report: DataFrame) -> DataFrame:
    """Clean query and video title and score their similarity, one row per report row."""
    cleaned = report.select(
        "query", "video_title", "status",
        clean_title("query").alias("query_clean"), clean_title("video_title").alias("title_clean"),
    )
    return with_token_set_ratio(cleaned, F.col("query_clean"), F.col("title_clean"), "score")


def scored_report(verified: DataFrame) -> DataFrame:
    """Relabel download errors as verified, keep verified rows and score them."""
    kept = filter_status(recode_status(verified.select("query", "video_title", "status")))
    return score_report(kept)


def quality_band(score, rule: str = "shares") -> Column:
    """Band label of a score.

    ``'shares'``: good above 85, fair 60 to 85, bad below 60.  ``'cut'``: bad
    in [0, 60), fair in [60, 85), good in [85, 101), null otherwise.
    """
    s = F.col(score) if isinstance(score, str) else score
    if rule == "shares":
        return F.when(s > GOOD_CUT, F.lit(BAND_GOOD)).when(s >= FAIR_CUT, F.lit(BAND_FAIR)).when(
            s < FAIR_CUT, F.lit(BAND_BAD)
        )
    if rule == "cut":
        return (
            F.when((s >= 0) & (s < FAIR_CUT), F.lit(CUT_BAD))
            .when((s >= FAIR_CUT) & (s < GOOD_CUT), F.lit(CUT_FAIR))
            .when((s >= GOOD_CUT) & (s < 101), F.lit(CUT_GOOD))
        )
    raise ValueError("rule must be 'shares' or 'cut'")


def good_matches(scored: DataFrame, threshold: int = GOOD_CUT) -> DataFrame:
    """Scored rows with score strictly above ``threshold``."""
    return scored.filter(F.col("score") > threshold)


def band_shares(scored: DataFrame) -> DataFrame:
    """Rows and share of each band; always three rows, shares null on empty input."""
    counts = scored.agg(
        F.count_if(F.col("score") > GOOD_CUT).alias("good"),
        F.count_if((F.col("score") >= FAIR_CUT) & (F.col("score") <= GOOD_CUT)).alias("fair"),
        F.count_if(F.col("score") < FAIR_CUT).alias("bad"),
        F.count(F.lit(1)).alias("n"),
    )
    long = counts.select(
        "n",
        F.explode(
            F.array(
                F.struct(F.lit(BAND_GOOD).alias("band"), F.col("good").alias("rows")),
                F.struct(F.lit(BAND_FAIR).alias("band"), F.col("fair").alias("rows")),
                F.struct(F.lit(BAND_BAD).alias("band"), F.col("bad").alias("rows")),
            )
        ).alias("b"),
    )
    return long.select(
        F.col("b.band").alias("band"), F.col("b.rows").alias("rows"),
        F.try_divide(F.col("b.rows").cast("double"), F.col("n").cast("double")).alias("share"),
    )


def rank_rows(df: DataFrame, order: list, rank_name: str = "rank") -> DataFrame:
    """Add a 1-based position in ``order`` without moving all rows into one task.

    The table is range-partitioned, sorted and written once with each row's
    partition and place; its rank is its place plus the number of rows in
    earlier partitions.  The offsets table has one row per partition.
    """
    ordered = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__mid")
    )
    ordered = materialize(ordered, f"{run_dir(df.sparkSession, 'ranked')}/sorted")
    sizes = ordered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    )
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    ranked = ordered.join(F.broadcast(offsets), "__pid").select(
        "*", (F.coalesce(F.col("__off"), F.lit(0)) + local + 1).alias(rank_name)
    )
    return ranked.drop("__pid", "__mid", "__off")


def rank_by_similarity(scored: DataFrame) -> DataFrame:
    """Scored rows best first (score desc, query asc, title asc, nulls first) with their rank."""
    order = [F.desc("score"), F.asc_nulls_first("query"), F.asc_nulls_first("video_title")]
    return rank_rows(scored.select("query", "video_title", "score"), order).select(
        "rank", "query", "video_title", "score"
    )


def _score_range(scored: DataFrame) -> DataFrame:
    """One row (none without scores): the observed bounds, widened by 0.5 when all scores are equal."""
    stats = scored.agg(
        F.min("score").cast("double").alias("smin"), F.max("score").cast("double").alias("smax"),
        F.count("score").alias("n"),
    ).filter(F.col("n") > 0)
    same = F.col("smin") == F.col("smax")
    return stats.select(
        "smin", "smax", "n",
        F.when(same, F.col("smin") - 0.5).otherwise(F.col("smin")).alias("lo"),
        F.when(same, F.col("smax") + 0.5).otherwise(F.col("smax")).alias("hi"),
    )


def score_histogram(scored: DataFrame, bins: int = 20) -> DataFrame:
    """``bins`` equal-width bins over the observed score range, empty bins included.

    Bin i covers [lo + (i-1) w, lo + i w); the last also holds the maximum.
    The bin index is ``floor(bins * (s - lo) / (hi - lo)) + 1``, which puts an
    integer score lying on a bin edge in the right bin.  The bounds are scalar
    subqueries, computed once.
    """
    rng = _score_range(scored)
    bounds = rng.select(F.struct("lo", "hi")).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    s = F.col("score").cast("double")
    idx = F.least(F.floor(F.lit(float(bins)) * (s - lo) / (hi - lo)) + 1, F.lit(bins)).cast("int")
    binned = scored.filter(F.col("score").isNotNull()).select(idx.alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = rng.select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
        (F.col("lo") + F.col("bin") * w).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )


def score_density(scored: DataFrame, points: int = 200, bins: int = 20) -> DataFrame:
    """Gaussian kernel density of the scores on ``points`` points, scaled to the histogram.

    Bandwidth is Scott's rule, ``stddev_samp * n^(-1/5)``; value = density *
    n * histogram bin width.  No rows with fewer than two distinct scores.
    Scores are integers from 0 to 100, so the kernel sum runs over at most 101
    (score, count) pairs gathered into one array, sorted so the sum does not
    depend on partitioning.
    """
    sd = scored.agg(F.stddev_samp("score")).scalar()
    per_score = scored.filter(F.col("score").isNotNull()).groupBy("score").agg(F.count(F.lit(1)).alias("c"))
    one = per_score.agg(
        F.array_sort(F.collect_list(F.struct("score", "c"))).alias("sc"), F.sum("c").alias("n"),
        F.min("score").cast("double").alias("smin"), F.max("score").cast("double").alias("smax"),
        F.count(F.lit(1)).alias("distinct"),
    ).filter(F.col("distinct") >= 2)
    h = sd * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    step = (F.col("smax") - F.col("smin")) / F.lit(float(points - 1))
    grid = one.select(
        "sc", "n", "smin", "smax", h.alias("h"),
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
    ).withColumn("x", F.col("smin") + F.col("point") * step)
    kernel = F.aggregate(
        "sc", F.lit(0.0),
        lambda acc, e: acc + e["c"] * F.exp(-F.pow(F.col("x") - e["score"], 2) / (2 * F.pow(F.col("h"), 2))),
    )
    density = kernel / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    width = (F.col("smax") - F.col("smin")) / F.lit(float(bins))
    return grid.select(F.col("point").cast("int").alias("point"), "x", (density * F.col("n") * width).alias("value"))


def approx_score_quantiles(scored: DataFrame, qs=(0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the scores, each a value some row takes; rank error about 1/accuracy."""
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    agg = scored.agg(
        F.percentile_approx("score", qarr, accuracy).alias("v"), F.count("score").alias("n")
    ).filter(F.col("n") > 0)
    return agg.select(F.explode(F.arrays_zip(qarr.alias("q"), F.col("v").alias("score"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.score").cast("int").alias("score")
    )


def good_match_rate_by_mode(plan: DataFrame, scored: DataFrame, threshold: int = GOOD_CUT) -> DataFrame:
    """Per search mode: plan rows paired with scored rows of their query, good pairs and the share."""
    pairs = plan.select("query", "search_mode").join(scored.select("query", "score"), "query", "inner")
    agg = pairs.groupBy("search_mode").agg(
        F.count(F.lit(1)).alias("scored"), F.count_if(F.col("score") > threshold).alias("good")
    )
    return agg.withColumn("share", F.try_divide(F.col("good").cast("double"), F.col("scored").cast("double")))


def better_hits(queries: DataFrame, search_hits: DataFrame, suffix: str = " audio", threshold: int = GOOD_CUT) -> DataFrame:
    """For each query whose chosen video is no good match, the best one among all its hits, if that scores higher.

    The chosen video is the first hit for query + ``suffix``, or for the bare
    query without any.  Both have the score that ``score_report`` gives; of
    equal scores the earlier hit in that order wins.
    """
    texts = queries.select("query").distinct().select("query", F.explode(F.array(
        F.struct(F.concat("query", F.lit(suffix)).alias("search_text"), F.lit(0).alias("turn")),
        F.struct(F.col("query").alias("search_text"), F.lit(1).alias("turn")))).alias("text")).select("query", "text.*")
    hits = search_hits.select("search_text", "rank", "link", "title").distinct()
    found = texts.join(hits, "search_text").withColumns({"query_clean": clean_title("query"), "title_clean": clean_title("title")})
    scored = with_token_set_ratio(found, F.col("query_clean"), F.col("title_clean"), "score")
    video, order = F.struct("link", "title", "score"), F.struct("turn", "rank")
    best = scored.groupBy("query").agg(
        F.min_by(video, order).alias("old"), F.min_by(video, F.struct(-F.col("score"), "turn", "rank")).alias("new"))
    return best.filter((F.col("old.score") <= threshold) & (F.col("new.score") > F.col("old.score"))).select(
        "query", F.col("old.link").alias("old_link"), F.col("old.score").alias("old_score"),
        F.col("new.link").alias("link"), F.col("new.title").alias("video_title"), F.col("new.score").alias("score"))
