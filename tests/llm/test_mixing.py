"""Mixes against plain statements of targets and totals."""

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from cadenza.llm import mixing


def targets(sizes, weights, budget=1.0, most=3):
    """The shares by weight, given out again until no source gets more than ``most`` times its size."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left = {}, budget * sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in full]
        level = left / (sum(weight[s] for s in open_) or 1)
        over = [s for s in open_ if level * weight[s] >= most * sizes[s]]
        if not over:
            return full | {s: level * weight[s] for s in open_}
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]


def mixed(spark, rows, **options):
    docs = spark.createDataFrame(rows, "id long, source string, size long, taken string").repartition(3)
    return mixing.mix_sources(docs, **options).collect()


def test_targets_are_met(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["hot"] * 9 + ["a", "é", "B", None]), rng.choice([1, 3, 20, 40]), "x") for i in range(6000)]
    rows += [(7000 + i, "tiny", 5, "x") for i in range(4)]
    sizes = defaultdict(int)
    for _, source, size, _ in rows:
        sizes[source] += size
    for weights, budget in (((1, 2, 3), 1.0), ((5, 1), 0.3), ((1, 2, 3), 3.0)):
        want, taken = targets(sizes, weights, budget), defaultdict(int)
        for row in mixed(spark, rows, weights=weights, budget=budget):
            assert row.source_size == sizes[row.source] and abs(row.target - want[row.source]) < 1e-6 * want[row.source]
            assert row.taken % row.size == 0 and row.taken <= 3 * row.size
            taken[row.source] += row.taken
        assert all(abs(taken[s] - want[s]) <= 20 for s in sizes)


def test_larger_budgets_take_what_smaller_ones_do(spark):
    rows = [(i, f"s{i % 3}", 1 + i % 7, None) for i in range(900)]
    small, large, again = ({r.id: r.taken for r in mixed(spark, rows, budget=b)} for b in (0.4, 0.6, 0.4))
    assert small == again and all(large[i] >= small[i] for i in small)


def test_odd_rows(spark):
    rows = [(None, None, None, None), (1, "a", 0, None), (2, "b", -4, None), (3, "c", 6, None), (3, "c", 6, None)]
    got = {(r.id, r.source, r.source_size, r.target, r.taken) for r in mixed(spark, rows)}
    assert got == {(None, None, 0, 0, 0), (1, "a", 0, 0, 0), (2, "b", 0, 0, 0), (3, "c", 12, 12, 6)}
    assert mixed(spark, rows[:1])[0].taken == 0 and mixing.mix_sources(spark.createDataFrame(rows, "id long, source string, size long, x int").limit(0)).count() == 0


def test_word_count(spark):
    texts = [None, "", " \n\t", "one", "  a\vb \r\n c\xa0d ", "é\U0001f600 x" * 50, "w w\fww"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1).select(mixing.word_count(F.col("text"))).collect()]
    assert got == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
