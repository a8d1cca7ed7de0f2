"""Benchmark items planted in made-up documents, whole and reworded."""

import random

from pyspark.sql import functions as F

from cadenza.llm import leaks


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_longest_common_subsequence():
    import numpy as np

    rng = np.random.default_rng(2)
    for _ in range(300):
        a, b = (rng.integers(0, 6, rng.integers(0, 90)) for _ in range(2))
        assert leaks.longest_common(a, b) == longest_common(a.tolist(), b.tolist())


def test_planted_items(spark):
    rng = random.Random(9)
    common, rare = [f"c{i}" for i in range(30)], [f"r{i}" for i in range(20_000)]
    prose = lambda n: [rng.choice(common) if rng.random() < 0.6 else rng.choice(rare) for _ in range(n)]
    items = [prose(rng.randint(12, 130)) for _ in range(25)]
    docs = [prose(rng.choice([3, 40, 400])) for _ in range(400)]
    planted = set()
    for i, item in enumerate(items):
        docs.append(prose(rng.randint(0, 200)) + item + prose(rng.randint(0, 200)))
        planted.add((len(docs) - 1, i))
        # Every seventh word changed, the answer at the end kept.
        docs.append(prose(50) + [w if k % 7 or k >= len(item) * 0.7 else "new" for k, w in enumerate(item)] + prose(70))
        planted.add((len(docs) - 1, i))
    docs.append([w for item in items[:3] for w in item])
    planted |= {(len(docs) - 1, i) for i in range(3)}
    documents = spark.createDataFrame([(i, " ".join(words).upper()) for i, words in enumerate(docs)], "doc_id long, text string").repartition(4)
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id int, text string")
    for size in (5_000, 12):
        found = leaks.mark_leaks(documents, benchmark, block_items=size).select("doc_id", F.explode("leaks.item").alias("item"))
        assert {tuple(row) for row in found.collect()} == planted


def test_item_in_a_third_of_all_documents(spark):
    rng = random.Random(4)
    common, rare = [f"c{i}" for i in range(30)], [f"r{i}" for i in range(20_000)]
    prose = lambda n: [rng.choice(common) if rng.random() < 0.6 else rng.choice(rare) for _ in range(n)]
    items = [prose(24) for _ in range(10)]
    for length in (4, 60):
        docs = [prose(length) + (items[0] if i % 3 == 0 else prose(24)) + prose(length) for i in range(1500)]
        docs[1] = prose(length) + items[1] + prose(length)
        documents = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(docs)], "doc_id long, text string").repartition(4)
        benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id int, text string")
        found = leaks.mark_leaks(documents, benchmark).select("doc_id", F.explode("leaks.item").alias("item"))
        assert {tuple(row) for row in found.collect()} == {(1, 1), *((i, 0) for i in range(0, 1500, 3))}


def test_distinct_counts():
    import numpy as np

    rng = np.random.default_rng(3)
    for n in (1, 10, 1_000, 100_000):
        slots = np.zeros(200 * leaks.SLOTS)
        for group in range(200):
            hashed = rng.integers(0, 1 << 64, n, np.uint64)
            leaks.note_distinct(slots, np.full(2 * n, group), np.tile(hashed, 2))
        assert abs(leaks.distinct_counts(slots).mean() / n - 1) < 0.15


def test_odd_rows(spark):
    item = " ".join(f"word{i}" for i in range(20))
    docs = spark.createDataFrame([(1, None, "x"), (None, item, "x"), (3, "", "x"), (3, f"so {item}", None), (3, f"so {item}", None)], "doc_id long, text string, LEAKS string")
    benchmark = spark.createDataFrame([("a", item), ("a", item), ("b", None), (None, ""), ("c", "too short")], "item_id string, text string")
    marked = leaks.mark_leaks(docs, benchmark)
    assert marked.columns == ["doc_id", "text", "leaks"]
    assert sorted((row.text or "", sorted({leak["item"] for leak in row.leaks})) for row in marked.collect()) == [
        ("", []), ("", []), (f"so {item}", ["a"]), (f"so {item}", ["a"]), (item, ["a"])]
    assert leaks.mark_leaks(docs, benchmark.filter(F.lit(False))).filter("size(leaks) > 0").count() == 0
    assert leaks.mark_leaks(docs.filter(F.lit(False)), benchmark).count() == 0
