"""Near-duplicate groups against a comparison of all pairs."""

import random
import re
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm import similar_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(docs):
    sets = []
    for _, text in docs:
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(docs):
        least[find(i)] = min(doc, least.get(find(i), doc))
    return [(doc, len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(docs)]


@pytest.mark.parametrize("bins, rounds, crowded", [(1 << 21, 1, 64), (64, 0, 64), (1 << 12, 1, 1)])
def test_equals_brute_force(spark, monkeypatch, bins, rounds, crowded):
    monkeypatch.setattr(similar_texts, "BINS", bins)  # fewer bins make other shingles common
    monkeypatch.setattr(similar_texts, "CROWDED", crowded)
    rng = random.Random(11)
    docs = []
    for group in range(25):
        base = [f"W{rng.randrange(400)}" for _ in range(rng.choice([3, 7, 12, 19, 40, 120]))]
        for _ in range(rng.choice([1, 2, 5, 12])):
            copy = [word if rng.random() > rng.choice([0, 0.01, 0.04]) else f"w{rng.randrange(400)}" for word in base]
            docs.append(" ".join(copy[rng.randrange(3):]))
    passage = " ".join(f"p{i}" for i in range(30))
    docs += [f"{passage} {' '.join(f'u{rng.randrange(10**6)}' for _ in range(rng.choice([3, 8, 15, 40])))}" for _ in range(40)]
    docs += ["", "  \n", "one", "ONE", "one two", "É a b", "é a b"]
    rng.shuffle(docs)
    docs = [(7 * i, text) for i, text in enumerate(docs)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = sorted(map(tuple, similar_texts.similar_groups(frame, rounds=rounds).collect()))
    assert got == sorted(brute_force(docs))


def test_odd_rows(spark):
    rows = [(1, None, 0), (None, "a b c", 1), (3, "a b c", 2), (3, "a b c", 2), (2, "A B\nc", 5), (9, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node long")
    got = sorted(map(str, (tuple(r) for r in similar_texts.similar_groups(docs).collect())))
    assert got == sorted(map(str, [(1, 0, 1), (None, 1, 2), (3, 1, 2), (3, 1, 2), (2, 1, 2), (9, 0, 9)]))
    assert similar_texts.similar_groups(docs.filter(F.lit(False))).count() == 0


def test_near_copy_without_id(spark):
    words = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(4, " ".join(words)), (None, " ".join(words[2:])), (None, "something else")], "doc_id long, text string")
    got = {(row.n_shingles, row.component_id) for row in similar_texts.similar_groups(docs).collect()}
    assert got == {(56, 4), (54, 4), (1, None)}


def test_signatures_of_similar_sets_meet():
    rng = np.random.default_rng(4)
    for _ in range(400):
        n = int(rng.integers(1, 60))
        a = rng.integers(0, 2**63, n, dtype=np.uint64)
        common = rng.random(similar_texts.BINS) < rng.random()
        b = np.concatenate([rng.permutation(a)[int(rng.integers(0, n // 4 + 1)):], rng.integers(0, 2**63, int(rng.integers(0, n // 5 + 1)), dtype=np.uint64)])
        a, b = np.unique(a), np.unique(b)
        both = len(np.intersect1d(a, b))
        if len(b) and 100 * both >= 75 * (len(a) + len(b) - both):
            pairs = zip(similar_texts.signatures(a, common, 75), similar_texts.signatures(b, common, 75))
            assert any(len(np.intersect1d(x, y)) for x, y in pairs)


def test_texts_stay_where_they_are_read(spark, monkeypatch):
    docs = spark.createDataFrame([(i, " ".join(f"w{i // 2}_{k}" for k in range(i % 2, 60))) for i in range(8)], "doc_id long, text string")
    plans = []

    def recorded(table, checkpointed=similar_texts.checkpointed):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return checkpointed(table)

    monkeypatch.setattr(similar_texts, "checkpointed", recorded)
    most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to send to all tasks
    try:
        got = sorted((row.doc_id, row.component_id) for row in similar_texts.similar_groups(docs).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
    assert got == [(i, i - i % 2) for i in range(8)]
    assert not [plan for plan in plans if "SortMergeJoin [doc" in plan]


def test_large_group_forms_few_pairs(spark, monkeypatch):
    rng = random.Random(3)
    base = [f"b{i}" for i in range(150)]  # made-up near copies: each replaces another share of its words
    docs = [(i, " ".join(word if rng.random() > i / 4000 else f"x{rng.randrange(10**6)}" for word in base)) for i in range(400)]
    compared = []

    def counted(pairs, *rest, possible=similar_texts.possible):
        compared.append(pairs.count())
        return possible(pairs, *rest)

    monkeypatch.setattr(similar_texts, "possible", counted)
    got = sorted(map(tuple, similar_texts.similar_groups(spark.createDataFrame(docs, "doc_id long, text string").repartition(4)).collect()))
    assert got == sorted(brute_force(docs))
    assert sum(compared) < 10 * len(docs)


def test_keeps_little_on_disk(spark):
    rng = random.Random(8)
    docs = [(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(2000))) for i in range(150)]
    docs += [(i + 150, text + " more") for i, text in docs[:50]]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(2)
    similar_texts.checkpointed(spark.range(1))  # sets the folder, if no other has

    def kept():
        return sum(path.stat().st_size for path in Path(urlparse(spark.sparkContext.getCheckpointDir()).path).rglob("part-*"))

    before = kept()
    got = sorted((row.doc_id, row.component_id) for row in similar_texts.similar_groups(table).collect())
    assert got == [(i, i % 150) for i in range(200)]
    assert kept() - before < 0.15 * sum(len(text) for _, text in docs)
