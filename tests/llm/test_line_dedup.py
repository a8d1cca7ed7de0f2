"""Line deduplication against a brute-force search for repeated runs."""

import random

from pyspark.sql import functions as F

from cadenza.llm import line_dedup


def brute_force(docs, least_words):
    """The texts after deleting every run of enough words that occurs earlier, found by comparing all runs."""
    split = [[line for line in text.split("\n") if line.split()] for _, text in docs]
    seen, gone = {}, [set() for _ in docs]
    for d, lines in enumerate(split):
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                run = tuple(lines[i:j])
                if sum(len(line.split()) for line in run) >= least_words:
                    if seen.setdefault(run, (d, i)) != (d, i):
                        gone[d].update(range(i, j))
    out = []
    for (_, text), removed in zip(docs, gone):
        kept, place = [], 0
        for line in text.split("\n"):
            if not line.split() or place not in removed:
                kept.append(line)
            place += bool(line.split())
        out.append(("\n".join(kept), len(removed)))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(3)
    lines = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 4))) for _ in range(7)] + ["", "  "]
    docs = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 14)))) for i in range(60)]
    docs += [(100 + i, "\n".join(["x y", "z", "longer line here", "x y", "end"] * 5)) for i in range(4)]
    for least in (4, 9):
        frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
        got = {row.doc_id: (row.text, row.n_removed) for row in line_dedup.dedupe_lines(frame, least_words=least).collect()}
        assert [got[i] for i, _ in docs] == brute_force(docs, least)


def test_odd_rows(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(2, f"own\n{passage}\ntail", "a"), (1, f"{passage}", None), (3, None, "a"), (4, "", "a"), (None, "short\nshort", "a"),
            (2, f"own\n{passage}\ntail", "b"), (5, f"{passage}\n{passage}", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, N_REMOVED string").withColumn("line", F.lit(1))
    out = line_dedup.dedupe_lines(docs)
    assert out.columns == ["doc_id", "text", "line", "n_removed"]
    assert sorted(((r.doc_id or 0), r.text or "", r.n_removed) for r in out.collect()) == [
        (0, "short\nshort", 0), (1, passage, 0), (2, "own\ntail", 1), (2, "own\ntail", 1), (3, "", 0), (4, "", 0), (5, "", 2)]
    assert line_dedup.dedupe_lines(docs.filter(F.lit(False))).count() == 0
