"""Spelling variants against a comparison of all pairs of words."""

import random

import pytest

from cadenza.llm import spelling


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character makes ``b`` of ``a``."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) > len(a) + 1:
        return False
    return any(a[i + (len(a) == len(b)):] == b[i + 1:] and a[:i] == b[:i] for i in range(len(b)))


def brute_force(count, ratio=10):
    near = {w: [x for x in count if one_edit(w, x)] for w in count}
    form = {}
    for w in count:
        best = min(near[w], key=lambda x: (-count[x], x), default=None)
        form[w] = best if best and count[best] >= ratio * count[w] else None
    out = set()
    for w in count:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, count[w], len(near[w]), count.get(form[w])))
    return out


@pytest.mark.parametrize("together", [512, 3])
def test_equals_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(spelling, "MOST_TOGETHER", together)  # with 3, most groups are told apart by smaller parts
    rng = random.Random(8)
    words = {"a", "b", "ab", "aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "x" * 900, "x" * 901}
    for _ in range(40):
        base = "".join(rng.choice("abcé\U0001d4d0") for _ in range(rng.randrange(2, 12)))
        for _ in range(8):
            at, words = rng.randrange(len(base)), words | {base}
            base = base[:at] + rng.choice(["", "a", "ab", "é"]) + base[at + 1:] or "b"
    count = {w: 2 ** rng.randrange(20) for w in words}
    rows = spark.createDataFrame(list(count.items()), "word string, n int").repartition(3)
    assert {tuple(r) for r in spelling.group_variants(rows).collect()} == brute_force(count)


def test_odd_rows(spark):
    rows = spark.createDataFrame([(None, 4), ("", 4), ("abc", None), ("abd", 3)], "word string, n long")
    assert [tuple(r) for r in spelling.group_variants(rows).collect()] == [("abd", None, "abd", 3, 0, None)]
    assert spelling.group_variants(rows.limit(0)).count() == 0


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Éclairs x ÉCLAIRS1abcdefg", "w"), (2, None, None), (3, "ABCDEFG", "w"), (3, "ABCDEFG", "w")], "id int, text string, word string")
    runs = spelling.letter_runs(docs)
    assert sorted(map(tuple, runs.collect())) == [(1, "abcdefg"), (1, "Éclairs"), (1, "Éclairs"), (3, "abcdefg"), (3, "abcdefg")]
    assert [tuple(r) for r in spelling.count_words(runs, fewest=3).collect()] == [("abcdefg", 3)]
