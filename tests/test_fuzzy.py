"""The native token-set score against a plain Python statement of its definition.

The title pairs below are made up for the tests.
"""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadenza.functions.fuzzy import lcs_length, with_token_set_ratio


def lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, d in enumerate(b):
            cur.append(prev[j] + 1 if ch == d else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def ratio(u: str, v: str) -> float:
    total = len(u) + len(v)
    return 0.0 if total == 0 else 100 * (1 - (total - 2 * lcs(u, v)) / total)


def definition_score(a: str | None, b: str | None) -> int:
    def tokens(s):
        s = "".join(ch for ch in (s or "") if not 128 <= ord(ch) <= 255).lower()
        return {t for t in re.split(r"[\W_]+", s) if t}

    ta, tb = tokens(a), tokens(b)
    if not ta or not tb:
        return 0
    t0 = " ".join(sorted(ta & tb))
    t1 = (t0 + " " + " ".join(sorted(ta - tb))).strip()
    t2 = (t0 + " " + " ".join(sorted(tb - ta))).strip()
    if t0 and (not ta - tb or not tb - ta):
        return 100
    return round(max(ratio(t0, t1), ratio(t0, t2), ratio(t1, t2)))


def scores(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    return [r.s for r in with_token_set_ratio(df, F.col("a"), F.col("b"), "s").select("s").collect()]


def test_examples(spark):
    pairs = [
        ("autumn leaves joseph kosma", "autumn leaves"),
        ("blue bossa kenny dorham", "joe henderson blue bossa"),
        ("so what miles davis", "cooking pasta at home"),
        ("canção", "cancao"),
        ("misty", ""),
        (None, "x"),
    ]
    assert scores(spark, pairs) == [100, 64, 40, 80, 0, 0]


ALPHABET = "abcde xyz-_çãéЖжё12"


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet=ALPHABET, max_size=24), st.text(alphabet=ALPHABET, max_size=24)),
                min_size=1, max_size=25))
def test_matches_definition(spark, pairs):
    assert scores(spark, pairs) == [definition_score(a, b) for a, b in pairs]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="abc d", max_size=12), st.text(alphabet="abc d", max_size=12)),
                min_size=1, max_size=25))
def test_lcs_identity(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r.n for r in df.select(lcs_length(F.col("a"), F.col("b")).alias("n")).collect()]
    assert got == [lcs(a, b) for a, b in pairs]
