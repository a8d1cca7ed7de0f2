"""Edge cases of the string expressions, on small rows built here.

Song titles, names and credits below are made up for the tests.
"""

from __future__ import annotations

import os

from bruteforce import clean, parse_credit
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadenza.functions import text as tx


def one(spark, expr, *values, schema="a string, b string"):
    cols = [c.split()[0] for c in schema.split(",")][: len(values)]
    df = spark.createDataFrame([tuple(values)], ", ".join(schema.split(",")[: len(values)]))
    return df.select(expr(*[F.col(c) for c in cols]).alias("r")).first().r


def test_song_key(spark):
    assert one(spark, tx.song_key, "Blue Moon", "Ana Lee Jr.") == "BlueMoon-AnaLeeJr."
    assert one(spark, tx.song_key, None, "Ana Lee") == "nan-AnaLee"
    assert one(spark, lambda s, a: tx.song_key(s, a, "propagate"), None, "Ana Lee") is None
    # Only U+0020 is removed; a tab and a no-break space stay.
    assert one(spark, tx.song_key, "A\tB C", "D E") == "A\tB C-DE"


def test_stems(spark):
    names = ["BlueMoon-AnaLeeJr..mp3", ".DS_Store", "noext", "a.b.mp3", ".mp3", "Jr..mp3", "...", "a.", ".a.b"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    rows = df.select("n", tx.first_dot_stem("n").alias("f"), tx.last_dot_stem("n").alias("s"),
                     tx.extension("n").alias("e")).collect()
    for r in rows:
        assert r.f == r.n.split(".")[0]
        assert (r.s, r.e) == os.path.splitext(r.n), r.n


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="ab.. _é", min_size=0, max_size=8), min_size=1, max_size=20))
def test_last_dot_split_matches_splitext(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    for r in df.select("n", tx.last_dot_stem("n").alias("s"), tx.extension("n").alias("e")).collect():
        assert (r.s, r.e) == os.path.splitext(r.n), r.n


def test_sanitize_filename(spark):
    assert one(spark, tx.sanitize_filename, 'AC/DC: "Who?"') == "ACDC Who"
    long = "x" * 151
    assert one(spark, tx.sanitize_filename, long) == "x" * 150
    assert one(spark, tx.sanitize_filename, "ç" * 160) == "ç" * 150


def test_parse_credit(spark):
    def parse(text):
        r = one(spark, tx.parse_credit, text)
        return (r.year, r.author)

    assert parse("1945 – Joseph Kosma / Johnny Mercer") == (1945, "Joseph Kosma / Johnny Mercer")
    assert parse("1959 - Miles Davis\nsecond line") == (1959, "Miles Davis")
    assert parse("1950 - A 1960 – B") == (1960, "B")
    assert parse("Traditional") == (None, "Traditional")
    assert parse("Composed in 1959") == (None, None)
    assert parse(None) == (None, None)
    assert parse("   ") == (None, None)


def test_resolve_link(spark):
    base = "https://x.test/"
    f = lambda h: one(spark, lambda c: tx.resolve_link(c, base), h)
    assert f("/a") == "https://x.test/a"
    assert f("a") is None
    assert f("#top") is None
    assert f("https://x.test/b") == "https://x.test/b"
    assert f("//other.host/x") == "https://x.test//other.host/x"


def test_clean_title(spark):
    assert one(spark, tx.clean_title, "Autumn Leaves (Official Video) [HD]") == "autumn leaves"
    assert one(spark, tx.clean_title, "Oliver Nelson Lyrics") == "or nelson s"
    assert one(spark, tx.clean_title, None) == ""
    assert one(spark, lambda c: tx.clean_title(c, whole_words=True), "Oliver Nelson Lyrics") == "oliver nelson"
    assert one(spark, tx.clean_title, "Ночь  Live (2020) — «Тест»") == "ночь тест"


def test_file_query_key_and_primary_author(spark):
    assert one(spark, tx.file_query_key, "temp_My Song - Keith Jarrett") == "My Song Keith Jarrett"
    assert one(spark, tx.primary_author, "  A / B ") == "A"


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=" \t\n  　\x1cab", max_size=6), min_size=1, max_size=10))
def test_strip_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for r in df.select("v", tx.strip_text("v").alias("s"), tx.is_blank("v").alias("b")).collect():
        assert r.s == r.v.strip()
        assert r.b == (r.v.strip() == "")


TITLE_ALPHABET = "ab xyzLIVEhdofficial4k()[]–-!?,.'\"_çãÉЖжё12\t\n ́"


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=TITLE_ALPHABET, max_size=30), min_size=1, max_size=20))
def test_clean_title_matches_plain_python(spark, titles):
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [r.c for r in df.select(tx.clean_title("t").alias("c")).collect()]
    assert got == [clean(t) for t in titles]


CREDIT_ALPHABET = "19 5-–AB\n/x2"


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=CREDIT_ALPHABET, max_size=24), min_size=1, max_size=20))
def test_parse_credit_matches_plain_python(spark, credits):
    df = spark.createDataFrame([(c,) for c in credits], "c string")
    got = [(r.p.year, r.p.author) for r in df.select(tx.parse_credit("c").alias("p")).collect()]
    assert got == [parse_credit(c) for c in credits]
