"""The quality rules against plain Python, and their verdict on made-up prose and junk."""

import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
import pyarrow as pa
from pyspark.sql import functions as F

from cadenza.llm import quality
from cadenza.llm.words import text_chunks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(runs)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len({i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(5)}),
    }


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text("ab \n#é\t\x1f"), st.text("a \n", max_size=60)), max_size=6))
def test_counts(texts):
    found = []
    for _, data, places in text_chunks(pa.array(texts, pa.string()), lower=False, most_bytes=20):
        counts = quality.counting_rules(data, places)
        found += [{name: int(values[i]) for name, values in counts.items()} for i in range(len(places) - 1)]
    assert found == [plain(text or "") for text in texts]


def prose(rng, n):
    common = "the of and to in a is that it was for on are with as".split()
    return " ".join(rng.choice(common) if rng.random() < 0.6 else "".join(rng.choices("aeioustrnl", k=6)) for _ in range(n))


def test_verdicts(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, 200), "en", 7) for i in range(60)]
    rows += [(100, " ".join(f"{w}###" for w in prose(rng, 200).split()), "en", 7), (101, "too short", "en", None),
             (102, None, None, 7), (103, "", "xx", 7), (None, prose(rng, 200), None, 7), (105, "one and two or three " * 30, "en", 7), rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, KEPT long")
    out = quality.judge(docs).collect()
    assert len(out) == len(rows)
    dropped = {row.doc_id for row in out if not row.kept}
    assert dropped == {100, 101, 102, 103, 105}
    assert {row.doc_id for row in out if row.base_failed} == {101, 102, 103, 105}
    kept = quality.keep(docs)
    assert kept.columns == docs.columns and kept.count() == 62
    assert quality.judge(docs.filter(F.lit(False))).count() == 0


def test_rare_languages(spark):
    rng = random.Random(6)
    greek = lambda n: " ".join(rng.choice("και το να της του με για από".split()) if rng.random() < 0.5 else "".join(rng.choices("αειοτσνρλ", k=6)) for _ in range(n))
    junk = lambda n: " ".join(f"{w}###" for w in prose(rng, n).split())
    rows = [(i, prose(rng, 60), "en") for i in range(3000)]
    rows += [(5000 + i, greek(600), "el") for i in range(20)] + [(6000, junk(200), "el")]
    rows += [(7000, "".join(chr(ord(c) + 0x3CF) if c.isalpha() else c for c in prose(rng, 200)), "ru")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {row.doc_id for row in quality.judge(docs).filter("NOT kept").collect()} == {6000}
    assert quality.references(docs)[0] == ["el", "en"]
