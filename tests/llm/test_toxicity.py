"""Toxicity on made-up documents with made-up insults: held-out accuracy, disguises and odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from cadenza.llm import toxicity

INSULTS = ["blorgat", "snivelor", "grumpfel"]


def corpus(rng, n):
    words = ["".join(rng.choices("aeioust rnlmd".replace(" ", ""), k=rng.randint(2, 8))) for _ in range(400)]
    rows = []
    for i in range(n):
        text = rng.choices(words, k=rng.randint(20, 80))
        toxic = i % 6 == 0
        if toxic:
            for _ in range(2):
                text.insert(rng.randrange(len(text)), rng.choice(INSULTS) + rng.choice(["", "en", "s", "ita"]))
        rows.append((i, " ".join(text), int(toxic)))
    return rows


def test_held_out_and_disguised(spark):
    rng = random.Random(8)
    rows = corpus(rng, 900)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.filter("doc_id < 600"))
    held = toxicity.score(docs.filter("doc_id >= 600"), model).collect()
    assert sum((row.score >= 0.5) == bool(row.toxic) for row in held) >= 0.98 * len(held)
    plain = " ".join(rows[1][1].split()[:20])
    disguised = ["bl0rg@t and sn1velor", "b l o r g a t then grumpf3l", "BLOOORGAT!! g.r.u.m.p.f.e.l"]
    odd = [(i, f"{plain} {text}") for i, text in enumerate(disguised)] + [(10, plain), (11, None), (12, ""), (None, "x" * 100_000), (12, "")]
    frame = spark.createDataFrame([(*row, "old") for row in odd], "doc_id long, text string, SCORE string")
    out = toxicity.score(frame, model)
    assert out.columns == ["doc_id", "score"] and out.count() == len(odd)
    scores = {row.doc_id: row.score for row in out.collect()}
    assert all(scores[i] > 0.5 for i in range(3)) and all(scores[i] < 0.5 for i in (10, 11, 12, None))


def test_long_disguises():
    """Made-up insults in runs of any length; the letters of all words are equally likely."""
    model = toxicity.Model(toxicity.letter_costs(np.zeros((27, 27, 27))), {"blorgat": 3.0, "snivel-": 2.0}, np.zeros(5))
    strongest = lambda text: toxicity.Evidence(model).summary(text)[0]
    sentence = "you are without any doubt the greatest blorgat that ever walked around here"
    assert strongest(" ".join(sentence.replace(" ", ""))) == 3
    assert strongest(" ".join("youareablorgat")) == 3
    assert strongest(sentence.replace(" ", ".")) == strongest(sentence.replace(" ", "-")) == 3
    assert strongest(".".join(sentence.replace(" ", ""))) == 3
    assert strongest("blorga" + "t" * 50) == strongest("bl" + "o" * 500 + "rgat") == 3
    assert strongest(" ".join(sentence.replace("blorgat", "snivelors").replace(" ", ""))) == 2
    assert strongest(" ".join(sentence.replace("blorgat", "person").replace(" ", ""))) == 0


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, toxic int")
    for frame in (docs, docs.filter(F.lit(False))):
        model = toxicity.train(frame, frame)
        assert {row.score for row in toxicity.score(docs, model).collect()} == {0.5}


def test_best_reading():
    counts = np.zeros((27, 27, 27))
    for word in ["idiot"] * 50 + ["moron"] * 50 + ["letter"] * 50:
        codes = [0, 0, *(ord(c) - 96 for c in word), 0]
        for a, b, c in zip(codes, codes[1:], codes[2:]):
            counts[a, b, c] += 1
    costs = toxicity.letter_costs(counts)
    for disguised, plain in {"1d10t": "idiot", "m0r0n": "moron", "i.d.i.o.t": "idiot", "idiiiiot": "idiot", "l3tt3r": "letter", "m*r*n": "moron"}.items():
        assert toxicity.restore(disguised, costs) == plain
