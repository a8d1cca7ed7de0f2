"""The language model: exact counts, a gradient check, whole-document state and held-out gain."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cadenza.llm import language_model as lm


def tokens(text):
    return (text or "").encode().lower().split() + [None]


def corpus(rng, n):
    """Texts in two made-up languages."""
    words = [[f"{a}{b}{i % 7}" for a in initials for b in "aeio" for i in range(5)] for initials in ("bdgk", "lmnr")]
    return [" ".join(rng.choices(words[i % 2], k=rng.randint(0, 60))) for i in range(n)]


def test_scores(spark):
    rng = random.Random(6)
    texts = corpus(rng, 600)
    training = spark.createDataFrame([(text,) for text in texts], "text string").repartition(3)
    held = corpus(rng, 80) + ["", None, "unknown WORDS Ba0", "  \n"] + ["same text"] * 2
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(held)] + [(None, "ba0", None)], "doc_id long, text string, SCORE string")
    counts = Counter(t for text in texts for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    for most_frequent in (1_000_000, 60):  # the second leaves most words to the join
        out = {row.doc_id: row for row in lm.score_documents(docs, training, most_frequent=most_frequent).collect()}
        assert len(out) == len(held) + 1
        for i, text in enumerate(held):
            row, own = out[i], tokens(text)
            assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in counts for t in own), total)
            assert math.isclose(row.base_score, sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own), rel_tol=1e-9)
        assert sum(out[i].score for i in range(80)) > sum(out[i].base_score for i in range(80)) + 80
    assert lm.score_documents(docs.filter(F.lit(False)), training).count() == 0
    empty = lm.score_documents(docs, training.filter(F.lit(False))).collect()
    assert all(row.n_known == 0 and math.isfinite(row.score) for row in empty)


def test_gradient():
    rng = np.random.default_rng(3)
    classes = rng.integers(0, lm.CLASSES, (7, 5))
    start = lm.Network(lm.Network.untrained(np.arange(lm.CLASSES)))

    def loss(weights):
        network, state, total = lm.Network(weights), np.zeros((5, lm.HIDDEN)), 0.0
        for last, following in zip(classes, classes[1:]):
            state = network.step(state, last)[0]
            total -= np.log(network.chances(state)[np.arange(5), following]).sum()
        return total / classes[1:].size

    trained = lm.Network(start.weights)
    trained.learn(np.zeros((5, lm.HIDDEN), np.float32), classes, 0.0)
    slope = trained.mean / 0.1
    for i in rng.integers(0, len(slope), 60):
        step = np.zeros(len(slope))
        step[i] = 0.01
        assert abs((loss(start.weights + step) - loss(start.weights - step)) / 0.02 - slope[i]) < 2e-3


def test_texts_side_by_side_score_as_alone():
    rng = np.random.default_rng(4)
    network, lengths = lm.Network(lm.Network.untrained(np.arange(lm.CLASSES))), [1, 40, 3, 40, 700]
    texts = [np.append(rng.integers(1, lm.CLASSES, n - 1), 0) for n in lengths]
    together = lm.class_scores(network, np.concatenate(texts), np.concatenate([[0], np.cumsum(lengths)]))
    alone = [lm.class_scores(network, text, np.array([0, len(text)]))[0] for text in texts]
    assert np.allclose(together, alone, rtol=1e-5)
