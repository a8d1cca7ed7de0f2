"""Scores of whole documents under a gated recurrent language model.

The probability of a word is that of its class, given all words before it,
times that of the word within its class.  A small recurrent network gives the
first factor; its state runs through the whole document, window after window.
Counts over all training documents give the second.  So the network is small
whatever the vocabulary, and the vocabulary never has to fit on one machine:
words that make up a given share of the corpus, of which there can only be so
many, are sent to all tasks, and all others are looked up by a join.

The network learns by truncated backpropagation through time.  A bounded
sample gives the start; from there every task goes through its own training
documents, and the weights of all tasks are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.skew import checkpointed, schema_of
from cadenza.llm.words import Words, mix, text_chunks

CLASSES = 32  # the first is the end of a text
HIDDEN = 16
STREAMS = 512  # texts or parts of the corpus that a task reads side by side
WINDOW = 24  # steps of backpropagation
END = 0x656E64


class Model(NamedTuple):
    """Network weights, and what a score needs of the counts: the tokens and distinct tokens of each class."""

    network: np.ndarray
    tokens: np.ndarray
    distinct: np.ndarray


class Network:
    """A gated recurrent unit from word class to word class; all weights lie in one array."""

    SHAPES = ((CLASSES, 3 * HIDDEN), (HIDDEN, 3 * HIDDEN), (HIDDEN, CLASSES), (1, CLASSES))

    def __init__(self, weights: np.ndarray):
        self.weights = weights.astype(np.float32)
        self.given, self.kept, self.out, self.bias = self.parts(self.weights)
        self.mean, self.spread, self.steps = np.zeros_like(self.weights), np.zeros_like(self.weights), 0

    @classmethod
    def untrained(cls, tokens: np.ndarray) -> np.ndarray:
        """Weights to start from: each class as likely as its share of the tokens, whatever came before."""
        weights = np.random.default_rng(1).normal(0, 0.2, sum(a * b for a, b in cls.SHAPES))
        weights[-CLASSES * (HIDDEN + 1):] *= 0.1
        weights[-CLASSES:] = np.log((tokens + 1) / (tokens + 1).sum())
        return weights

    def parts(self, flat: np.ndarray) -> list[np.ndarray]:
        cuts = np.cumsum([a * b for a, b in self.SHAPES])[:-1]
        return [part.reshape(shape) for part, shape in zip(np.split(flat, cuts), self.SHAPES)]

    def step(self, state: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state after the classes ``last``, and what its gradient needs.  An end clears the state."""
        state = state * (last > 0)[:, None]
        given, kept = self.given[last], state @ self.kept
        gates = 1 / (1 + np.exp(-(given[:, :2 * HIDDEN] + kept[:, :2 * HIDDEN])))
        hold, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[:, 2 * HIDDEN:] + reset * kept[:, 2 * HIDDEN:])
        return new + hold * (state - new), state, hold, reset, new, kept[:, 2 * HIDDEN:]

    def chances(self, states: np.ndarray) -> np.ndarray:
        scores = states @ self.out + self.bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def learn(self, state: np.ndarray, classes: np.ndarray, rate: float) -> np.ndarray:
        """One step of Adam on a window (steps + 1, streams) of classes; returns the state after it."""
        saved = []
        for last in classes[:-1]:
            state, *parts = self.step(state, last)
            saved.append((state, *parts))
        states = np.concatenate([s[0] for s in saved])
        wrong = self.chances(states)
        wrong[np.arange(len(wrong)), classes[1:].ravel()] -= 1
        wrong /= len(wrong)
        slope = np.zeros_like(self.weights)
        given, kept, out, bias = self.parts(slope)
        out += states.T @ wrong
        bias += wrong.sum(0)
        from_out = (wrong @ self.out.T).reshape(len(saved), -1, HIDDEN)
        back = np.zeros_like(state)
        inputs = []
        for t in range(len(saved) - 1, -1, -1):
            _, before, hold, reset, new, candidate = saved[t]
            back = back + from_out[t]
            d_new = back * (1 - hold) * (1 - new * new)
            d_hold = back * (before - new) * hold * (1 - hold)
            d_reset = d_new * candidate * reset * (1 - reset)
            through = np.hstack([d_hold, d_reset, d_new * reset])
            kept += before.T @ through
            inputs.append(np.hstack([d_hold, d_reset, d_new]))
            back = (back * hold + through @ self.kept.T) * (classes[t] > 0)[:, None]
        one_hot = classes[:-1][::-1].reshape(-1, 1) == np.arange(CLASSES)
        given += one_hot.astype(np.float32).T @ np.concatenate(inputs)
        self.steps += 1
        self.mean += 0.1 * (slope - self.mean)
        self.spread += 0.01 * (slope * slope - self.spread)
        size = np.sqrt(self.spread / (1 - 0.99 ** self.steps)) + 1e-6
        self.weights -= rate * self.mean / (1 - 0.9 ** self.steps) / size
        return state


def word_classes(words: Words) -> np.ndarray:
    """The class of each word, by a hash of its first two bytes."""
    first = words.data[words.start].astype(np.uint64)
    second = np.where(words.end - words.start > 1, words.data[np.minimum(words.start + 1, len(words.data) - 1)], 0).astype(np.uint64)
    return (1 + mix(first * np.uint64(256) + second) % np.uint64(CLASSES - 1)).astype(np.int64)


def tokens_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of all tokens, an end after each text, and where each text begins."""
    ends = words.first[1:]
    first = words.first + np.arange(len(words.first))
    return np.insert(words.hashes(), ends, np.uint64(END)), np.insert(word_classes(words), ends, 0), first


def count_words(docs: DataFrame) -> DataFrame:
    """(word, class, n): how often each token occurs in all of ``docs``; words are named by hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def report() -> pa.RecordBatch:
            hashed, kind = (np.concatenate(x) for x in zip(*held))
            found, at, n = np.unique(hashed, return_index=True, return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(kind[at], pa.int32()), pa.array(n)], names=["word", "class", "n"])

        for batch in batches:
            for _, data, places in text_chunks(batch.column("text")):
                held.append(tokens_of(Words(data, places))[:2])
                if sum(len(x) for x, _ in held) > 3_000_000:
                    yield report()
        if held:
            yield report()

    return docs.select("text").mapInArrow(run, "word long, class int, n long").groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n"))


def train_network(docs: DataFrame, start: np.ndarray, rate: float, streams: int = STREAMS, passes: int = 1) -> np.ndarray:
    """Weights after ``passes`` over each run of texts of ``docs``, from ``start``: the mean over all tasks, by their tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, state, seen, pace = Network(start), np.zeros((streams, HIDDEN), np.float32), 0, rate
        for batch in batches:
            for _, data, places in text_chunks(batch.column("text")):
                classes = tokens_of(Words(data, places))[1]
                seen += len(classes)
                # Side by side, each stream after an end; the last is filled up with ends.
                columns = np.pad(classes, (0, -len(classes) % streams)).reshape(streams, -1).T
                columns = np.vstack([np.zeros((1, streams), np.int64), columns])
                for _ in range(passes):
                    for at in range(0, len(columns) - 1, WINDOW):
                        state = network.learn(state, columns[at:at + WINDOW + 1], pace)
                        pace = max(rate / 10, pace * 0.998)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([(network.weights.astype(float) * seen).tolist()], pa.list_(pa.float64())), pa.array([seen])], names=["weights", "n"])

    parts = docs.select("text").mapInArrow(run, "weights array<double>, n long")
    slots = parts.select("n", F.posexplode("weights").alias("slot", "weight")).groupBy("slot").agg((F.sum("weight") / F.sum("n")).alias("weight"))
    rows = sorted(slots.collect())
    return np.array([row.weight for row in rows]) if rows else start


def class_scores(network: Network, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of log10 probabilities of the classes of each text, all texts side by side from their first word on."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, left = first[:-1][order], length[order]
    total = np.zeros(len(order))
    state, last = np.zeros((len(order), HIDDEN), np.float32), np.zeros(len(order), np.int64)
    running = len(order)
    for t in range(int(left[0]) if len(left) else 0):
        while left[running - 1] <= t:
            running -= 1
        state = network.step(state[:running], last[:running])[0]
        last = classes[begin[:running] + t]
        total[:running] += np.log10(network.chances(state)[np.arange(running), last])
    out = np.zeros(len(order))
    out[order] = total
    return out


def score_documents(docs: DataFrame, training: DataFrame, text: str = "text", sample_docs: int = 2_000, most_frequent: int = 1_000_000) -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score to every document; the text column is left out.

    Tokens are words, with A-Z lower-cased, and one end per text.  ``training``
    has a column of the same name ``text``.  ``n_known`` counts tokens seen in
    training and ``train_tokens`` all tokens there.  ``base_score`` is the
    log10 probability by counts alone, plus one for each distinct token and
    one unknown; ``score`` that of the model.  A null or empty text is one
    end.  Without training texts every token is unknown.  Columns of the input
    that clash with the added ones are replaced.

    About ``sample_docs`` training documents, by a hash of their text, start
    the network; then all of them train it.  The words sent to all tasks are
    those with at least 1 / ``most_frequent`` of all tokens.
    """
    training = training.select(training[text].alias("text"))
    counts = checkpointed(count_words(training))
    per_class = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect()
    tokens, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in per_class:
        tokens[row["class"]], distinct[row["class"]] = row.n, row.distinct
    total, vocabulary = int(tokens.sum()), int(distinct.sum())
    part = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * sample_docs / max(tokens[0], sample_docs)
    # All tasks scan for these texts; only they are brought together, in an order that reruns keep.
    start = training.filter(part).repartition(1).sortWithinPartitions(F.xxhash64("text"), "text")
    weights = train_network(start, Network.untrained(tokens), 0.02, streams=64, passes=3)
    weights = train_network(training, weights, 0.003)
    known = counts.filter(F.col("n") >= max(1, total / most_frequent)).select("word", "n").toArrow()
    order = np.argsort(known.column("word").to_numpy().view(np.uint64))
    frequent = known.column("word").to_numpy().view(np.uint64)[order], np.log10(known.column("n").to_numpy()[order] + 1.0)
    sent = docs.sparkSession.sparkContext.broadcast(((Network(weights).weights, tokens, distinct), *frequent))
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    rest = F.struct(*(docs[c] for c in docs.columns if c.lower() not in {*added, text.lower()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, words_, logs = sent.value
        model = Model(*parts)
        network, inside = Network(model.network), np.log10(model.tokens + model.distinct + 1)
        for batch in batches:
            kinds, starts, parts, at = [], [np.zeros(1, np.int64)], [], 0
            for row, data, places in text_chunks(batch.column("text")):
                hashed, kind, first = tokens_of(Words(data, places))
                place = np.minimum(np.searchsorted(words_, hashed), max(len(words_) - 1, 0))
                seen = words_[place] == hashed if len(words_) else np.zeros(len(hashed), bool)
                sums = [np.add.reduceat(x, first[:-1]) for x in (seen.astype(np.int64), np.where(seen, logs[place], 0.0) if len(words_) else np.zeros(len(hashed)), inside[kind])]
                other = np.concatenate([[0], np.cumsum(~seen)])[first]
                parts.append((*sums, pa.ListArray.from_arrays(pa.array(other, pa.int32()), pa.array(hashed[~seen].view(np.int64)))))
                kinds.append(kind.astype(np.int8))
                starts.append(first[1:] + at)
                at += len(kind)
            if parts:
                first = np.concatenate(starts)
                chances = class_scores(network, np.concatenate(kinds), first)
                n_seen, counted, within = (np.concatenate([p[k] for p in parts]) for k in range(3))
                yield pa.RecordBatch.from_arrays([
                    batch.column("row"), pa.array(np.diff(first)), pa.array(n_seen), pa.array(counted), pa.array(chances - within),
                    pa.concat_arrays([p[3] for p in parts])], names=["row", "n_tokens", "n_seen", "counted", "model", "others"])

    packed = docs.select(rest.alias("row"), docs[text].alias("text"))
    read = packed.mapInArrow(run, schema_of(packed.select("row"), "n_tokens long, n_seen long, counted double, model double, others array<long>"))
    # Numbered after they are written, so the numbers can't change.
    found = checkpointed(read).withColumn("id", F.monotonically_increasing_id())
    others = found.select("id", F.explode("others").alias("word"))
    rare = counts.filter(F.col("n") < max(1, total / most_frequent))
    summed = others.join(rare, "word").groupBy("id").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("added"))
    out = found.drop("others").join(summed, "id", "left").fillna(0, ["more", "added"])
    words_sum = F.col("counted") + F.col("added")
    return out.select("row.*", "n_tokens", (F.col("n_seen") + F.col("more")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                      (words_sum - F.col("n_tokens") * float(np.log10(total + vocabulary + 1))).alias("base_score"), (words_sum + F.col("model")).alias("score"))
