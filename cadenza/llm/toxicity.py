"""Toxicity scores that see through disguised words.

Writers hide insults from word lists: digits and signs for letters, letters
set apart, letters repeated.  Such a word is read as the output of a noisy
channel.  Its characters span a lattice of letters that may stand behind them,
and a Viterbi search finds the reading that a character model of the corpus
and the channel together find most likely.  The score then rests on the words
as restored: on evidence learned, per word and word beginning, from labelled
documents.  Beginnings carry it over to inflected forms not seen before.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.words import text_chunks

# Letters that writers put other signs for.
STAND_INS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "!": "il", "|": "il", "@": "a", "$": "s", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i",
}
GAPS = " .-_*~·'"
SUBSTITUTE, REPEAT, MASKED = 1.0, 0.5, 3.0  # costs in the channel, as natural logarithms
LETTERS = "abcdefghijklmnopqrstuvwxyz"
DISGUISED = re.compile(r"[^\W\d_].*[0-9!|@$+(€£¡*._~·].*[^\W\d_]|[0-9!|@$+(€£¡].*[^\W\d_]{2}|(.)\1\1", re.S)
EDGE = re.compile(r"^[\W_]+|[\W_]+$")
OUTER = re.compile(r"^[^\w!|@$+(€£¡]+|[^\w@$+(€£¡]+$")

LONG_RUN = re.compile(r"(.)\1{3,}", re.S)
BREAK = re.compile(r"(?:[^\w!|@$+(€£¡*]|_)+")  # marks that stand for no letter
LONGEST = 40  # letters of a single word


class Model(NamedTuple):
    """A fitted model; its size is bounded by ``most_words`` of ``train``."""

    letters: np.ndarray  # cost of each letter after two others, 27 x 27 x 27, 0 being the edge of a word
    evidence: dict[str, float]  # words, and beginnings of words as "abc-", that mark toxic documents
    weights: np.ndarray  # of a document's summary, with a constant


def letter_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each letter follows two others, over all documents; other signs end a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = np.zeros(256, np.int64)
        codes[97:123] = np.arange(1, 27)
        total = np.zeros(27 ** 3, np.int64)
        for batch in batches:
            for _, data, places in text_chunks(batch.column("text")):
                code = np.concatenate([[0, 0], codes[data], [0]])
                total += np.bincount(code[:-2] * 729 + code[1:-1] * 27 + code[2:], minlength=27 ** 3)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int32()), pa.array(total[slots])], names=["slot", "n"])

    rows = docs.select(docs[text].alias("text")).mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(27 ** 3)
    for row in rows:
        out[row.slot] = row.n
    return out.reshape(27, 27, 27)


def letter_costs(counts: np.ndarray) -> np.ndarray:
    """Minus the logarithm of each letter's probability after two others, smoothed by that after one."""
    one = counts.sum(0) + 0.1
    one = one / one.sum(1, keepdims=True)
    return -np.log((counts + 5 * one) / (counts.sum(2, keepdims=True) + 5))


def restore(word: str, costs: np.ndarray) -> str:
    """The most likely plain word behind a disguised one (lower-case a-z); of equals the first in the alphabet."""
    plain = unicodedata.normalize("NFKD", word)
    runs = [(found[0][0], len(found[0])) for found in re.finditer(r"(.)\1*", plain, re.S)]
    best = {(0, 0): (0.0, "")}
    for sign, length in runs:
        if sign in LETTERS:
            options = [(sign, 0.0)]
        elif sign in STAND_INS:
            options = [(letter, SUBSTITUTE) for letter in STAND_INS[sign]]
            if sign in "!|+(" :
                options.append(("", SUBSTITUTE))
        elif sign == "*":
            options = [("", SUBSTITUTE), *((letter, MASKED) for letter in "aeiou")]
        else:
            options = [("", 0.0)]
        steps: dict[tuple[int, int], tuple[float, str]] = {}
        for (before, last), (cost, text) in best.items():
            for letter, price in options:
                # A run stands for one letter or two; a longer one for either at a price.
                for copies in ((1, 2) if letter and length > 1 else (1,)):
                    a, b = before, last
                    total = cost + price + (REPEAT if copies != min(length, 2) or length > 2 else 0)
                    for _ in range(copies if letter else 0):
                        code = ord(letter) - 96
                        total += costs[a, b, code]
                        a, b = b, code
                    found = (total, text + letter * copies if letter else text)
                    if (a, b) not in steps or found < steps[a, b]:
                        steps[a, b] = found
        best = steps
    return min((cost + costs[a, b, 0], text) for (a, b), (cost, text) in best.items())[1]


def forms(word: str, costs: np.ndarray) -> list[str]:
    """A word as it stands without marks around it, and as restored if it looks disguised.

    One of over ``LONGEST`` characters, not counting more than three equal ones
    in a row, is taken as several words chained by marks.
    """
    word = LONG_RUN.sub(r"\1\1\1", word)
    plain = EDGE.sub("", word)
    outer = OUTER.sub("", word)
    if len(outer) > LONGEST:
        return [form for part in BREAK.split(outer) if len(part) <= LONGEST for form in forms(part, costs)]
    out = [plain] if len(plain) > 2 else []
    if DISGUISED.search(outer):
        restored = restore(outer, costs)
        if len(restored) > 2 and restored != plain:
            out.append(restored)
    return out


def features(word: str) -> list[str]:
    """The word itself and its beginnings of four to six letters."""
    return [word, *(f"{word[:n]}-" for n in (4, 5, 6) if len(word) > n)]


def spelled_words(words: list[str]) -> set[str]:
    """The runs of four or more letters set apart by spaces, each joined; one may hold several words."""
    apart = "".join([word if len(word) == 1 else " " for word in words])
    return {run for run in apart.split() if len(run) > 3}


def document_words(text: str) -> set[str]:
    """The distinct lower-cased words of a text, with those spelled letter by letter."""
    words = text.lower().split()
    return {*words, *spelled_words(words)}


class Evidence(dict):
    """``evidence[word]``: how strongly a word marks toxic documents, 0 for most; keeps up to ``most`` words."""

    def __init__(self, model: Model, most: int = 300_000):
        super().__init__()
        self.model, self.most = model, most

    def __missing__(self, word: str) -> float:
        known = self.model.evidence
        value = max((known.get(f, 0.0) for form in forms(word, self.model.letters) for f in features(form)), default=0.0)
        if len(word) > LONGEST:
            value = max(value, self.inside(word, 5))
        if len(self) >= self.most:
            self.clear()
        self[word] = value
        return value

    def inside(self, letters: str, least: int, width: int = 2 * LONGEST) -> float:
        """The strongest word of ``least`` letters or more, or beginning of six, anywhere in a run without word breaks.

        The run is restored in pieces that overlap by half, so each word lies whole in one.
        """
        known, best = self.model.evidence, 0.0
        letters = LONG_RUN.sub(r"\1\1\1", letters)
        for start in range(0, max(len(letters) - width // 2, 1), width // 2):
            piece = letters[start:start + width]
            text = restore(piece, self.model.letters) if DISGUISED.search(piece) else piece
            for at in range(len(text) - least + 1):
                best = max(best, known.get(f"{text[at:at + 6]}-", 0.0), *(known.get(text[at:end], 0.0) for end in range(at + least, min(at + LONGEST // 2, len(text)) + 1)))
        return best

    def summary(self, text: str) -> list[float]:
        """The strongest and second strongest word, the number of marked words, their share, and a constant."""
        words = document_words(text)
        spelled = spelled_words(text.lower().split())
        found = sorted((value for word in words if (value := self[word] or word in spelled and self.inside(word, 4))), reverse=True)
        first, second = [*found, 0.0, 0.0][:2]
        return [first, second, np.log1p(len(found)), len(found) / max(len(words), 1) ** 0.5, 1.0]


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.01, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, kept small by ``penalty``."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * len(y) / 100 * np.eye(x.shape[1]) + 1e-6 * np.eye(x.shape[1])
        weights -= np.linalg.solve(curve, x.T @ (p - y) + penalty * len(y) / 100 * weights)
    return weights


def train(docs: DataFrame, labelled: DataFrame, most_rows: int = 20_000, most_words: int = 20_000, least_docs: int = 3) -> Model:
    """Fit a model: letters over all of ``docs``, evidence on rows (doc_id, text, toxic) of ``labelled``.

    At most about ``most_rows`` labelled rows are used, chosen by a hash of
    their id.  Half of them yield the evidence: words and beginnings in at
    least ``least_docs`` toxic documents and clearly rarer in others.  The
    other half sets the weight of a document's summary.  Rows without a label
    are left out; without any of either label every score is the same.
    """
    costs = letter_costs(letter_counts(docs))
    labelled = labelled.filter("toxic IS NOT NULL").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    total = labelled.count()
    share = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    sample = labelled.withColumn("place", share).filter(F.col("place") < most_rows / max(total, most_rows))
    half = F.pmod(F.xxhash64(F.lit("half"), F.col("doc_id").cast("string")), F.lit(2))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[str]] = {}
        seen: dict[int, Counter] = defaultdict(Counter)
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic")):
                found = set()
                for word in document_words(text.as_py() or ""):
                    if word not in known:
                        known[word] = [f for form in forms(word, costs) for f in features(form)]
                    found.update(known[word])
                seen[toxic.as_py()].update(found)
                seen[toxic.as_py()][""] += 1  # the documents themselves
        words = [*{*seen[0], *seen[1]}]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *(pa.array([seen[k][w] for w in words], pa.int64()) for k in (1, 0))], names=["word", "toxic", "other"])

    counted = sample.filter(half == 0).select("text", "toxic").mapInArrow(count, "word string, toxic long, other long")
    summed = counted.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).filter(F.col("toxic") >= least_docs)
    top = summed.orderBy(F.col("word") != "", F.desc(F.col("toxic") / (F.col("other") + 1)), "word").limit(most_words).collect()
    totals = next(((row.toxic, row.other) for row in top if row.word == ""), (0, 0))
    evidence = {}
    for row in top:
        # The logarithm of how much likelier the word is in toxic documents, less twice its standard error.
        lift = np.log((row.toxic + 0.5) / (totals[0] + 1)) - np.log((row.other + 0.5) / (totals[1] + 1))
        sure = float(lift - 2 * np.sqrt(1 / (row.toxic + 0.5) + 0.25 / (row.other + 0.5)))
        if row.word and sure > 1:
            evidence[row.word] = sure
    model = Model(costs, evidence, np.zeros(5))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Evidence(model)
        for batch in batches:
            rows = [known.summary(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column("toxic")], names=["summary", "toxic"])

    rows = sample.filter(half == 1).select("text", "toxic").mapInArrow(summarise, "summary array<double>, toxic int").collect()
    if not rows:
        return model
    rows.sort()
    return model._replace(weights=fit_logistic(np.array([r.summary for r in rows]), np.array([r.toxic for r in rows], float)))


def score(docs: DataFrame, model: Model, text: str = "text", into: str = "score") -> DataFrame:
    """Add column ``into``: 0 to 1, higher if the document is likelier toxic.  The text column is left out.

    A null text counts as empty and gets the score of a text without any
    marked word.  All rows are kept; a column already named ``into`` is
    replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tuple(model))
    rest = [docs[c] for c in docs.columns if c.lower() not in (into.lower(), text.lower())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Evidence(Model(*sent.value))
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = np.array([known.summary(text.as_py() or "") for text in part.column("text")])
                scores = 1 / (1 + np.exp(-np.clip(found @ known.model.weights, -30, 30)))
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(scores)], names=["row", "score"])

    packed = docs.select(F.struct(*rest).alias("row"), docs[text].alias("text"))
    out = packed.mapInArrow(run, packed.select("row").schema.add("score", "double"))
    return out.select("row.*", F.col("score").alias(into))


def fold(doc_id: Column, parts: int) -> Column:
    """A stable part of the documents: the remainder of the CRC-32 of the id as text; a null id is in part 0."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(parts)), F.lit(0))
