"""Benchmark decontamination by latent semantic retrieval.

Documents are cut into overlapping passages, a little longer than the
benchmark items they are compared with.  Passages and items are TF-IDF vectors
over the benchmark's words.  A randomised singular value decomposition of the
whole corpus's passages gives a small latent space: the term matrix times a
random matrix, summed over all tasks and then made orthogonal.  Passages near
an item in that space are candidates, also if words were changed or moved.
The longest common subsequence of words then decides; a looser match, as of a
paraphrase, also has to contain the words of the item's answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.words import Words, mix, text_chunks

BLOCK = 16  # words; passages are whole numbers of blocks
SLOTS = 16  # of a distinct count; it is off by about a quarter, which moves a logarithmic weight little
MATCH = "array<struct<item:{0},cosine:double,overlap:double>>"


class Items(NamedTuple):
    """One block of benchmark items, ready to be looked up."""

    ids: list
    words: list[np.ndarray]  # term numbers
    answers: list[np.ndarray]
    terms: np.ndarray  # sorted hashes of all their words
    weights: np.ndarray  # of each term, in each dimension of the latent space
    places: np.ndarray  # of each item in that space, as unit vectors


def word_hashes(texts: list[str | None]) -> list[np.ndarray]:
    """The hashed words of each text, with marks at the ends of words kept."""
    out = []
    for _, data, places in text_chunks(pa.array(texts, pa.string())):
        words = Words(data, places)
        out += np.split(words.hashes(), words.first[1:-1])
    return out


def find_terms(hashed: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words are terms, and the number of each such term."""
    seen = np.zeros(1 << 18, bool)
    seen[terms & np.uint64((1 << 18) - 1)] = True
    at = np.flatnonzero(seen[hashed & np.uint64((1 << 18) - 1)])
    number = np.minimum(np.searchsorted(terms, hashed[at]), len(terms) - 1)
    known = terms[number] == hashed[at]
    return at[known], number[known]


def blocks_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The block of each word, and the text of each block; no block spans two texts."""
    count = words.counts()
    per_text = -(-count // BLOCK)
    first = np.concatenate([[0], np.cumsum(per_text)])[:-1]
    inside = np.arange(len(words)) - np.repeat(words.first[:-1], count)
    return np.repeat(first, count) + inside // BLOCK, np.repeat(np.arange(len(count)), per_text)


def surroundings(words: Words, hashed: np.ndarray, width: int = 3) -> list[np.ndarray]:
    """For each word a hash of it with the ``width`` words before it, and one with those after it, within its text."""
    number, count = np.arange(len(words)), words.counts()
    room = number - np.repeat(words.first[:-1], count), np.repeat(words.first[1:], count) - number - 1
    out = []
    for left, way in zip(room, (-1, 1)):
        joined = hashed
        for k in range(1, width + 1):
            joined = mix(joined) + np.where(left >= k, np.roll(hashed, -way * k), 0)
        out.append(mix(joined))
    return out


def note_distinct(slots: np.ndarray, group: np.ndarray, hashed: np.ndarray) -> None:
    """Keep the largest hash, as 0 to 1, of each slot of each group; repeated hashes change nothing."""
    np.maximum.at(slots, group * SLOTS + (hashed & np.uint64(SLOTS - 1)).astype(np.int64), (hashed >> np.uint64(11)) * 2.0 ** -53)


def distinct_counts(slots: np.ndarray) -> np.ndarray:
    """About how many distinct hashes each group had; n of them in a slot leave (1 - exp(-n)) / n above the largest."""
    n = np.geomspace(1e-4, 1e13, 10_000)
    gap = np.log(np.maximum((1 - slots).reshape(-1, SLOTS).mean(1), 1e-13))
    return SLOTS * np.exp(np.interp(-gap, -np.log(-np.expm1(-n) / n), np.log(n)))


def latent_weights(docs: DataFrame, terms: np.ndarray, dimensions: int, common: int = 300) -> np.ndarray:
    """TF-IDF weights times an orthogonal basis of the latent space, for each term; from all of ``docs``.

    Each block of words gets random signs, one per dimension, by a hash of its
    words.  Every task adds them up per term; the sums are the product of the
    term matrix and a random matrix, and their size is fixed.

    A term weighs less the more common it is.  What counts is in how many
    distinct surroundings it occurs, before or after it, whichever are fewer:
    copies of one passage, however many, don't make its words common.
    """
    whole = 64  # further groups of slots, for the surroundings of all words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, len(terms)))
        slots = np.zeros((2, (len(terms) + whole) * SLOTS))
        for batch in batches:
            for _, data, places in text_chunks(batch.column("text")):
                words = Words(data, places)
                hashed = words.hashes()
                block, _ = blocks_of(words)
                at, term = find_terms(hashed, terms)
                for side, near in zip(slots, surroundings(words, hashed)):
                    note_distinct(side, term, near[at])
                    note_distinct(side, len(terms) + (near >> np.uint64(4)).astype(np.int64) % whole, near)
                sums = np.add.reduceat(hashed, np.flatnonzero(np.diff(block, prepend=-1))) if len(hashed) else hashed
                signs = mix(sums)[block[at]]
                total[0] += np.bincount(term, minlength=len(terms))
                for k in range(dimensions):
                    total[k + 1] += np.bincount(term, (signs >> np.uint64(k)) & np.uint64(1), len(terms))
        yield pa.RecordBatch.from_arrays([pa.array([np.append(total, slots)], pa.list_(pa.float64()))], names=["sums"])

    parts = docs.select("text").mapInArrow(run, "sums array<double>")
    # Added up per slot, so the driver gets one table of terms and dimensions whatever the number of tasks.
    merged = F.when(F.col("slot") < (dimensions + 1) * len(terms), F.sum("n")).otherwise(F.max("n"))
    summed = parts.select(F.posexplode("sums").alias("slot", "n")).filter("n != 0").groupBy("slot").agg(merged.alias("n")).toArrow()
    table = np.zeros((dimensions + 1) * len(terms) + 2 * (len(terms) + whole) * SLOTS)
    table[summed.column("slot").to_numpy()] = summed.column("n").to_numpy()
    table, slots = np.split(table, [(dimensions + 1) * len(terms)])
    counts, ones = table[:len(terms)], table[len(terms):].reshape(dimensions, len(terms))
    distinct = distinct_counts(slots).reshape(2, -1).min(0)
    among, distinct = distinct[len(terms):].sum(), np.minimum(distinct[:len(terms)], counts)
    # Words more common than one in ``common`` say nothing about a passage and get no weight; a few occurrences never make a word common.
    idf = np.maximum(0, np.log((among / common + 10) / (distinct + 1)))
    left, scale, _ = np.linalg.svd((2 * ones - counts).T * idf[:, None], full_matrices=False)
    # All directions count alike, and each term by its weight alone, else common words would fill the space.
    places = left * (scale > 1e-9 * scale.max(initial=1e-9))
    return (idf[:, None] * places / np.maximum(np.linalg.norm(places, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def longest_common(left: np.ndarray, right: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per element of ``left``."""
    places: dict[int, int] = {}
    for i, word in enumerate(left.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(left)) - 1
    rest = full
    for word in right.tolist():
        same = rest & places.get(word, 0)
        rest = ((rest + same) | (rest - same)) & full
    return len(left) - rest.bit_count()


def find_in(words: Words, items: Items, least_cosine: float, least_overlap: float, sure_overlap: float) -> dict[tuple[int, int], tuple[float, float]]:
    """(text, item): cosine and overlap of the best passage, for each item found in a text."""
    hashed = words.hashes()
    block, owner = blocks_of(words)
    at, term = find_terms(hashed, items.terms)
    telling = items.weights.any(1)[term]
    at, term = at[telling], term[telling]
    if not len(at):
        return {}
    vectors = np.zeros((len(owner), items.weights.shape[1]), np.float32)
    starts = np.flatnonzero(np.diff(block[at], prepend=-1))
    vectors[block[at][starts]] = np.add.reduceat(items.weights[term], starts)
    lengths = np.array([len(w) for w in items.words])
    found: dict[tuple[int, int], tuple[float, float]] = {}
    size = 1  # blocks; passages are twice as long as the items looked up, and start at every such number of blocks
    numbers = np.arange(len(owner)) - np.searchsorted(owner, owner)
    while size * BLOCK < 2 * lengths.max():
        chosen = np.flatnonzero((lengths <= size * BLOCK) & (lengths > size * BLOCK // 2 * (size > 1)))
        if len(chosen):
            begin = np.flatnonzero(numbers % size == 0)
            sums = vectors[begin].copy()
            for k in range(1, 2 * size):
                near = np.minimum(begin + k, len(owner) - 1)
                sums += vectors[near] * ((begin + k < len(owner)) & (owner[near] == owner[begin]))[:, None]
            norms = np.sqrt(np.einsum("ij,ij->i", sums, sums))
            for part in range(0, len(begin), 20_000):
                cosines = sums[part:part + 20_000] @ items.places[chosen].T
                hits = np.nonzero(cosines > least_cosine * np.maximum(norms[part:part + 20_000], 1e-6)[:, None])
                for i, k in zip(*hits):
                    item, text = int(chosen[k]), int(owner[begin[part + i]])
                    first = words.first[text] + int(numbers[begin[part + i]]) * BLOCK
                    passage = hashed[first:min(first + 2 * size * BLOCK, words.first[text + 1])]
                    wanted = items.terms[items.words[item]]
                    overlap = longest_common(wanted, passage) / len(wanted)
                    if overlap >= sure_overlap or overlap >= least_overlap and np.isin(items.terms[items.answers[item]], passage).all():
                        best = (round(float(cosines[i, k] / norms[part + i]), 4), overlap)
                        found[text, item] = max(found.get((text, item), best), best, key=lambda match: match[::-1])
        size *= 2
    return found


def prepare(docs: DataFrame, rows: list, dimensions: int) -> Items:
    """Items from rows (item, text, answer), with the latent space that ``docs`` give."""
    words, answers = word_hashes([row.text for row in rows]), word_hashes([row.answer for row in rows])
    terms = np.unique(np.concatenate([*words, *answers]))
    weights = latent_weights(docs, terms, dimensions)
    numbers = [np.searchsorted(terms, w) for w in words]
    places = np.stack([weights[n].sum(0) for n in numbers])
    places /= np.maximum(np.linalg.norm(places, axis=1, keepdims=True), 1e-6)
    return Items([row.item for row in rows], numbers, [np.searchsorted(terms, a) for a in answers], terms, weights, places)


def mark_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
               answer: str | None = None, into: str = "leaks", least_words: int = 8, dimensions: int = 64, least_cosine: float = 0.45,
               least_overlap: float = 0.6, sure_overlap: float = 0.75, block_items: int = 5_000) -> DataFrame:
    """Add column ``into``: the benchmark items found in each document, with cosine and overlap.

    ``overlap`` is the share of an item's words, A-Z lower-cased, that follow
    in their order within a passage about as long.  From ``sure_overlap`` on
    an item counts as found; from ``least_overlap`` on if the passage also has
    all words of its answer: column ``answer``, else the item's last words, a
    fifth of it.  Items under ``least_words`` words are too common to look up.
    The benchmark is a set of queries and is taken in blocks of
    ``block_items``, each against all documents.  All rows and columns are
    kept; a column already named ``into`` is replaced.  A null text holds no
    item, and a null item is none.
    """
    tail = F.expr(f"array_join(slice(words, -greatest(1, size(words) div 5), size(words)), ' ')")
    given = benchmark.select(benchmark[item_id].alias("item"), benchmark[item_text].alias("text"),
                             (benchmark[answer] if answer else F.lit(None)).cast("string").alias("answer"))
    split = given.withColumn("words", F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")).filter(F.size("words") >= least_words)
    items = split.select("item", "text", F.coalesce("answer", tail).alias("answer"))
    blocks = -(-items.count() // block_items)
    kind = MATCH.format(benchmark.schema[item_id].dataType.simpleString())
    out = docs.select(*(docs[c] for c in docs.columns if c.lower() != into.lower()), F.array().cast(kind).alias(into))
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        if own:
            out = _look_up(out, docs.sparkSession.sparkContext.broadcast(tuple(prepare(docs.select(docs[text].alias("text")), own, dimensions))),
                           text, into, (least_cosine, least_overlap, sure_overlap))
    return out


def _look_up(docs: DataFrame, items, text: str, into: str, bounds: tuple[float, float, float]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Items(*items.value)
        for batch in batches:
            column = batch.schema.get_field_index(into)
            for row, data, places in text_chunks(batch.column(text)):
                part = batch.slice(row, len(places) - 1)
                found = part.column(column).to_pylist()
                for (at, item), (cosine, overlap) in sorted(find_in(Words(data, places), known, *bounds).items()):
                    found[at].append({"item": known.ids[item], "cosine": cosine, "overlap": overlap})
                yield part.set_column(column, into, pa.array(found, part.column(column).type))

    return docs.mapInArrow(run, docs.schema)
