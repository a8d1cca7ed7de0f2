"""Quality rules: keep documents that look like prose of a known language.

The corpus itself gives a reference per language: how often each class of
character occurs, and how often each common word.  A document's own
histograms are compared with every reference by Jensen-Shannon distance; one
far from all of them is no prose.  Small samples stray from their source by
chance, so the bounds widen for short texts.  Texts below a minimum length,
and those of a language too rare in the corpus for a reference, are judged by
the counting rules alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.skew import checkpointed
from cadenza.llm.words import Words, lines, mix, span_hashes, text_chunks, windows

BINS = 4096  # hashed words; a language's common words each outweigh a bin's share of the rest
SYMBOLS = b"#*$%&|<>"
# Classes of bytes: a-z, A-Z, digits, white space, marks of prose, symbols, other ASCII, letters beyond ASCII.
CLASSES = np.full(256, 7, np.uint8)
CLASSES[:128] = 6
CLASSES[97:123], CLASSES[65:91], CLASSES[48:58] = 0, 1, 2
CLASSES[[9, 10, 11, 12, 13, 32]] = 3
CLASSES[list(b".,;:!?'\"()-")] = 4
CLASSES[list(SYMBOLS)] = 5


def _sums(flags: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The number of flags set within each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[places])


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether it occurs more than once, and whether it equals an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order] = same[:-1]
    again[order] = same[:-1] | same[1:]
    return again, later


def counting_rules(data: np.ndarray, places: np.ndarray) -> dict[str, np.ndarray]:
    """Per text: words, code points in words, symbols, repeated lines and words in repeated windows of five."""
    words, texts = Words(data, places), len(places) - 1
    hashed, at = windows(words, 5)
    again, _ = _repeated(mix(words.text_of()[at].astype(np.uint64)) ^ hashed)
    covered = np.zeros(len(words) + 5, bool)
    for i in range(5):
        covered[at[again] + i] = True
    start, end, text = lines(data, places)
    full = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, text = start[full], end[full], text[full]
    _, later = _repeated(mix(text.astype(np.uint64)) ^ span_hashes(data, start, end))
    return {
        "n_words": words.counts(),
        "word_chars": _sums(words.inside & ((data & 0xC0) != 0x80), places),
        "n_symbols": _sums(CLASSES[data] == 5, places),
        "n_dup_lines": np.bincount(text[later], minlength=texts),
        "n_repeat_words": _sums(covered[:len(words)], words.first),
    }


def _histograms(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, Words]:
    """Per text the share of each character class; and the bin of every word."""
    classes = CLASSES[data]
    shares = np.stack([_sums(classes == k, places) for k in range(8)], 1).astype(float)
    words = Words(np.where(classes == 1, data + 32, data).astype(np.uint8), places)
    return shares, (words.hashes() % np.uint64(BINS)).astype(np.int64), words


def references(docs: DataFrame, text: str = "text", lang: str = "lang", least_total: int = 10_000, common: float = 0.002):
    """Histograms of each language with at least ``least_total`` words in all, enough for stable shares.

    Returns the languages, an array with one row of character class shares for
    each, and one with the shares of its word bins; bins below ``common`` are
    set to 0, and the last entry holds their sum.  All documents count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for row, data, places in text_chunks(batch.column("text"), lower=False):
                shares, bins, words = _histograms(data, places)
                own, owner = langs[row:row + len(places) - 1], words.text_of()
                for name in set(own) - {None}:
                    mine = own == name
                    total = totals.setdefault(name, np.zeros(8 + BINS))
                    total[:8] += shares[mine].sum(0)
                    total[8:] += np.bincount(bins[mine[owner]], minlength=BINS)
        for name, total in totals.items():
            slots = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(slots), pa.string()), pa.array(slots, pa.int32()), pa.array(total[slots], pa.float64())],
                names=["lang", "slot", "n"],
            )

    counted = docs.select(docs[lang].cast("string").alias("lang"), docs[text].alias("text")).mapInArrow(count, "lang string, slot int, n double")
    summed = checkpointed(counted.groupBy("lang", "slot").agg(F.sum("n").alias("n")))
    per_lang = summed.groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("n"),
                                          F.sum(F.when(F.col("slot") >= 8, F.col("n"))).alias("words"))
    rows = per_lang.filter(F.col("words") >= least_total).orderBy("lang").collect()
    tables = np.zeros((len(rows), 8 + BINS))
    for table, row in zip(tables, rows):
        table[list(row.n)] = list(row.n.values())
    chars = tables[:, :8] / np.maximum(tables[:, :8].sum(1, keepdims=True), 1)
    words = tables[:, 8:] / np.maximum(tables[:, 8:].sum(1, keepdims=True), 1)
    words[words < common] = 0
    return [row.lang for row in rows], chars, np.hstack([words, 1 - words.sum(1, keepdims=True)])


def _entropy(p: np.ndarray) -> np.ndarray:
    return np.where(p > 0, p * np.log2(np.where(p > 0, p, 1)), 0)


def divergences(data: np.ndarray, places: np.ndarray, chars: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text the Jensen-Shannon distances, 0 to 1, of its character classes and its common words to the nearest language."""
    shares, bins, words = _histograms(data, places)
    texts, counts = len(places) - 1, np.maximum(words.counts(), 1)
    shares /= np.maximum(shares.sum(1, keepdims=True), 1)
    char_gap, word_gap = np.ones(texts), np.ones(texts)
    owner = words.text_of()
    for own_chars, own_words in zip(chars, common):
        middle = (shares + own_chars) / 2
        gap = (_entropy(shares) + _entropy(own_chars)).sum(1) / 2 - _entropy(middle).sum(1)
        slot = np.cumsum(own_words[:-1] > 0) * (own_words[:-1] > 0)  # 0: every other word
        size = int(slot.max()) + 1
        own = np.bincount(owner * size + slot[bins], minlength=texts * size).reshape(texts, size) / counts[:, None]
        reference = np.concatenate([own_words[-1:], own_words[:-1][own_words[:-1] > 0]])
        far = (_entropy(own) + _entropy(reference)).sum(1) / 2 - _entropy((own + reference) / 2).sum(1)
        char_gap, word_gap = np.minimum(char_gap, gap), np.minimum(word_gap, far)
    return np.sqrt(np.clip(char_gap, 0, 1)), np.sqrt(np.clip(word_gap, 0, 1))


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", least_words: int = 30, most_char_distance: float = 0.18,
          most_word_distance: float = 0.38, slack: float = 1.0) -> DataFrame:
    """Add the counts, distances and the verdict ``kept`` to every document; the text column is left out.

    ``base_failed`` marks texts under ten words, or with over a fifth of their
    words in runs of five that repeat.  ``kept`` is false for these, and for
    texts of ``least_words`` or more whose distance to the nearest language
    exceeds a bound widened by ``slack`` / sqrt(words).  A null text has no
    words.  Texts labelled with a language that has no reference are not
    judged by distance, and without any reference none is.
    Columns of the input that clash with the added ones are replaced.
    """
    references_ = docs.sparkSession.sparkContext.broadcast(references(docs, text, lang))
    added = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, char_distance double, word_distance double"
    names = [part.split()[0] for part in added.split(", ")]
    taken = {*names, "base_failed", "kept", text.lower()}
    rest = [docs[c] for c in docs.columns if c.lower() not in taken]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, chars, common = references_.value
        for batch in batches:
            for row, data, places in text_chunks(batch.column("text"), lower=False):
                found = counting_rules(data, places)
                found["char_distance"], found["word_distance"] = divergences(data, places, chars, common)
                own = batch.slice(row, len(places) - 1)
                comparable = pa.array([bool(known) and (name is None or name in known) for name in own.column("lang").to_pylist()], pa.bool_())
                yield pa.RecordBatch.from_arrays([own.column("row"), *(pa.array(found[n]) for n in names), comparable], names=["row", *names, "comparable"])

    packed = docs.select(F.struct(*rest).alias("row"), docs[text].alias("text"), docs[lang].cast("string").alias("lang"))
    schema = packed.select("row").schema
    for part in added.split(", "):
        schema = schema.add(*part.split())
    out = packed.mapInArrow(measure, schema.add("comparable", "boolean"))
    wider = F.lit(slack) / F.sqrt(F.greatest("n_words", F.lit(1)))
    strange = (F.col("n_words") >= least_words) & F.col("comparable") & (
        (F.col("char_distance") > most_char_distance + wider) | (F.col("word_distance") > most_word_distance + wider))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return out.select("row.*", *names, failed.alias("base_failed"), (~failed & ~strange).alias("kept"))


def keep(docs: DataFrame, text: str = "text", lang: str = "lang", **bounds) -> DataFrame:
    """The documents that ``judge`` keeps, with their own columns; ``bounds`` are its parameters."""
    whole = docs.select(F.struct(*docs.columns).alias("__document"), docs[text].alias("__text"), docs[lang].alias("__lang"))
    return judge(whole, "__text", "__lang", **bounds).filter("kept").select("__document.*")
