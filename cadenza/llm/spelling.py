"""Spelling variants: each word's more frequent neighbour, one edit away.

Two words are near if one inserted, deleted or replaced code point turns one
into the other.  Then all the code points before and after that place are
equal, so words meet only if they agree outside one quarter of their length.
Those that meet are laid out as rows of a padded code-point matrix, which is
compared with itself shifted by one row, two rows and so on; a pair is near if
its common prefix and suffix reach the longer length less one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.skew import checkpointed

MOST_TOGETHER = 512  # words that agree outside a quarter; more are told apart by a quarter of that quarter
MOST_CELLS = 1 << 22
PAIRS = "word string, n long, other string, other_n long, longer int, begin int, end int"


def letter_runs(docs: DataFrame, text: str = "text", least: int = 7) -> DataFrame:
    """The other columns of ``docs`` and ``word``, a row for each run of Latin letters of at least ``least``; A-Z are lower-cased."""
    runs = F.regexp_extract_all(text, F.lit(rf"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    split = docs.select(*(c for c in docs.columns if c not in (text, "word")), F.explode(runs).alias("word"))
    return split.withColumn("word", F.translate("word", upper, lower))


def count_words(words: DataFrame, least: int = 7, fewest: int = 2) -> DataFrame:
    """(word, n): words of at least ``least`` code points that occur ``fewest`` times or more."""
    return words.filter(F.length("word") >= least).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= fewest)


def keyed(words: DataFrame, begin: Column, end: Column) -> DataFrame:
    """A row and key for each quarter of (begin, end): equal for words that agree outside it, when the longer has ``longer`` code points."""
    cut = [begin + F.floor((end - begin) * i / 4).cast("int") for i in range(5)]
    parts = words.withColumn("part", F.explode(F.array(*(F.struct(a.alias("begin"), b.alias("end")) for a, b in zip(cut, cut[1:])))))
    parts = parts.select("word", "n", "longer", "part.begin", "part.end").filter("begin < end")
    around = F.left("word", F.col("begin")), F.right("word", F.col("longer") - F.col("end"))
    return parts.withColumn("key", F.xxhash64("longer", "begin", "end", *around))


def near_in(group: pa.Table) -> pa.Table:
    """The near pairs, in both directions, among rows sorted by key whose words agree outside their part."""
    words, key, longer, begin, end = (group.column(c).to_numpy() for c in ("word", "key", "longer", "begin", "end"))
    points = words.astype("U")
    length = np.char.str_len(points)
    points = points.view(np.uint32).reshape(len(words), -1)
    width = points.shape[1]
    backward = np.take_along_axis(points, np.maximum(length[:, None] - 1 - np.arange(width), 0), 1)
    backward[np.arange(width) >= length[:, None]] = 0
    found, rows = [], np.arange(len(words))
    for shift in range(1, len(words)):
        rows = rows[rows + shift < len(words)]
        rows = rows[key[rows] == key[rows + shift]]
        if not len(rows):
            break
        other = rows + shift
        prefix, suffix = ((np.pad(side[rows] != side[other], ((0, 0), (0, 1)), constant_values=True)).argmax(1) for side in (points, backward))
        most = np.maximum(length[rows], length[other])
        # A pair may meet in several quarters; it counts where its first difference lies.
        near = (most == longer[rows]) & (prefix + suffix >= most - 1) & (prefix >= begin[rows]) & (prefix < end[rows])
        found += [(rows[near], other[near]), (other[near], rows[near])]
    left, right = (np.concatenate([pair[side] for pair in found] or [np.zeros(0, np.int64)]) for side in (0, 1))
    taken, others = group.take(pa.array(left)), group.take(pa.array(right))
    return pa.table([taken["word"], taken["n"], others["word"], others["n"], taken["longer"], taken["begin"], taken["end"]],
                    names=["word", "n", "other", "other_n", "longer", "begin", "end"])


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs among rows sorted by key.  Groups too large to compare come back as they are, without ``other``."""

    def finished(table: pa.Table) -> Iterator[pa.RecordBatch]:
        key, longer = table["key"].to_numpy(), table["longer"].to_numpy()
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        count = np.diff(np.append(first, len(key)))
        one = (table["end"].to_numpy() - table["begin"].to_numpy())[first] == 1
        large = np.repeat((count > np.minimum(MOST_TOGETHER, MOST_CELLS // longer[first])) & ~one, count)
        none = pa.nulls(int(large.sum()))
        left = table.filter(pa.array(large))
        if len(left):
            yield from pa.table([left["word"], left["n"], none.cast(pa.string()), none.cast(pa.int64()), left["longer"], left["begin"], left["end"]],
                                names=["word", "n", "other", "other_n", "longer", "begin", "end"]).to_batches()
        several = table.filter(pa.array(~large & np.repeat(count > 1, count)))
        # Words of like length together, in runs of whole groups, so that padding stays small.
        sizes = several["longer"].to_numpy()
        for bits in np.unique(np.frexp(sizes)[1]):
            alike = several.filter(pa.array(np.frexp(sizes)[1] == bits))
            key, most = alike["key"].to_numpy(), max(1, MOST_CELLS >> int(bits))
            starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            begin = 0
            while begin < len(key):
                fits = starts[(starts > begin) & (starts <= begin + most)]
                after = starts[starts > begin]
                end = len(key) if len(key) - begin <= most or not len(after) else int(fits[-1] if len(fits) else after[0])
                yield from near_in(alike.slice(begin, end - begin)).to_batches()
                begin = end

    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if waiting is None else pa.concat_tables([waiting, pa.Table.from_batches([batch])])
        if not len(table):
            continue
        key = table["key"].to_numpy()
        last = int(np.searchsorted(key, key[-1]))
        yield from finished(table.slice(0, last))
        waiting = table.slice(last)
    if waiting is not None:
        yield from finished(waiting)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for every pair of near words, both ways, from distinct words with their counts."""
    sized = words.withColumn("longer", F.explode(F.array(F.length("word"), F.length("word") + 1)))
    open_, found = keyed(sized, F.lit(0), F.col("longer")), None
    while True:
        dealt = open_.repartition("key").sortWithinPartitions("key")
        compared = checkpointed(dealt.mapInArrow(compare, PAIRS))
        pairs = compared.filter("other IS NOT NULL").select("word", "n", "other", "other_n")
        found = pairs if found is None else found.unionByName(pairs)
        large = compared.filter("other IS NULL")
        if large.isEmpty():
            return found
        open_ = keyed(large, F.col("begin"), F.col("end"))


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each row of ``words``: distinct words with their counts (word, n).

    ``form`` is the most frequent near word, of several the first in
    code-point order, if it occurs at least ``ratio`` (2 or more) times as often; else null.
    ``root`` is the last word that forms lead to, the word itself without any.
    Rows with a null or empty word or a null count are left out.
    """
    words = checkpointed(words.select("word", F.col("n").cast("long").alias("n")).filter("word != '' AND n IS NOT NULL"))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = F.col("n") * ratio <= -F.col("best.less")
    named = checkpointed(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, F.col("best.other")).alias("form"),
        F.when(frequent, -F.col("best.less")).alias("form_n")))
    roots = named.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        # Each step doubles the way that a root has come.
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpointed(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = moved.select("word", "root")
        if moved.filter("next IS NOT NULL").isEmpty():
            break
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
