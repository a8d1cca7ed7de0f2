"""Line deduplication: delete later copies of runs of lines that the corpus repeats.

Documents are sequences of line ids.  Their suffixes are sorted by prefix
doubling: the order of suffixes by their first 2h lines follows from the order
by h lines of the suffixes at i and i + h, found by one distributed sort.
Suffixes that agree in their first m lines form an interval of the suffix
array whose common prefix has m lines or more; two overlapping ranks of a
power of two name it.  Each interval is a repeated run.  Its first copy stays
and the lines of all others go.

Runs count from ``least_words`` words on.  Every longer run is covered by the
shortest such runs that begin or end at one of its lines, so only their
intervals are looked up, and doubling ends once it has reached their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.skew import checkpointed, schema_of, spread_join
from cadenza.llm.words import Words, lines, span_hashes, text_chunks


def line_ids(docs: DataFrame) -> DataFrame:
    """(doc, place, line, words): each line with a word, from columns ``doc`` and ``text``.

    ``place`` counts such lines from 0; ``line`` is a 64-bit hash of the line.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, places in text_chunks(batch.column("text"), lower=False):
                words = Words(data, places)
                start, end, text = lines(data, places)
                count = np.searchsorted(words.start, end) - np.searchsorted(words.start, start)
                start, end, text, count = (x[count > 0] for x in (start, end, text, count))
                place = np.arange(len(text)) - np.searchsorted(text, text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(text + row)), pa.array(place, pa.int32()),
                     pa.array(span_hashes(data, start, end).view(np.int64)), pa.array(count, pa.int32())],
                    names=["doc", "place", "line", "words"])

    return docs.select("doc", "text").mapInArrow(run, schema_of(docs.select("doc"), "place int, line long, words int"))


def repeated_stretches(lines_: DataFrame, least_words: int) -> DataFrame:
    """(doc, first, ranks, words): stretches of neighbouring lines that all occur twice or more, by document.

    Only those of ``least_words`` or more can hold a run.  ``ranks`` starts as the line ids.
    """
    again = lines_.groupBy("line").agg(F.count("*").alias("n")).filter("n > 1").select("line")
    found = spread_join(lines_, again, ["line"], F.struct("doc", "place"), "left_semi")
    per_doc = found.groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("place", "line", "words"))).alias("lines"))
    numbered = per_doc.select("doc", F.posexplode("lines").alias("i", "at")).select("doc", (F.col("at.place") - F.col("i")).alias("gap"), "at.*")
    joined = numbered.groupBy("doc", "gap").agg(F.sort_array(F.collect_list(F.struct("place", "line", "words"))).alias("at"))
    return joined.select("doc", F.col("at")[0]["place"].alias("first"), F.col("at.line").alias("ranks"), F.col("at.words").alias("words")).filter(
        F.aggregate("words", F.lit(0).cast("long"), lambda total, n: total + n) >= least_words)


def shortest_runs(words: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the shortest runs of ``least_words`` words that begin or end at each line."""
    total = np.concatenate([[0], np.cumsum(words)])
    start = np.arange(len(words))
    end = np.searchsorted(total, total[:-1] + least_words)
    onward = end <= len(words)
    stop = np.arange(1, len(words) + 1)
    begin = np.searchsorted(total, total[1:] - least_words, "right") - 1
    back = begin >= 0
    runs = np.unique(np.stack([np.concatenate([start[onward], begin[back]]), np.concatenate([end[onward], stop[back]])], 1), axis=0)
    return runs[:, 0], runs[:, 1] - runs[:, 0]


def _runs_at(stretches: DataFrame, size: int, least_words: int) -> DataFrame:
    """(doc, start, length, left, right): the runs of ``size`` to 2 * ``size`` - 1 lines, named by two ranks of ``size`` lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns = [], []
            for i, (first, ranks, words) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("first", "ranks", "words")))):
                start, length = shortest_runs(np.array(words), least_words)
                kept = (length >= size) & (length < 2 * size)
                start, length, ranks = start[kept], length[kept], np.array(ranks)
                rows.append(np.full(len(start), i))
                columns.append(np.stack([start + first, length, ranks[start], ranks[start + length - size]]))
            if rows:
                found = np.concatenate(columns, 1)
                yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(np.concatenate(rows))), *map(pa.array, found)],
                                                 names=["doc", "start", "length", "left", "right"])

    return stretches.mapInArrow(run, schema_of(stretches.select("doc"), "start long, length long, left long, right long"))


def rank_rows(rows: DataFrame, by: list[str], tie: list[str]) -> DataFrame:
    """Add ``rank``: the number of rows that come before all rows equal in ``by``.

    The rows are sorted over all tasks, also those of one key, and written
    once.  From each task only its number of rows and its last key go through
    the driver.
    """
    placed = checkpointed(rows.repartitionByRange(*by, *tie).sortWithinPartitions(*by, *tie))

    def starts(batch: pa.RecordBatch, before: tuple | None) -> tuple[np.ndarray, list[tuple]]:
        keys = list(zip(*(batch.column(c).to_pylist() for c in by)))
        return np.array([key != last for key, last in zip(keys, [before, *keys])]), keys

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, rows_, since = None, 0, 0
        for batch in batches:
            new, keys = starts(batch, last)
            if new.any():
                since = rows_ + int(np.flatnonzero(new)[-1])
            rows_, last = rows_ + len(keys), keys[-1] if keys else last
        if rows_:
            yield pa.RecordBatch.from_pylist([{"task": TaskContext.get().partitionId(), "n": rows_, "since": since, "last": list(last)}], schema=pa.schema(
                [("task", pa.int32()), ("n", pa.int64()), ("since", pa.int64()), ("last", pa.list_(pa.int64()))]))

    before: dict[int, tuple[int, tuple | None, int]] = {}  # by task: rows before it, the last key before it and the rank of that
    total, last, rank = 0, None, 0
    for row in sorted(placed.mapInArrow(measure, "task int, n long, since long, last array<long>").collect()):
        before[row.task] = (total, last, rank)
        if row.since or tuple(row.last) != last:
            rank = total + row.since
        total, last = total + row.n, tuple(row.last)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, last, rank = before.get(TaskContext.get().partitionId(), (0, None, 0))
        for batch in batches:
            if batch.num_rows:
                new, keys = starts(batch, last)
                ranks = np.maximum.accumulate(np.where(new, at + np.arange(len(keys)), rank))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ranks)], names=[*batch.schema.names, "rank"])
                at, last, rank = at + len(keys), keys[-1], int(ranks[-1])

    return placed.mapInArrow(number, schema_of(placed, "rank long"))


def double(stretches: DataFrame, size: int) -> DataFrame:
    """The same stretches with the ranks of their suffixes by 2 * ``size`` lines, from those by ``size`` lines.

    What lies beyond the end of a stretch counts as the smallest line.
    """
    later = F.expr(f"transform(ranks, (rank, i) -> struct(rank AS left, coalesce(get(ranks, i + {size}), {-1 << 63}) AS right, words[i] AS words))")
    pairs = stretches.select("doc", "first", F.posexplode(later).alias("i", "at")).select("doc", "first", "i", "at.*")
    ranked = rank_rows(pairs, ["left", "right"], ["doc", "first", "i"])
    whole = ranked.groupBy("doc", "first").agg(F.sort_array(F.collect_list(F.struct("i", "rank", "words"))).alias("at"))
    return whole.select("doc", "first", F.col("at.rank").alias("ranks"), F.col("at.words").alias("words"))


def later_copies(docs: DataFrame, least_words: int) -> DataFrame:
    """(doc, runs): start and length of each run of lines that an earlier document, or place, already has."""
    stretches = checkpointed(repeated_stretches(line_ids(docs), least_words))
    longest = F.udf(lambda words: int(shortest_runs(np.array(words), least_words)[1].max()), "int", useArrow=True)
    stretches = checkpointed(stretches.withColumn("most", longest("words")))
    most = stretches.agg(F.max("most").alias("most")).first().most or 1
    size, levels, doubled = 1, [_runs_at(stretches.drop("most"), 1, least_words)], stretches
    while 2 * size <= most:
        long = doubled.filter(F.col("most") >= 2 * size)
        doubled = double(long, size).join(long.select("doc", "first", "most"), ["doc", "first"])
        size *= 2
        doubled = checkpointed(doubled)
        levels.append(_runs_at(doubled.drop("most"), size, least_words))
    runs = checkpointed(reduce(DataFrame.unionByName, levels))
    interval = ["length", "left", "right"]
    copies = runs.groupBy(*interval).agg(F.min(F.struct("doc", "start")).alias("kept"), F.count("*").alias("n")).filter("n > 1").drop("n")
    later = spread_join(runs, copies, interval, F.struct("doc", "start"), "inner").filter(F.struct("doc", "start") != F.col("kept"))
    return later.groupBy("doc").agg(F.collect_list(F.struct("start", "length")).alias("runs"))


def without_lines(text: str, runs: list[tuple[int, int]]) -> tuple[str, int]:
    """The text without the given runs of lines that hold a word, and how many lines that were."""
    gone = {start + i for start, length in runs for i in range(length)}
    out, place = [], 0
    for line in text.split("\n"):
        filled = bool(line.encode().split())
        if not (filled and place in gone):
            out.append(line)
        place += filled
    return "\n".join(out), len(gone)


def dedupe_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = 50, into: str = "n_removed") -> DataFrame:
    """Delete runs of lines, ``least_words`` words or longer, that occur earlier in the corpus.

    Earlier means in a document of smaller id (nulls first), or further up in
    the same one; the first copy of every line always stays.  Lines are equal
    if their bytes are.  All rows and columns are kept, with the shorter text
    and ``into``, the number of lines removed (a column of that name is
    replaced).  Null texts stay null.  Rows with the same id and text count as
    one document, and all get its result.
    """
    rest = [c for c in docs.columns if c.lower() != into.lower()]
    packed = docs.select(F.struct(docs[doc_id].alias("id"), F.xxhash64(docs[text]).alias("hash")).alias("doc"),
                         docs[text].alias("text"), F.struct(*(docs[c] for c in rest if c != text)).alias("row"))
    removed = later_copies(packed.filter("text IS NOT NULL"), least_words).select(F.xxhash64("doc").alias("key"), "runs")
    joined = packed.withColumn("key", F.xxhash64("doc")).join(removed.hint("shuffle_hash"), "key", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = [without_lines(t.as_py(), [(r["start"], r["length"]) for r in runs.as_py()]) if runs.is_valid else (t.as_py(), 0)
                         for t, runs in zip(part.column("text"), part.column("runs"))]
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array([t for t, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())],
                                                 names=["row", "text", "n"])

    out = joined.select("row", "text", "runs").mapInArrow(cut, schema_of(packed.select("row", "text"), "n long"))
    return out.select(*(F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in rest), F.col("n").alias(into))
