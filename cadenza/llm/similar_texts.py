"""Groups of near-duplicate documents: an exact join on the Jaccard similarity of their word shingles.

Each document is a set of hashed shingles, and identical sets are one node.
All shingles have one order, from rare ones to those that many documents hold.
The first shingle in this order that two sets share bounds how similar they
can be: what comes before it in either set isn't in the other.  So a set of n
has only its first shingles as signatures, at most n - ceil(t * n) + 1, and
each of them allows partners up to a certain size, the fewer the later it comes.

Most copies are joined first, by few links: each node is compared with one
central node that shares one of its smallest shingle hashes.  Central are sets
with few rare shingles, as copies differ from their common source by these.
What is left between groups are sets with many shingles of their own, which
fill their signatures, so large groups and frequent passages hardly form pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cadenza.llm.skew import checkpointed, schema_of, spread_join
from cadenza.llm.words import Words, mix, text_chunks, windows
from cadenza.operators.basic import likely_matches

BINS = 1 << 20
CROWDED = 64  # holders of one signature that are compared without a look at their sizes and groups first
SMALLEST = 4  # shingle hashes by which copies find a central one at first


def shingle_sets(data: np.ndarray, places: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in rising order, and where each text's begin."""
    words = Words(data, places)
    hashed, at = windows(words, width, short=True)
    text = words.text_of()[at]
    first = np.searchsorted(at, words.first)
    for begin, end in zip(first, first[1:]):
        hashed[begin:end].sort()
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashed[1:] != hashed[:-1])
    return hashed[new], np.searchsorted(text[new], np.arange(len(places)))


def common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """For each of a fixed number of hash bins, how common a shingle in it may be: 0 if rare, then in steps of a fourth of a doubling.

    Every task counts the shingles of its distinct sets per bin, and the
    counts are added up part by part.  A bin stands out if it holds clearly
    more than chance deals out, so no other bin has a shingle in more sets
    than that.  How common a shingle counts decides the speed, never the
    result.
    """
    parts = 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(BINS, np.int64), set()
        for batch in batches:
            for _, data, places in text_chunks(batch.column("text")):
                hashed, first = shingle_sets(data, places, width)
                new = first_seen(set_names(hashed, first), seen)
                total += np.bincount(bin_of(hashed[np.repeat(new, np.diff(first))]), minlength=BINS)
        packed = [part.tobytes() for part in np.split(np.minimum(total, 65535).astype(np.uint16), parts)]
        yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array(packed, pa.binary())], names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.uint16).astype(np.int64)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], names=["part", "counts"])

    counted = docs.select("text").mapInArrow(count, "part int, counts binary").repartition("part").mapInArrow(add, "part int, counts binary")
    total = np.zeros(BINS, np.int64)
    for row in counted.collect():
        size = BINS // parts
        total[row.part * size:(row.part + 1) * size] += np.frombuffer(row.counts, np.int64)
    usual = np.median(total)
    excess = (total - usual) / (6 * np.sqrt(usual) + 2)
    return np.where(excess > 1, 1 + 4 * np.log2(np.maximum(excess, 1)), 0).astype(np.uint8)


def first_seen(names: np.ndarray, seen: set[int]) -> np.ndarray:
    """Which names are new to ``seen``, each once; they are added to it."""
    out = np.zeros(len(names), bool)
    for i, name in enumerate(names.tolist()):
        if name not in seen:
            seen.add(name)
            out[i] = True
    return out


def bin_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(BINS - 1)).astype(np.int64)


def signatures(shingles: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of a set, its first shingles in the order of all: rare ones, and then common ones."""
    n = len(shingles)
    known = common[bin_of(shingles)]
    first = np.argsort(known, kind="stable")[:n - -(-percent * n // 100) + 1]
    rare = np.count_nonzero(known[first] == 0)
    return shingles[first[:rare]], shingles[first[rare:]]


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit for each shingle by its first bits, with two to four bits per shingle."""
    bits = max(6, (2 * len(shingles) - 1).bit_length())
    out = np.zeros(1 << bits, np.uint8)
    out[(shingles >> np.uint64(64 - bits)).astype(np.int64)] = 1
    return np.packbits(out)


def set_names(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each set, equal for equal sets."""
    total = np.append(np.uint64(0), np.cumsum(mix(shingles), dtype=np.uint64))
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def document_sets(docs: DataFrame, width: int, percent: int, hashes: int) -> DataFrame:
    """(doc, node, size, bits, rare, smallest, signatures): the set of each document, named by a hash, with its signatures in order.

    ``rare`` is the share of rare shingles, and ``smallest`` holds that many
    ``hashes``.  The last four are null for all but the first copy that a task
    meets, so a set held by many documents counts as one per task.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for row, data, places in text_chunks(batch.column("text")):
                hashed, first = shingle_sets(data, places, width)
                names = set_names(hashed, first)
                new = first_seen(names, seen) & (np.diff(first) > 0)
                found = [(None,) * 4] * len(new)
                for i in np.flatnonzero(new):
                    shingles = hashed[first[i]:first[i + 1]]
                    rare = np.mean(common.value[bin_of(shingles)] == 0)
                    # Five bytes of a hash are enough to meet by: a false meeting costs one comparison, and there are many to move.
                    ordered = np.concatenate(signatures(shingles, common.value, percent)) >> np.uint64(24)
                    found[i] = bitmap(shingles).tobytes(), rare, np.sort(mix(shingles))[:hashes].view(np.int64), ordered.view(np.int64)
                types = [pa.binary(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc").slice(row, len(new)), pa.array(names), pa.array(np.diff(first).astype(np.int64)),
                    *(pa.array([each[k] for each in found], kind) for k, kind in enumerate(types)),
                ], names=["doc", "node", "size", "bits", "rare", "smallest", "signatures"])

    schema = schema_of(docs.select("doc"), "node long, size long, bits binary, rare double, smallest array<long>, signatures array<long>")
    return docs.select("doc", "text").mapInArrow(run, schema)


def join_sides(pairs: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
    """Pairs (a, b) with ``columns`` of both nodes.

    Some nodes stand at ``a`` in many pairs, which are dealt over several
    tasks.  A node's columns go only to those that have a pair of it.
    """
    sides = [table.select(F.col("node").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)) for side in "ab"]
    dealt = pairs.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(8)).cast("int"))
    first = sides[0].join(dealt.select("a", "part").distinct(), "a")
    return dealt.join(sides[1], "b").join(first, ["a", "part"]).drop("part")


def possible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that sizes and bitmaps don't rule out.

    A bit set in one bitmap alone stands for a shingle that the other set
    lacks, so bits bound the intersection from above.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fold(bits: np.ndarray, size: int) -> np.ndarray:
            while len(bits) > size:
                bits = np.packbits(np.unpackbits(bits).reshape(-1, 2).max(1))
            return bits

        for batch in batches:
            kept = []
            for bits_a, bits_b, n, m in zip(*(batch.column(c).to_pylist() for c in ("bits_a", "bits_b", "size_a", "size_b"))):
                a, b = np.frombuffer(bits_a, np.uint8), np.frombuffer(bits_b, np.uint8)
                a, b = fold(a, len(b)), fold(b, len(a))
                most = min(n - int(np.bitwise_count(a & ~b).sum()), m - int(np.bitwise_count(b & ~a).sum()))
                kept.append(100 * most >= percent * (n + m - most))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    near = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    return join_sides(pairs, nodes, ["size", "bits"]).filter(near).mapInArrow(run, "a long, b long")


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets, packed in columns (node, shingles), are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for left, right in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = len(a) + len(b) - len(np.union1d(a, b))
                kept.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return join_sides(pairs, sets, ["shingles"]).mapInArrow(run, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each linked node can reach.

    Every round takes each node to the smallest root known around it, and on
    to the root of that, until nothing changes.
    """
    links = checkpointed(links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x")).select("x.*").distinct())
    roots = checkpointed(links.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")))
    while True:
        around = spread_join(links, roots.select(F.col("node").alias("b"), "root"), ["b"], F.col("a"), "inner", parts=8).groupBy("a").agg(F.min("root").alias("near"))
        better = roots.join(around.withColumnRenamed("a", "node"), "node").select("node", "root", F.least("root", "near").alias("next"))
        further = better.join(roots.select(F.col("node").alias("next"), F.col("root").alias("last")), "next", "left")
        moved = checkpointed(further.select("node", F.coalesce("last", "next").alias("root"), (F.coalesce("last", "next") != F.col("root")).alias("moved")))
        roots = moved.select("node", "root")
        if moved.filter("moved").isEmpty():
            return roots


def with_roots(table: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``root``, the node itself without any."""
    return table.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def across_groups(held: DataFrame) -> DataFrame:
    """The rows of ``held`` whose signature occurs in several groups, with the number of its holders and whether a row is of its largest group."""
    holders = Window.partitionBy("signature")
    counted = held.withColumn("n", F.count("*").over(Window.partitionBy("signature", "root")))
    found = counted.withColumn("holders", F.count("*").over(holders)).withColumn("largest", F.max(F.struct("n", "root")).over(holders))
    # A signature of one group has all its holders in the largest one.
    return found.filter("holders > largest.n").select(*held.columns, "holders", (F.col("root") == F.col("largest.root")).alias("main"))


def meeting_pairs(held: DataFrame, percent: int) -> DataFrame:
    """Every pair (a, b) of nodes from different groups that one of their signatures allows, the larger one first.

    ``held`` has a row (signature, node, root, size, room, holders, main) for
    each signature of a node, which allows partners of at most ``room``
    shingles.  Holders of a crowded signature meet only by classes of both
    sizes, and those of its largest group never meet each other.
    """
    crowded = F.col("holders") > CROWDED
    size, room = F.col("size"), F.col("room")

    def level(number: Column) -> Column:
        return F.when(crowded, F.floor(F.log(number.cast("double")) * 10)).otherwise(0).cast("int")

    def side(name: str, rows: DataFrame, low: Column, high: Column, main: Column) -> DataFrame:
        """``rows`` as the smaller (b) or larger (a) partner, once for each class of partners."""
        ends = [F.col(c).alias(f"{c}_{name}") for c in ("node", "root", "size", "room")]
        # No array is empty; the outer form spares the optimizer filters that take it long to combine.
        keyed = rows.withColumn("low", F.explode_outer(low)).withColumn("high", F.explode_outer(high))
        return keyed.withColumn("main", F.explode_outer(main)).select("signature", "low", "high", "main", *ends)

    own = F.array(level(size))
    smaller = side("b", held.filter("room >= size"), own, F.sequence(level(size), level(F.least(room, F.floor(size * 100 / percent)))),
                   F.when(crowded & ~F.col("main"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False))))
    larger = side("a", held, F.sequence(level(F.ceil(size * percent / 100)), level(F.least(room, size))), own, F.array(crowded & F.col("main")))
    met = larger.join(smaller, ["signature", "low", "high", "main"]).filter(
        "root_a != root_b AND (size_b < size_a OR size_b = size_a AND node_b < node_a) AND size_a <= room_b AND size_b <= room_a")
    return met.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 75,
                   rounds: int = 1) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row: documents linked by similar sets of shingles.

    The set of a document holds its distinct runs of ``width`` words, with A-Z
    lower-cased; with fewer words, the whole sequence as one.  Two documents
    link if their sets have at least ``percent`` of their union in common.
    ``component_id`` is the smallest id reachable by links, the own one for a
    document without any.  With more ``rounds``, each set is compared with more
    central ones before all pairs are; it never changes the result.  Null texts
    and texts without a word have an empty set and no links.  Rows that share an id are documents of their own; a
    null id is larger than any other.
    """
    # As a struct a null id can be joined, and comes after all others.
    plain = docs.select(F.struct(docs[doc_id].isNull().alias("none"), docs[doc_id].alias("id")).alias("doc"), docs[text].alias("text"))
    sets = document_sets(plain, width, percent, SMALLEST * rounds)
    found = checkpointed(sets.drop("signatures"))
    nodes = checkpointed(found.filter("size > 0").groupBy("node").agg(
        F.min("doc").alias("doc"), F.first("size").alias("size"), F.max("bits").alias("bits")))

    def sets_of(pairs: DataFrame) -> DataFrame:
        """The sets of all nodes in pairs, and a few others, made anew from one document of each."""
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, data, places in text_chunks(batch.column("text")):
                    hashed, first = shingle_sets(data, places, width)
                    packed = [hashed[a:b].tobytes() for a, b in zip(first, first[1:])]
                    yield pa.RecordBatch.from_arrays([pa.array(set_names(hashed, first)), pa.array(packed, pa.binary())], names=["node", "shingles"])

        holders = checkpointed(nodes.join(wanted, "node", "left_semi").select("doc"))
        # Texts are picked where they are read and never moved; a few sets too many do no harm.
        likely_held = likely_matches(plain, "doc", holders, "doc", bits=1 << 25)
        return likely_held.select("text").mapInArrow(run, "node long, shingles binary").dropDuplicates(["node"])

    def linked(pairs: DataFrame) -> DataFrame:
        likely = checkpointed(possible(checkpointed(pairs.distinct()), nodes, percent))
        return checkpointed(similar(likely, sets_of(likely), percent))

    small = found.select(F.explode("smallest").alias("signature"), "rare", "node")
    hubs = small.groupBy("signature").agg(F.min_by("node", F.struct("rare", "node")).alias("a"), F.min("node").alias("least"), F.max("node").alias("most"))
    hubs = hubs.filter("least != most").select("signature", "a")
    links = linked(spread_join(small, hubs, ["signature"], F.col("node"), "inner", parts=8).filter("a != node").select("a", F.col("node").alias("b")))

    # A partner lacks the shingles before the first shared one, so it can't have more than ``room``.
    # There are far more signatures than texts, so they are made anew instead of kept, and sizes join those that are shared.
    rows = sets.select("node", F.posexplode("signatures").alias("before", "signature"))
    holders = Window.partitionBy("signature")
    several = rows.withColumn("least", F.min("node").over(holders)).withColumn("most", F.max("node").over(holders)).filter("least != most")
    shared = several.groupBy("signature", "node").agg(F.min("before").alias("before"))
    room = F.floor((F.col("size") - F.col("before")) * (100 + percent) / percent) - F.col("size")
    held = shared.join(with_roots(nodes.select("node", "size"), components(links)), "node").select("signature", "node", "root", "size", room.alias("room"))
    pairs = meeting_pairs(checkpointed(across_groups(held)), percent)
    roots = components(links.unionByName(linked(pairs)))
    named = with_roots(nodes.select("node", "doc"), roots)
    ids = named.groupBy("root").agg(F.min("doc").alias("component"))
    groups = spread_join(named, ids, ["root"], F.col("node"), "inner", parts=8).select("node", "component")
    out = spread_join(found.select("doc", "node", "size"), groups, ["node"], F.col("doc"), parts=8)
    return out.select(F.col("doc.id").alias(doc_id), F.col("size").alias("n_shingles"),
                      F.when(F.col("size") > 0, F.col("component.id")).otherwise(F.col("doc.id")).alias("component_id"))


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents without near-duplicates: of each group, the one of smallest id stays, with all its columns.

    Nulls come after all other ids.  Of rows with the same id and text one
    stays.  ``options`` are those of ``similar_groups``.
    """
    key = F.struct(docs[doc_id].isNull().alias("none"), docs[doc_id].alias("id"), F.xxhash64(docs[text]).alias("hash"))
    groups = similar_groups(docs.select(key.alias("key"), docs[text].alias("text")), "key", "text", **options)
    kept = groups.filter("key = component_id").select(F.col("key").alias("__same")).distinct()
    return docs.withColumn("__same", key).join(kept, "__same", "left_semi").dropDuplicates(["__same"]).drop("__same")
