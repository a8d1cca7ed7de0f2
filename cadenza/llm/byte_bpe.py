"""Byte-level BPE encoding and decoding with the ranks of a published vocabulary.

A sequence of tokens is what merging by rank yields exactly if every two
neighbours, merged on their own, stay apart.  So a piece of text is encoded
from left to right by the longest token that fits beside the one before it;
where none fits, the last choice is taken back.  Aho-Corasick finds all tokens
in a piece in one pass, over bytes mapped to Latin-1 characters, and the test
of two neighbours is remembered.  The time is linear in the length of a piece,
also for a single "word" of many thousand characters.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

# The split pattern that the vocabularies were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The tokens of a rank file (a base64 token and its rank per line) at a path that Spark reads.

    A path without a scheme is a file of the machine that starts the job.  A
    vocabulary has a fixed size, under 2 MB for 100,000 tokens.
    """
    if "://" in path:
        lines = [row.value.encode() for row in spark.read.text(path).collect()]
    else:
        with open(path, "rb") as file:
            lines = file.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def by_rank(ranks: dict[bytes, int]) -> list[bytes]:
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def decode_ids(packed: bytes, tokens: list[bytes]) -> bytes:
    """The bytes of packed ids."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


class BytePairs(dict):
    """Encodes pieces of text: ``pairs[piece]`` is the piece's ids, packed as little-endian unsigned 32-bit integers.

    Short pieces are kept, up to ``most`` of them, so a repeated word costs one look-up.
    """

    def __init__(self, ranks: dict[bytes, int], most: int = 600_000):
        super().__init__()
        self.ranks, self.most = ranks, most
        self.tokens = by_rank(ranks)
        self.size = [len(token) for token in self.tokens]
        self.beside: dict[tuple[int, int], bool] = {}
        self.finder = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in ranks.items():
            if self.merge(token) == [rank]:  # else merging can't make it, and it only stands for a piece of its own
                self.finder.add_word(token.decode("latin-1"), rank)
        self.finder.make_automaton()

    def __reduce__(self):
        return BytePairs, (self.ranks, self.most)

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode("utf-8")
        ids = [self.ranks[raw]] if raw in self.ranks else self.encode(raw)
        packed = np.array(ids, "<u4").tobytes()
        if len(raw) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[piece] = packed
        return packed

    def merge(self, raw: bytes) -> list[int]:
        """Ids by merging the pair of lowest rank again and again; for the few bytes of one or two tokens."""
        parts = [raw[i:i + 1] for i in range(len(raw))]
        rank, none = self.ranks.get, len(self.tokens)
        while len(parts) > 1:
            ranks = [rank(left + right, none) for left, right in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest == none:
                break
            i = ranks.index(lowest)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[part] for part in parts]

    def fits(self, pair: tuple[int, int]) -> bool:
        """Whether the two tokens stay as they are when they meet."""
        known = self.beside.get(pair)
        if known is None:
            if len(self.beside) >= self.most:
                self.beside.clear()
            left, right = pair
            known = self.beside[pair] = self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
        return known

    def encode(self, raw: bytes) -> list[int]:
        size, fits = self.size, self.fits
        found: list[list[int]] = [[] for _ in raw]  # by first byte, shorter tokens first
        for last, token in self.finder.iter(raw.decode("latin-1")):
            found[last + 1 - size[token]].append(token)
        out: list[int] = []
        closed = set()  # places from which the rest can't be encoded
        at, end = 0, len(raw)
        before = None
        while at < end:
            options = found[at]  # those not yet tried here
            while options:
                token = options.pop()
                if at + size[token] not in closed and (before is None or fits((before, token))):
                    out.append(token)
                    at += size[token]
                    before = token
                    break
            else:
                closed.add(at)
                at -= size[out.pop()]
                before = out[-1] if out else None
        return out

    def encode_texts(self, texts: pa.Array, pattern: regex.Pattern) -> Iterator[bytes]:
        for text in texts:
            yield b"".join(map(self.__getitem__, pattern.findall(text.as_py() or "")))


def _with_column(batch: pa.RecordBatch, name: str, values: list[bytes]) -> pa.RecordBatch:
    keep = [i for i, column in enumerate(batch.schema.names) if column.lower() != name.lower()]
    return pa.RecordBatch.from_arrays([*(batch.column(i) for i in keep), pa.array(values, pa.binary())],
                                      names=[*(batch.schema.names[i] for i in keep), name])


def _schema(df: DataFrame, name: str):
    return df.select(*(df[c] for c in df.columns if c.lower() != name.lower())).schema.add(name, "binary")


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", into: str = "ids",
           pattern: str = PATTERN) -> DataFrame:
    """Add column ``into``: the token ids of ``text``, packed as little-endian unsigned 32-bit integers.

    Every match of ``pattern`` is encoded on its own, without special tokens.
    A null or empty text has no ids (an empty value).  All rows and other
    columns are kept; a column already named ``into`` is replaced.
    """
    # Each Python worker keeps its copy, with the pieces that it has met, over all its tasks.
    encoder = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, split = encoder.value, regex.compile(pattern)
        pairs = kept["pairs"] = kept["pairs"] if "pairs" in kept else BytePairs(kept["ranks"])
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                yield _with_column(part, into, list(pairs.encode_texts(part.column(text), split)))

    return docs.mapInArrow(run, _schema(docs, into))


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add column ``into``: the bytes that the packed ids in column ``ids`` stand for (a null has none).

    All rows and other columns are kept; a column already named ``into`` is replaced.
    """
    vocabulary = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = by_rank(vocabulary.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                yield _with_column(part, into, [decode_ids(packed.as_py() or b"", tokens) for packed in part.column(ids)])

    return encoded.mapInArrow(run, _schema(encoded, into))
