"""Vectorised word handling inside tasks: whole Arrow columns of text as NumPy arrays.

A word is a run of bytes other than ASCII white space.  Words are named by
64-bit hashes, so counting and comparing them needs no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MASK = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over the whole range (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(text: pa.Array, lower: bool = True, most_bytes: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole texts of about ``most_bytes`` (a longer text is a run of its own).

    Yields the first row of the run, its UTF-8 bytes (with ``lower``, A-Z
    lower-cased) and the offset of each text in them.  A null counts as an
    empty text.
    """
    if not len(text):
        return
    text = pc.fill_null(text.cast(pa.large_string()), "")
    _, places, data = text.buffers()
    places = np.frombuffer(places, np.int64)[text.offset:text.offset + len(text) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    letters = np.arange(256, dtype=np.uint8)
    letters[65:91] += 32
    row = 0
    while row < len(text):
        end = max(row + 1, int(np.searchsorted(places, places[row] + most_bytes, "right")) - 1)
        data = raw[places[row]:places[end]]
        yield row, letters[data] if lower else data, places[row:end + 1] - places[row]
        row = end


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, equal for equal bytes everywhere.

    All spans are read together, eight bytes at a time; those that have ended
    drop out.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from each place on
    inside = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    left = end - start
    out = left.astype(np.uint64)
    at, rows = start, np.arange(len(start))
    while len(rows):
        value = (out[rows] ^ (blocks[at] & inside[np.minimum(left, 8)])) * np.uint64(BASE)
        out[rows] = value ^ (value >> np.uint64(32))
        longer = left > 8
        at, left, rows = at[longer] + 8, left[longer] - 8, rows[longer]
    return mix(out)


class Words:
    """The words of a run of texts: ``start`` and ``end`` in ``data``, and ``first[i]``, the first word of text i."""

    def __init__(self, data: np.ndarray, places: np.ndarray):
        space = np.zeros(256, bool)
        space[[9, 10, 11, 12, 13, 32]] = True
        self.data, self.inside = data, ~space[data]
        edges = places[(places > 0) & (places < len(data))]
        begins = self.inside.copy()
        begins[1:] &= ~self.inside[:-1]
        begins[edges] = self.inside[edges]
        ends = self.inside.copy()
        ends[:-1] &= ~self.inside[1:]
        ends[edges - 1] = self.inside[edges - 1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, places)

    def __len__(self) -> int:
        return len(self.start)

    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The number of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end)


def lines(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of each line, without its line end; an empty line that ends a text is left out."""
    breaks = np.flatnonzero(data == 10) + 1
    start = np.union1d(places[:-1], breaks)
    start = start[start < len(data)]
    end = np.append(start[1:], len(data))[:len(start)]
    if len(start):
        end = end - (data[end - 1] == 10)
    return start, end, np.searchsorted(places, start, "right") - 1


def windows(words: Words, width: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each run of ``width`` words within one text, and the number of its first word.

    With ``short``, a text of 1 to ``width - 1`` words gives one hash of them all.
    """
    hashed, first, n = words.hashes(), words.first, len(words)
    left = np.repeat(first[1:], words.counts()) - np.arange(n)  # words from here to the end of the text
    joined = np.zeros(n, np.uint64)
    for i in range(width):
        more = hashed[i:] * np.uint64(pow(BASE, i + 1, 1 << 64))
        joined[:max(0, n - i)] += np.where(left[:max(0, n - i)] > i, more, 0) if short else more
    taken = left >= width
    if short:
        few = words.counts()
        begins = first[:-1][(few > 0) & (few < width)]
        joined[begins] += np.uint64(BASE) * left[begins].astype(np.uint64)
        taken[begins] = True
    return mix(joined[taken]), np.flatnonzero(taken)
