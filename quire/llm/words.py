"""Words of whole Arrow text columns as numpy arrays, without a Python loop over words.

A word is a run of bytes outside space and \\x09-\\x0D; A-Z count as a-z.  Each
word gets a 64-bit hash: equal words have equal hashes, and different words
share one with a probability of about 2**-64 for each pair.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Letters and digits make up words; other ASCII characters part them, as do the six kinds of white space above.
NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LETTER = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_STOP = np.isin(np.arange(256), [ord(","), ord(".")])
_BASE = 0x9E3779B97F4A7C15 | 5
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def follow(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of the sequence ``left`` then ``right``, given the hashes of both."""
    return mix(left * _STEP + right)


def _byte_codes(lower: bool) -> np.ndarray:
    letters = np.arange(256, dtype=np.uint64)
    if lower:
        letters[65:91] += np.uint64(32)
    return mix(letters + np.uint64(0x1234567))


_CODES = {lower: _byte_codes(lower) for lower in (False, True)}


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


class Spans:
    """Hashes of any spans of a byte array, each found from two running sums."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        size = len(data)
        power, self.inverse = _powers(max(CHUNK_BYTES, 1 << max(size - 1, 1).bit_length()))
        self.sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_CODES[lower][data] * power[:size], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the spans from ``start`` to before ``end``, none of them empty."""
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


class Words(NamedTuple):
    """Words of the rows first .. first + rows of a column; ``row`` counts from ``first``, ``offsets`` part the rows' bytes."""

    first: int
    rows: int
    data: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def texts(self, which: np.ndarray) -> list[str]:
        data = self.data.tobytes()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(self.start[which].tolist(), self.end[which].tolist(), strict=True)]


def raw(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a text column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _split(data: np.ndarray, offsets: np.ndarray, first: int, lower: bool, gaps: np.ndarray, stops: bool) -> Words:
    size = len(data)
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    gap = gaps[data]
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= gap[:-1]
    after[:-1] |= gap[1:]
    if stops and size:
        cut = _STOP[data[1:]] & _LETTER[data[:-1]]
        before[1:] |= cut
        after[:-1] |= cut
    start, end = np.flatnonzero(before & ~gap), np.flatnonzero(after & ~gap) + 1
    hashes = Spans(data, lower)(start, end)
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(first, len(offsets) - 1, data, row, start, end, hashes, offsets)


def words(column: pa.Array | pa.ChunkedArray, lower: bool = True, gaps: np.ndarray = _SPACE, stops: bool = False) -> Iterator[Words]:
    """Words of the column, some rows at a time: about a megabyte of text, or one longer text.

    ``gaps`` marks the byte values that part words.  With ``stops``, a word also ends between a letter or digit of
    ASCII and a comma or full stop, which then begins the next word.
    """
    data, offsets = raw(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield _split(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], first, lower, gaps, stops)
        first = last


def give_back() -> None:
    """Return freed memory to the system: Spark keeps a task's Python process for later tasks, beside those of others."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library keeps and offers it
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches cut into smaller ones, to bound what a task derives from each at once; gives memory back at the end."""
    for batch in batches:
        for low in range(0, len(batch), rows):
            yield batch.slice(low, rows)
        del batch
    give_back()
