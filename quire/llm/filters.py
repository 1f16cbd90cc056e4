"""Bloom filters that Spark tasks build together, and row filters that use them.

The filters only save work: a false positive sends a row the longer way, with the same result.
Their size follows the number of keys up to a fixed bound, so that they can be broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.words import mix

BITS_PER_KEY, MAX_BITS, PROBES = 16, 1 << 28, 3
_SEGMENT = 1 << 16


def _probes(keys: np.ndarray, bits: int) -> np.ndarray:
    keys = keys.astype(np.int64).view(np.uint64)
    return np.stack([mix(keys + np.uint64(k * 0x632BE59BD9B4E019 % (1 << 64))) & np.uint64(bits - 1) for k in range(PROBES)])


class KeyFilter:
    """Answers, for 64-bit keys, whether a key may belong to the set."""

    def __init__(self, bits: int, packed: np.ndarray):
        self.bits, self.packed = bits, packed

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = _probes(keys, self.bits)
        return ((self.packed[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)


def build(keys: DataFrame, size: int, times: int = 1) -> KeyFilter:
    """A filter of the keys that occur at least ``times`` (1 or 2) times in the one long column of ``keys``.

    ``size`` is the expected number of keys.  A task sends each position it has met at most twice, packed by
    segment, so the shuffle grows with the keys and a key that fills a third of the rows weighs no more than others.
    """
    bits = min(MAX_BITS, max(_SEGMENT, 1 << (BITS_PER_KEY * max(size, 1) - 1).bit_length()))
    name = keys.columns[0]

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).drop_null().to_numpy(zero_copy_only=False)
            at, count = np.unique(_probes(keys, bits), return_counts=True)
            at = np.repeat(at, np.minimum(count, times)).astype(np.int64)
            segment, begins = np.unique(at // _SEGMENT, return_index=True)
            parts = np.split((at % _SEGMENT).astype(np.uint16), begins[1:]) if len(at) else []
            yield pa.record_batch({"segment": pa.array(segment, pa.int64()), "at": pa.array([p.tobytes() for p in parts], pa.binary())})

    def merge(segment: pa.Table) -> pa.Table:
        count = np.zeros(_SEGMENT, np.uint8)
        for part in segment["at"]:
            at, more = np.unique(np.frombuffer(part.as_buffer(), np.uint16), return_counts=True)
            count[at] = np.minimum(count[at] + np.minimum(more, times), times)
        return pa.table({"segment": segment["segment"][:1], "bits": pa.array([np.packbits(count >= times, bitorder="little").tobytes()], pa.binary())})

    packed = np.zeros(bits // 8, np.uint8)
    found = keys.select(name).mapInArrow(positions, "segment long, at binary").groupBy("segment").applyInArrow(merge, "segment long, bits binary").toArrow()
    for segment, part in zip(found["segment"].to_pylist(), found["bits"], strict=True):
        packed[segment * _SEGMENT // 8:][:_SEGMENT // 8] = np.frombuffer(part.as_buffer(), np.uint8)
    return KeyFilter(bits, packed)


def matches(known: KeyFilter, column: str) -> F.Column:
    """Whether the long column may hold a key of the filter; false for null."""

    @F.arrow_udf("boolean")
    def test(keys: pa.Array) -> pa.Array:
        there = keys.is_valid().to_numpy(zero_copy_only=False)
        return pa.array(there & known(keys.fill_null(0).to_numpy()))

    return test(F.col(column))


def without(rows: DataFrame, dropped: DataFrame, key: str, size: int) -> DataFrame:
    """``rows`` whose ``key`` isn't in ``dropped`` (a column of the same name, ``size`` rows).

    Only rows that the filter can't clear take part in a join; the others, texts included, stay where they are.
    """
    if not size:
        return rows
    maybe = matches(build(dropped.select(key), size), key)
    return rows.filter(~maybe).unionByName(rows.filter(maybe).join(dropped.select(key), key, "left_anti").select(rows.columns))
