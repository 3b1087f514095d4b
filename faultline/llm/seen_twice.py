"""Two Bloom filters over a whole corpus: keys seen at least once and keys seen at least twice.

Tasks fill a pair each. Pairs are merged by blocks of the filter; a bit that
two tasks have both set counts as seen twice. The merged second filter holds
every key that occurs in two documents, and a few others, so what it does
not hold need not be shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 16


def places(keys: np.ndarray, bits: int) -> np.ndarray:
    """The two places of each 64-bit key in a filter of ``bits`` (a power of two), a row each."""
    second = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.stack([keys >> np.uint64(64 - bits.bit_length() + 1), second >> np.uint64(64 - bits.bit_length() + 1)], axis=1).astype(np.int64)


def held(table: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether both places of each key are set."""
    return ((table[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(axis=1)


def _set(table: np.ndarray, at: np.ndarray) -> None:
    at = at.ravel()
    np.bitwise_or.at(table, at >> 3, np.uint8(1) << (at & 7).astype(np.uint8))


def _fill(keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int):
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            for keys in keys_of(batch):
                keys, counts = np.unique(keys, return_counts=True)
                at = places(keys, bits)
                _set(twice, at[(counts > 1) | held(once, at)])
                _set(once, at)
        pack = zstandard.ZstdCompressor(level=1).compress
        for block in range(-(-len(once) // BLOCK_BYTES)):
            part = slice(block * BLOCK_BYTES, (block + 1) * BLOCK_BYTES)
            if once[part].any():
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([pack(once[part])]), pa.array([pack(twice[part])])], ["block", "once", "twice"])
    return fill


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    unpack, pack = zstandard.ZstdDecompressor().decompress, zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        for block, *packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            once, twice = (np.frombuffer(unpack(p), np.uint8) for p in packed)
            if block in merged:
                before = merged[block]
                once, twice = before[0] | once, before[1] | twice | (before[0] & once)
            merged[block] = once, twice
    yield pa.RecordBatch.from_arrays([pa.array(list(merged), pa.int32()), pa.array([pack(t) for _, t in merged.values()], pa.binary())], ["block", "twice"])


def seen_twice(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int) -> np.ndarray:
    """The filter of keys that two documents of ``rows`` share, in ``bits`` / 8 bytes.

    ``keys_of`` gives 64-bit keys, each once per document.
    """
    parts = rows.mapInArrow(_fill(keys_of, bits), "block int, once binary, twice binary")
    table = np.zeros(bits // 8, np.uint8)
    for row in parts.repartition("block").mapInArrow(_merge, "block int, twice binary").toLocalIterator():
        block = np.frombuffer(zstandard.ZstdDecompressor().decompress(row.twice), np.uint8)
        table[row.block * BLOCK_BYTES:][:len(block)] = block
    return table
