"""Helpers on batches of text shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_HASH = "__text_hash"
#: Texts of a batch that are held as Python objects at a time.
TEXTS_AT_ONCE = 256


def as_bytes(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; null becomes empty.

    Texts are copied a few at a time, so that a worker does not hold a batch twice.
    """
    for at in range(0, len(column), TEXTS_AT_ONCE):
        for value in column.slice(at, TEXTS_AT_ONCE).cast(pa.large_binary()).to_pylist():
            yield value or b""


BLANK = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_random = np.random.default_rng(20240607)
_OF_BYTE = _random.integers(0, 1 << 64, 256, np.uint64)
_OF_PLACE = np.cumprod(np.full(4096, _random.integers(0, 1 << 64, dtype=np.uint64) | np.uint64(1)))


def word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """For each text a 64-bit hash of each of its words (runs without ASCII white space).

    Hashes are the same in every process. All texts are hashed at once: every
    byte has a random number that is scaled by its place in the word.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    blank = BLANK[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    values = _OF_BYTE[data[~blank]] * _OF_PLACE[place % len(_OF_PLACE)]
    hashes = np.add.reduceat(values, first) if len(first) else values
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return np.split(hashes, np.searchsorted(starts, ends)[:-1])


def chunks(texts: Iterable[bytes], size: int = 1 << 19) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about ``size`` bytes in all, with the number of the first."""
    first, total, part = 0, 0, []
    for i, text in enumerate(texts):
        part.append(text)
        total += len(text)
        if total >= size:
            yield first, part
            first, total, part = i + 1, 0, []
    if part:
        yield first, part


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for every run of ``size`` consecutive word hashes."""
    count = len(hashes) - size + 1
    if count <= 0:
        return hashes[:0]
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[i:i + count]
        out ^= out >> np.uint64(29)
    return out


def text_hash(text: str) -> Column:
    """With the document's id, this tells rows apart; rows equal in both are treated alike."""
    return F.xxhash64(F.col(text))


def join_back(docs: DataFrame, found: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``docs`` with the columns of ``found``, which has one row for each ``doc_id`` and text hash it knows.

    Null ids match null ids. Documents that ``found`` lacks get nulls.
    """
    right = found.withColumnsRenamed({doc_id: "__found_id", TEXT_HASH: "__found_hash"})
    on = F.col(doc_id).eqNullSafe(F.col("__found_id")) & (text_hash(text) == F.col("__found_hash"))
    return docs.join(right, on, "left").drop("__found_id", "__found_hash")


def fold_hashes(others: DataFrame, column: str, bits: int = 1 << 25) -> np.ndarray:
    """The 64-bit hashes in ``column`` folded into ``bits`` / 8 bytes, whatever their number."""
    place = F.pmod(F.col(column), F.lit(bits))
    word = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int")))
    rows = others.groupBy(F.floor(place / 64).alias("word")).agg(word.alias("set")).toArrow()
    table = np.zeros(bits // 64, np.uint64)
    table[rows["word"].to_numpy()] = rows["set"].to_numpy().view(np.uint64)
    return table


def in_folded(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether hashes may be among the folded ones: never false for one that is."""
    at = hashes.view(np.int64) % (64 * len(table))
    return (table[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def in_any(value: Column, others: DataFrame, column: str) -> Column:
    """Whether a hash may be in ``column`` of ``others``, to filter a join's large side before it is shuffled."""
    table = fold_hashes(others, column)
    return F.arrow_udf(lambda hashes: pa.array(in_folded(table, hashes.to_numpy(zero_copy_only=False))), "boolean")(value)
