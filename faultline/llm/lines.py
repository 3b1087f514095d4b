"""Line dedup: drop lines that many documents share.

Two Bloom filters hold the hashes of lines seen at least once and at least
twice. Only lines that the merged second filter suspects are shuffled, to count
their documents exactly and to find their first occurrence. The filters are
sized by the number of lines, up to 64 MB: if the corpus outgrows that, more
lines are suspected and shuffled, and the result stays the same.

A line's key is the line without ASCII white space at both ends, in lower
case for A-Z. Blank lines are never dropped. A null text is one blank line
and stays null. Every row counts as a document of its own, so repeated rows
add up; rows equal in id and text are treated alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.seen_twice import held, places, seen_twice
from faultline.llm.text import TEXT_HASH, TEXTS_AT_ONCE, as_bytes, join_back, text_hash
from faultline.session import stash

#: A filter takes 8 bits for each line, from 8 MB to 64 MB.
MIN_FILTER_BITS, MAX_FILTER_BITS = 1 << 26, 1 << 29


def filter_size(docs: DataFrame, text: str) -> int:
    """The bits of a filter for the lines of ``docs``, a power of two."""
    breaks = F.length(text) - F.length(F.translate(text, "\n", ""))
    lines = docs.agg(F.sum(F.coalesce(breaks, F.lit(0)) + 1)).first()[0] or 0
    return min(MAX_FILTER_BITS, max(MIN_FILTER_BITS, 1 << (8 * lines).bit_length()))


def line_keys(text: bytes) -> dict[bytes, list[int]]:
    """128-bit hashes of the keys of a text's lines, with the lines' numbers; blank lines have none."""
    keys: dict[bytes, list[int]] = {}
    for number, line in enumerate(text.lower().split(b"\n")):
        if key := line.strip():
            keys.setdefault(xxhash.xxh3_128_digest(key), []).append(number)
    return keys


def _keys_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for at in range(0, len(batch), TEXTS_AT_ONCE):
        yield _short([key for text in as_bytes(batch.column(0).slice(at, TEXTS_AT_ONCE)) for key in line_keys(text)])


def _short(keys: list[bytes]) -> np.ndarray:
    """The first half of each key, for the filters."""
    return np.frombuffer(b"".join(keys), np.uint64)[::2] if keys else np.zeros(0, np.uint64)


def suspected_lines(docs: DataFrame, doc_id: str, text: str, twice: np.ndarray, bits: int) -> DataFrame:
    """A row for each document and line key that the filter holds, with the line numbers."""
    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, numbers = [], [], []
            for row, value in enumerate(as_bytes(batch.column(2))):
                for key, lines in line_keys(value).items():
                    rows.append(row)
                    keys.append(key)
                    numbers.append(lines)
            at = np.flatnonzero(held(twice, places(_short(keys), bits))).tolist()
            row = pa.array([rows[i] for i in at], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(row), batch.column(1).take(row), pa.array([keys[i] for i in at], pa.binary()),
                                              pa.array([numbers[i] for i in at], pa.list_(pa.int32()))], ["id", TEXT_HASH, "key", "lines"])

    kind = docs.select(doc_id).schema[0].dataType.simpleString()
    rows = docs.select(doc_id, text_hash(text), text)
    return rows.mapInArrow(suspects, f"id {kind}, {TEXT_HASH} long, key binary, lines array<int>")


def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    starts = range(0, max(1, len(texts)), TEXTS_AT_ONCE)
    return pa.concat_arrays([_some_without_lines(texts.slice(at, TEXTS_AT_ONCE), dropped.slice(at, TEXTS_AT_ONCE)) for at in starts])


def _some_without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    kept, total, gone = [], [], []
    for text, numbers in zip(texts.to_pylist(), dropped.to_pylist(), strict=True):
        lines = (text or "").split("\n")
        numbers = set(numbers or ())
        kept.append("\n".join(line for i, line in enumerate(lines) if i not in numbers) if numbers else text)
        total.append(len(lines))
        gone.append(len(numbers))
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(gone, pa.int64())],
                                      ["text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_docs: int = 10, keep_first: bool = False,
                        into: str = "lines", filter_bits: int | None = None) -> DataFrame:
    """``docs`` without the lines whose key is in ``min_docs`` (two or more) documents.

    ``text`` holds the kept lines. The struct column ``into`` (replaced if it
    exists) holds ``n_lines``, the lines before dropping, and ``n_dropped``.
    ``filter_bits`` overrides the size of the filters. With ``keep_first``, a key's first line in the document with the smallest id stays.
    """
    if min_docs < 2:
        raise ValueError("min_docs must be at least 2: the filters find lines seen twice")
    filter_bits = filter_bits or filter_size(docs, text)
    twice = seen_twice(docs.select(text), _keys_of, filter_bits)
    suspects = stash(suspected_lines(docs, doc_id, text, twice, filter_bits), "lines")
    repeated = suspects.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct("id", TEXT_HASH)).alias("first")).where(F.col("n") >= min_docs)
    found = suspects.join(repeated, "key")
    if keep_first:
        is_first = F.struct("id", TEXT_HASH).eqNullSafe(F.col("first"))
        found = found.withColumn("lines", F.when(is_first, F.slice("lines", 2, F.size("lines"))).otherwise(F.col("lines")))
    found = found.groupBy(F.col("id").alias(doc_id), TEXT_HASH).agg(F.flatten(F.collect_list("lines")).alias("__dropped"))
    without_lines = F.arrow_udf(_without_lines, "struct<text:string, n_lines:long, n_dropped:long>")
    done = join_back(docs, found, doc_id, text).withColumn(into, without_lines(F.col(text), F.col("__dropped"))).drop("__dropped")
    return done.withColumns({text: F.col(f"{into}.text"), into: F.struct(f"{into}.n_lines", f"{into}.n_dropped")})
