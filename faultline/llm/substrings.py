"""Suffix-array dedup: remove every byte inside a long string that an earlier document holds too.

Strings of ``length`` bytes are compared exactly, without sorting the
suffixes of the whole corpus:

1. Every string has an anchor, the smallest hash among its short substrings.
   Equal strings have equal anchors, so only runs of strings whose anchor
   occurs in two documents (by the filters of ``seen_twice``) are shuffled.
   Equal runs are merged into one, with the smallest document id.
2. Different runs with an equal anchor are dealt to two shards. The
   Burrows-Wheeler transforms of the shards are merged: the interleaving of
   their sorted rotations is refined two characters at a time. Rotations
   that are still together after ``length`` characters start with the same
   string, and the smallest id among them is the string's first document.
3. An anchor with very many runs is split: its strings are grouped one by one.

A null text is empty. Documents without an id count as the last ones;
documents with equal ids keep what only they share. Matches never cross
documents, and strings are judged on the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.seen_twice import held, places, seen_twice
from faultline.llm.text import TEXT_HASH, as_bytes, chunks, fold_hashes, in_folded, join_back, text_hash
from faultline.session import stash

ANCHOR_BYTES = 24
#: The filters take 8 bits for each expected anchor, up to 64 MB; beyond that, more runs are shuffled.
MAX_FILTER_BITS = 1 << 29
MAX_RUNS_PER_ANCHOR = 10_000
#: Groups are merged in parts of about this size, which fits a processor's cache.
PART_BYTES = 1 << 17
LAST = (1 << 63) - 1
_OF_BYTE = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _window_min(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` consecutive values."""
    span = 1
    while 2 * span <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return values if span == size else np.minimum(values[:span - size], values[size - span:])


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each substring of ``size`` bytes, put together from powers of two."""
    part, span, out, done = _OF_BYTE[data], 1, None, 0
    while span <= size:
        if size & span:
            if out is None:
                out = part
            else:
                count = len(data) - done - span + 1
                out = out[:count] + np.uint64(pow(_BASE, done, 1 << 64)) * part[done:done + count]
            done += span
        part = part[:-span] + np.uint64(pow(_BASE, span, 1 << 64)) * part[span:]
        span *= 2
    out = out ^ (out >> np.uint64(31))
    return out * np.uint64(0xD6E8FEB86659FD93)


def anchored_runs(texts: list[bytes], length: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of strings with one anchor: the joined texts, and for each run its text, start in them, number of strings and anchor."""
    together = b"".join(texts)
    sizes = np.array([len(t) for t in texts], np.int64)
    empty = np.zeros(0, np.int64)
    if len(together) < length:
        return together, empty, empty, empty, empty.view(np.uint64)
    anchors = _window_min(_substring_hashes(np.frombuffer(together, np.uint8), ANCHOR_BYTES), length - ANCHOR_BYTES + 1)
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(anchors)]
    inside = np.arange(len(anchors)) + length <= np.cumsum(sizes)[owner]
    new = np.ones(len(anchors), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
    start = np.flatnonzero(new)
    count = np.diff(np.append(start, len(anchors)))
    real = inside[start]
    start, count = start[real], count[real]
    return together, owner[start], start, count, anchors[start]


def _anchors_of(length: int):
    def keys_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, texts in chunks(as_bytes(batch.column(0))):
            _, owner, _, _, anchors = anchored_runs(texts, length)
            order = np.lexsort((anchors, owner))
            owner, anchors = owner[order], anchors[order]
            new = np.ones(len(owner), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (anchors[1:] != anchors[:-1])
            yield anchors[new]
    return keys_of


def _runs(length: int, wanted: Callable[[np.ndarray], np.ndarray], with_content: bool):
    """The runs with ``wanted`` anchors, by place or with their bytes."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(as_bytes(batch.column(2))):
                together, owner, start, count, anchors = anchored_runs(texts, length)
                keep = wanted(anchors)
                owner, start, count, anchors = owner[keep], start[keep], count[keep], anchors[keep]
                view = memoryview(together)
                content = [view[a:b] for a, b in zip(start.tolist(), (start + count + length - 1).tolist(), strict=True)]
                run = pa.array(np.fromiter(map(xxhash.xxh3_64_intdigest, content), np.uint64, len(content)).view(np.int64))
                ids, anchor = batch.column(0).take(pa.array(owner + first)), pa.array(anchors.view(np.int64))
                if with_content:
                    yield pa.RecordBatch.from_arrays([ids, anchor, run, pa.array(map(bytes, content), pa.binary())], ["id", "anchor", "run", "content"])
                    continue
                begins = np.cumsum([0, *map(len, texts[:-1])])
                yield pa.RecordBatch.from_arrays(
                    [ids, batch.column(1).take(pa.array(owner + first)), anchor, run, pa.array((start - begins[owner]).astype(np.int32)), pa.array(count.astype(np.int32))],
                    ["id", TEXT_HASH, "anchor", "run", "start", "strings"])
    return find


class Rotations:
    """All rotations of some byte strings in the order of their first characters, with the transform of two."""

    def __init__(self, strings: list[bytes], length: int):
        sizes = np.array([len(s) for s in strings], np.int64)
        data = np.frombuffer(b"".join(strings), np.uint8)
        begin = np.repeat(np.cumsum(sizes) - sizes, sizes)
        place, size = np.arange(len(data)) - begin, np.repeat(sizes, sizes)
        ahead = lambda step: begin + (place + step) % size
        rank, known = data.astype(np.int64), 1
        order = np.arange(len(data))
        while known < length:
            step = min(known, length - known)
            key = (rank << 32) | rank[ahead(step)]
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
            known += step
        self.order = order
        before = data[ahead(-2)].astype(np.uint16) << 8 | data[ahead(-1)]
        self.transform = before[order]


def merge_transforms(one: Rotations, other: Rotations, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The merged order of two sets of rotations: which set each place takes its next from, and the place's group.

    Groups are the intervals whose rotations agree in their first ``length`` characters.
    """
    origin = np.repeat(np.array([False, True]), [len(one.order), len(other.order)])
    group = np.zeros(len(origin), np.int32)
    before = np.empty(len(origin), np.uint16)
    for _ in range(-(-length // 2)):
        before[~origin], before[origin] = one.transform, other.transform
        order = np.argsort(before, kind="stable")
        pair, group, origin = before[order], group[order], origin[order]
        new = np.zeros(len(order), np.int32)
        new[1:] = (pair[1:] != pair[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(new, dtype=np.int32)
    return origin, group


def earlier_strings(runs: list[bytes], first: np.ndarray, length: int) -> list[np.ndarray]:
    """For each run, the places of strings that another run with a smaller first document holds too."""
    half = len(runs) // 2
    shards = Rotations(runs[:half], length), Rotations(runs[half:], length)
    origin, group = merge_transforms(*shards, length)
    sizes = np.array([len(r) for r in runs], np.int64)
    begins = np.cumsum(sizes) - sizes
    at = np.empty(len(origin), np.int64)
    at[~origin], at[origin] = shards[0].order, shards[1].order + sizes[:half].sum()
    owner = np.repeat(np.arange(len(runs)), sizes)[at]
    place = at - begins[owner]
    whole = place + length <= sizes[owner]  # the others run around the end
    owner, place, group = owner[whole], place[whole], group[whole]
    starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    least = np.repeat(np.minimum.reduceat(first[owner], starts), np.diff(np.append(starts, len(group))))
    found = least < first[owner]
    owner, place = owner[found], place[found]
    order = np.lexsort((place, owner))
    return np.split(place[order], np.searchsorted(owner[order], np.arange(1, len(runs))))


def _merge_shards(length: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(0)
            members = groups.flatten()
            ends, size, at = groups.offsets.to_numpy() - groups.offsets[0].as_py(), 0, 0
            lengths = np.cumsum([0, *pa.compute.binary_length(members.field("content")).to_pylist()])
            for end in ends[1:].tolist():  # whole groups together
                size = lengths[end] - lengths[at]
                if size < PART_BYTES and end < len(members):
                    continue
                part = members.slice(at, end - at)
                at = end
                found = earlier_strings(part.field("content").to_pylist(), part.field("first").to_numpy(), length)
                keep = [i for i, f in enumerate(found) if len(f)]
                yield pa.RecordBatch.from_arrays([part.field("run").take(pa.array(keep, pa.int64())), pa.array([found[i] for i in keep], pa.list_(pa.int32()))], ["run", "places"])
    return merge


def repeated_runs(docs: DataFrame, doc_id: str, text: str, length: int) -> DataFrame:
    """For each document with repeats (``doc_id`` and the text's hash), the byte ranges covered by earlier strings."""
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST)).alias("id"), text_hash(text).alias(TEXT_HASH), F.col(text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MAX_FILTER_BITS, max(1 << 20, 1 << (16 * total // (length - ANCHOR_BYTES + 2)).bit_length()))
    twice = seen_twice(rows.select("text"), _anchors_of(length), bits)
    repeated = _runs(length, lambda anchors: held(twice, places(anchors, bits)), with_content=False)
    runs = stash(rows.mapInArrow(repeated, f"id long, {TEXT_HASH} long, anchor long, run long, start int, strings int"), "runs")

    several = stash(runs.select("anchor", "run").distinct().groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "anchors")
    open_anchors = fold_hashes(several, "anchor")
    different = rows.mapInArrow(_runs(length, lambda anchors: in_folded(open_anchors, anchors), with_content=True), "id long, anchor long, run long, content binary")
    different = different.groupBy("anchor", "run", "content").agg(F.min("id").alias("first"))
    different = stash(different.join(several, "anchor"), "different-runs")
    groups = different.where(F.col("n") <= MAX_RUNS_PER_ANCHOR).groupBy("anchor").agg(F.collect_list(F.struct("run", "first", "content")).alias("members"))
    merged = groups.select("members").mapInArrow(_merge_shards(length), "run long, places array<int>")

    large = different.where(F.col("n") > MAX_RUNS_PER_ANCHOR)
    strings = large.select("run", "first", "content", F.explode(F.sequence(F.lit(0), F.length("content") - length)).alias("place"))
    strings = strings.select("run", "first", "place", F.col("content").substr(F.col("place") + 1, F.lit(length)).alias("string"))
    least = strings.groupBy("string").agg(F.min("first").alias("least"))
    split = strings.join(least, "string").where("least < first").groupBy("run").agg(F.collect_list("place").alias("places"))

    shared = stash(merged.union(split), "shared-strings")

    first = runs.groupBy("run").agg(F.min("id").alias("first")).join(shared, "run", "left")
    known = runs.select("id", TEXT_HASH, "start", "strings", "run").join(first, "run")
    # A run's first document loses only the strings that other runs hold; later ones lose the whole run.
    whole = F.array(F.struct(F.col("start").alias("start"), (F.col("start") + F.col("strings") + length - 1).alias("end")))
    part = F.transform("places", lambda p: F.struct((F.col("start") + p).alias("start"), (F.col("start") + p + length).alias("end")))
    ranges = known.select("id", TEXT_HASH, F.inline(F.when(F.col("id") > F.col("first"), whole).otherwise(part)))
    # Ranges are cheaper to shuffle before they are collected.
    ranges = ranges.repartition("id", TEXT_HASH).groupBy("id", TEXT_HASH).agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return stash(ranges, "ranges")


def _cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    kept, spans, removed = [], [], []
    for text, found in zip(as_bytes(texts), ranges, strict=True):
        if not found.is_valid or not len(found):
            kept.append(text)
            spans.append([])
            removed.append(0)
            continue
        start, end = (found.values.field(f).to_numpy() for f in ("start", "end"))
        order = np.argsort(start)
        start, end = start[order], np.maximum.accumulate(end[order])
        new = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
        start, end = start[new], end[np.append(new[1:], len(end)) - 1]
        parts = zip([0, *end.tolist()], [*start.tolist(), len(text)], strict=True)
        kept.append(b"".join(text[a:b] for a, b in parts))
        spans.append([{"start": a, "end": b} for a, b in zip(start.tolist(), end.tolist(), strict=True)])
        removed.append(int((end - start).sum()))
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(spans, span), pa.array(removed, pa.int64())], ["kept", "spans", "n_removed"])


def remove_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 50, into: str = "repeats") -> DataFrame:
    """``docs`` with a struct column ``into`` (replaced if it exists).

    Fields: ``kept``, the text's remaining bytes (a cut may split a
    character); ``spans``, the removed byte ranges; ``n_removed``. Ids are integers.
    """
    if length < ANCHOR_BYTES:
        raise ValueError(f"strings must have at least {ANCHOR_BYTES} bytes")
    found = repeated_runs(docs, doc_id, text, length).withColumn("id", F.when(F.col("id") != LAST, F.col("id"))).withColumnRenamed("id", doc_id)
    cut = F.arrow_udf(_cut, "struct<kept:binary, spans:array<struct<start:long, end:long>>, n_removed:long>")
    return join_back(docs, found.withColumnRenamed("ranges", "__ranges"), doc_id, text).withColumn(into, cut(F.col(text), F.col("__ranges"))).drop("__ranges")
