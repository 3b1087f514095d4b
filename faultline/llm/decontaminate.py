"""Benchmark decontamination: find where documents repeat runs of words from benchmark items.

An item's windows are its runs of ``window`` consecutive words; an item with
fewer words is one window. Windows are found with a prefix-filtered join:

1. Count over all documents how often each shingle (run of up to three
   words) of an item occurs.
2. A document that contains a window contains all its shingles, so one
   necessary shingle is enough to find it: index each window by its rarest.
3. Where a document has an indexed shingle, the window's place follows.
   Drop places that reach past either end of the document and compare the
   others word by word.

Items are held in blocks of bounded size, each sent to all tasks. With one
block, documents pass through once and are not shuffled. With more, what each
block finds is stored by the text's hash and joined with the documents at the end.

Words are runs of letters, digits and non-ASCII characters, in lower case
for A-Z. Null texts, and items without words, have no words and match
nothing. Items without an id mark words but are not listed. Repeated ids
are listed once; repeated documents are each judged alone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.text import as_bytes
from faultline.session import stash

#: Maps each byte of a word to its lower case and all others to a blank.
WORD_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
SHINGLE = 3
#: Word numbers stay below 2**21, so that three of them fit into one integer.
MAX_BLOCK_BYTES = 8_000_000
#: The words that ``words_of`` finds, for Spark.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class ItemBlock:
    """The windows of some items, with the words of all of them numbered from 1 (0 is any other word)."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.number: dict[bytes, int] = {}
        places: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item_id, text in items:
            ids = [self.number.setdefault(w, len(self.number) + 1) for w in words_of(text)]
            for start in range(max(1, len(ids) - window + 1) if ids else 0):
                places[tuple(ids[start:start + window])] |= {item_id} - {None}
        self.windows = [np.array(w, np.int64) for w in places]
        self.items = [sorted(ids) for ids in places.values()]
        self.sizes = sorted({min(SHINGLE, len(w)) for w in self.windows})
        self.shingles = {s: np.unique(np.concatenate([self.codes(w, s) for w in self.windows if min(SHINGLE, len(w)) == s])) for s in self.sizes}

    def encode(self, text: bytes) -> np.ndarray:
        words = words_of(text)
        return np.fromiter((self.number.get(w, 0) for w in words), np.int64, len(words))

    @staticmethod
    def codes(ids: np.ndarray, size: int) -> np.ndarray:
        """One integer for each run of ``size`` words; 0 where one of them is in no item."""
        count = max(0, len(ids) - size + 1)
        parts = [ids[i:i + count] for i in range(size)]
        code, known = np.zeros(count, np.int64), np.ones(count, bool)
        for part in parts:
            code = (code << 21) | part
            known &= part > 0
        return np.where(known, code, 0)

    def index(self, frequency: dict[tuple[int, int], int]) -> None:
        """Enter each window under its rarest shingle, with the shingle's place in it."""
        self.entries: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
        for w, ids in enumerate(self.windows):
            size = min(SHINGLE, len(ids))
            codes = self.codes(ids, size).tolist()
            place = min(range(len(codes)), key=lambda i: (frequency.get((size, codes[i]), 0), codes[i]))
            self.entries[size, codes[place]].append((place, w))
        self.keys = {s: np.array(sorted(c for size, c in self.entries if size == s), np.int64) for s in self.sizes}

    def find(self, text: bytes) -> tuple[int, list[dict], list[str]]:
        """The number of words, the runs of words inside windows, and the items whose windows occur."""
        ids = self.encode(text)
        found, items = [], set()
        for size in self.sizes if ids.any() else ():
            codes, keys = self.codes(ids, size), self.keys[size]
            at = np.flatnonzero(codes)
            slot = np.minimum(np.searchsorted(keys, codes[at]), len(keys) - 1)
            for p in at[keys[slot] == codes[at]].tolist():
                for place, w in self.entries[size, int(codes[p])]:
                    start, length = p - place, len(self.windows[w])
                    if start >= 0 and start + length <= len(ids) and np.array_equal(ids[start:start + length], self.windows[w]):
                        found.append((start, start + length))
                        items.update(self.items[w])
        return len(ids), merge_runs(found), sorted(items)


def merge_runs(runs: list[tuple[int, int]]) -> list[dict]:
    merged: list[dict] = []
    for start, end in sorted(runs):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(end, merged[-1]["end"])
        else:
            merged.append({"start": start, "end": end})
    return merged


def _shingle_counts(docs: DataFrame, text: str, block: ItemBlock) -> dict[tuple[int, int], int]:
    """How often each shingle of the block's items occurs in all documents; no larger than the block."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {s: np.zeros(len(known), np.int64) for s, known in block.shingles.items()}
        for batch in batches:
            for value in as_bytes(batch.column(0)):
                ids = block.encode(value)
                for size, known in block.shingles.items():
                    codes = block.codes(ids, size)
                    codes = codes[codes > 0]
                    slot = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                    totals[size] += np.bincount(slot[known[slot] == codes], minlength=len(known))
        for size, n in totals.items():
            seen = n > 0
            yield pa.RecordBatch.from_pydict({"size": np.full(seen.sum(), size), "code": block.shingles[size][seen], "n": n[seen]})

    rows = docs.select(text).mapInArrow(count, "size long, code long, n long").groupBy("size", "code").agg(F.sum("n").alias("n"))
    return {(r.size, r.code): r.n for r in rows.collect()}


def find_overlaps(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                  window: int = 10, into: str = "overlap", block_bytes: int = MAX_BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct column ``into`` (replaced if it exists).

    Fields: ``n_words``; ``runs``, the maximal runs of words inside item
    windows as word positions (end exclusive); ``n_hit``, the words in them;
    ``items``, the ids of items with occurring windows as sorted strings.
    """
    items = items.select(F.col(item_id).cast("string").alias("id"), F.coalesce(item_text, F.lit("")).alias("text"))
    # Repeated items change nothing, but would all be collected with one block.
    items = items.distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + total // block_bytes
    found = []
    for i in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == i).collect()
        block = ItemBlock([(r.id, r.text.encode()) for r in rows], window)
        block.index(_shingle_counts(docs, text, block) if block.windows else {})
        if n_blocks == 1:
            docs = docs.withColumn("__found", _finder(block)(F.col(text)))
        else:
            hits = docs.select(F.col(text).alias("text")).withColumn("found", _finder(block)(F.col("text"))).where(F.size("found.runs") > 0)
            found.append(stash(hits.select(F.md5("text").alias("__key"), "found.runs", "found.items").dropDuplicates(["__key"]), "overlaps"))
    if found:
        merged = reduce(DataFrame.union, found).groupBy("__key").agg(*[F.flatten(F.collect_list(c)).alias(c) for c in ("runs", "items")])
        docs = docs.withColumn("__key", F.md5(text)).join(merged.select("__key", F.struct("runs", "items").alias("__found")), "__key", "left").drop("__key")
        docs = docs.withColumn("__found", F.struct(
            F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long").alias("n_words"),
            *[F.coalesce(f"__found.{c}", F.array()).alias(c) for c in ("runs", "items")]))
    runs = F.array_sort("__found.runs")
    n_hit = F.aggregate(
        runs, F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda acc, run: F.struct(F.greatest(acc.end, run.end).alias("end"),
                                  (acc.n + F.greatest(F.lit(0), run.end - F.greatest(acc.end, run.start))).alias("n")),
        lambda acc: acc.n)
    return docs.withColumn(into, F.struct(
        "__found.n_words", n_hit.alias("n_hit"), runs.alias("runs"), F.array_sort(F.array_distinct("__found.items")).alias("items"))).drop("__found")


def _finder(block: ItemBlock):
    @F.arrow_udf("struct<n_words:long, runs:array<struct<start:long, end:long>>, items:array<string>>")
    def find(column: pa.Array) -> pa.Array:
        found = [block.find(value) for value in as_bytes(column)]
        runs = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), runs, pa.list_(pa.string())))],
                                          ["n_words", "runs", "items"])
    return find
