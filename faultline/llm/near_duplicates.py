"""N-gram Jaccard join: link documents whose sets of word shingles overlap by a given share.

The join is exact and compares only documents that share a signature:

1. Shingles are ordered by class and hash, rare ones first. A shingle is
   frequent if it stands out in a table of counts over the whole corpus.
2. Two similar sets share a shingle in the first part of this order (the
   prefix). Where that is a rare one, it is a signature by itself.
3. If all they share is frequent, they also share two frequent shingles that
   follow each other in both sets, within a prefix twice as long. Such pairs
   are the signatures of frequent shingles, so that a common passage brings
   documents together only where it makes up most of them.
4. Documents with a signature in common are first compared with one of them
   each. Groups of copies become connected by that. In the signatures that
   still hold several components, blocks of documents are compared by small
   parity sketches, and what these cannot rule out by text.

Words are runs without ASCII white space, in lower case for A-Z; a document
with fewer words than a shingle has all of them as one. Null, empty and
blank texts have no shingles and are linked with nothing. Equal sets are
handled as one node, named by a 64-bit hash, and are linked.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.text import TEXT_HASH, as_bytes, chunks, in_any, text_hash, window_hashes, word_hashes
from faultline.operators.components import connected_components
from faultline.session import discard, stash

COUNT_CELLS, CELLS_PER_ROW = 1 << 22, 1 << 16
SKETCH_BITS = 1024
#: Signatures of frequent shingles are dealt to so many tasks; blocks hold about so many documents.
SALTS, BLOCK_ROWS = 16, 2048


def shingle_sets(texts: Iterable[bytes], size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    for _, part in chunks(texts, 1 << 17):
        for words in word_hashes([text.lower() for text in part]):
            yield np.unique(window_hashes(words, min(size, max(1, len(words)))))


def most_different(total: np.ndarray, percent: int) -> np.ndarray:
    """How many elements two sets with ``total`` elements together may not share if they are similar."""
    return total + 2 * (-percent * total // (100 + percent))


def prefix_lengths(n: int, percent: int) -> tuple[int, int]:
    """How many of ``n`` ordered shingles hold a shared one, and how many a shared pair in sequence."""
    return n + (-percent * n // 100) + 1, 2 * (100 - percent) * n // 100 + 2


def _sketch(shingles: np.ndarray, bits: int = SKETCH_BITS) -> bytes:
    """For each of ``bits`` cells, whether an odd number of shingles falls in it.

    Two sketches differ in no more bits than the sets in elements.
    """
    cells = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % bits, minlength=bits)
    return np.packbits((cells & 1).astype(np.uint8)).tobytes()


def _fine_sketch(shingles: np.ndarray) -> bytes:
    """A sketch with two to four cells for each shingle."""
    return _sketch(shingles, max(SKETCH_BITS, 1 << (2 * len(shingles)).bit_length()))


def _fine_difference(one: bytes, other: bytes) -> int:
    """In how many bits two fine sketches differ, the longer one folded to the length of the other."""
    a, b = (np.frombuffer(s, np.uint64) for s in sorted((one, other), key=len))
    return int(np.bitwise_count(a ^ np.bitwise_xor.reduce(b.reshape(-1, len(a)))).sum())


def _describe_sets(size: int):
    """A row per document with the measures of its set; at the end of a task, rows with its counts of shingles."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_CELLS, np.uint32)
        for batch in batches:
            sets = []
            for shingles in shingle_sets(as_bytes(batch.column(2)), size):
                sets.append((len(shingles), xxhash.xxh3_64_intdigest(shingles.tobytes()) >> 1, _sketch(shingles)))
                np.add.at(counts, (shingles & np.uint64(COUNT_CELLS - 1)).view(np.int64), np.uint32(1))
            columns = [pa.array([s[i] for s in sets], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns, pa.nulls(len(sets), pa.int32())], names)
        parts = [(i, zlib.compress(counts[i * CELLS_PER_ROW:(i + 1) * CELLS_PER_ROW].tobytes(), 1)) for i in range(COUNT_CELLS // CELLS_PER_ROW)]
        if counts.any():
            yield pa.RecordBatch.from_arrays([pa.nulls(len(parts), batch.column(0).type), *[pa.nulls(len(parts), pa.int64())] * 3,
                                              pa.array([p for _, p in parts], pa.binary()), pa.array([i for i, _ in parts], pa.int32())], names)
    names = ["id", TEXT_HASH, "n", "node", "sketch", "cells"]
    return describe


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for cells, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            sums[cells] = sums.get(cells, 0) + np.frombuffer(zlib.decompress(packed), np.uint32).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([zlib.compress(s.tobytes(), 1) for s in sums.values()], pa.binary())],
                                     ["cells", "sketch"])


def frequent_cells(described: DataFrame) -> np.ndarray:
    """Which cells of the count table stand out from chance: four standard deviations above the mean."""
    rows = described.where("cells is not null").select("cells", "sketch").repartition("cells").mapInArrow(_add_counts, "cells int, sketch binary").collect()
    counts = np.zeros(COUNT_CELLS, np.int64)
    for row in rows:
        counts[row.cells * CELLS_PER_ROW:(row.cells + 1) * CELLS_PER_ROW] = np.frombuffer(zlib.decompress(row.sketch), np.int64)
    return counts > counts.mean() + 4 * np.sqrt(counts.mean()) + 4


def _signatures(size: int, percent: int, frequent: np.ndarray):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signed: set[int] = set()  # copies would only repeat the rows
        for batch in batches:
            for at in range(0, len(batch), 2000):
                found, nodes, hot = [], [], []
                for shingles in shingle_sets(as_bytes(batch.column(0).slice(at, 2000)), size):
                    if len(shingles) < 2:
                        continue  # similar only to an equal set
                    node = xxhash.xxh3_64_intdigest(shingles.tobytes()) >> 1
                    if node in signed:
                        continue
                    signed.add(node)
                    single, double = prefix_lengths(len(shingles), percent)
                    common = frequent[(shingles & np.uint64(COUNT_CELLS - 1)).astype(np.int64)]
                    rare, rest = shingles[~common], shingles[common]
                    rest = rest[:max(0, double - len(rare))]
                    pairs = window_hashes(rest, 2)
                    for signatures, is_hot in ((rare[:single], False), (pairs, True)):
                        found.append(signatures)
                        nodes.append(np.full(len(signatures), node, np.int64))
                        hot.append(np.full(len(signatures), is_hot))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(hot)), pa.array(np.concatenate(nodes))],
                                                     ["signature", "hot", "node"])
    return sign


def _possible_pairs(percent: int):
    """From blocks of documents with a common signature, the pairs in different components that their sketches allow."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: set[tuple[int, int]] = set()
        for batch in batches:
            members = batch.column("members")
            flat, ends = members.flatten(), members.offsets.to_numpy()
            node, n, root, part = (flat.field(f).to_numpy() for f in ("node", "n", "root", "part"))
            sketch = np.frombuffer(b"".join(flat.field("sketch").to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64)
            across = (batch.column("one").to_numpy() != batch.column("other").to_numpy()).tolist()
            for start, end, between in zip(ends[:-1].tolist(), ends[1:].tolist(), across, strict=True):
                for i in range(start, end - 1):
                    rest = slice(i + 1, end)
                    total = n[i] + n[rest]
                    maybe = (root[rest] != root[i]) & (100 * np.minimum(n[rest], n[i]) >= percent * np.maximum(n[rest], n[i]))
                    if between:
                        maybe &= part[rest] != part[i]
                    at = np.flatnonzero(maybe)
                    differ = np.bitwise_count(sketch[rest][at] ^ sketch[i]).sum(axis=1)
                    at = at[differ <= most_different(total[at], percent)] + i + 1
                    pairs.update((min(a, b), max(a, b)) for a, b in zip(node[at].tolist(), [int(node[i])] * len(at), strict=True))
            if len(pairs) > 1_000_000:
                yield _pair_batch(pairs)
                pairs.clear()
        yield _pair_batch(pairs)
    return compare


def _pair_batch(pairs: set[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in range(2)], ["a", "b"])


class _Join:
    """One run of the join; holds the tables that its steps share."""

    def __init__(self, docs: DataFrame, doc_id: str, text: str, size: int, percent: int):
        self.size, self.percent = size, percent
        self.docs = docs.select(F.col(doc_id).alias("id"), text_hash(text).alias(TEXT_HASH), F.col(text).alias("text"))
        kind = self.docs.schema["id"].dataType.simpleString()
        described = stash(self.docs.mapInArrow(_describe_sets(size), f"id {kind}, {TEXT_HASH} long, n long, node long, sketch binary, cells int"), "sets")
        self.sets = described.where("cells is null").drop("cells")
        self.frequent = frequent_cells(described)

    @cached_property
    def nodes(self) -> DataFrame:
        """A row per different set, with the hash of a text that has it."""
        return stash(self.sets.select("node", TEXT_HASH, "n", "sketch").dropDuplicates(["node"]), "nodes")

    def groups(self) -> DataFrame:
        """Different sets by common signature, each with the smallest node of its (salted) group as ``first``.

        The smallest itself has none. A group of two is just its pair, without the signature.
        """
        found = self.docs.select("text").mapInArrow(_signatures(self.size, self.percent, self.frequent), "signature long, hot boolean, node long")
        salted = found.withColumn("salt", F.when(F.col("hot"), F.pmod("node", F.lit(SALTS))).otherwise(0))
        together = Window.partitionBy("signature", "salt")
        # Copies signed by different tasks follow each other in the order that the groups are sorted in anyway.
        salted = salted.withColumn("before", F.lag("node").over(together.orderBy("node"))).where("before is null or before != node").drop("before")
        salted = salted.withColumns({"first": F.min("node").over(together), "last": F.max("node").over(together), "members": F.count("*").over(together)})
        salted = salted.withColumn("several", F.expr("hot or members > 2")).where("hot or first != last and (several or node != first)")
        return stash(salted.select(F.when(F.col("several"), F.col("signature")).alias("signature"), "hot", "node",
                                   F.when(F.col("node") != F.col("first"), F.col("first")).alias("first")), "signatures")

    def similar(self, pairs: DataFrame) -> DataFrame:
        """Those of the pairs (``a``, ``b``) of nodes that are similar."""
        def about(side: str, *columns: str) -> DataFrame:
            return self.nodes.select(F.col("node").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in columns])

        alike = F.arrow_udf(lambda a, b: pa.array(np.bitwise_count(_bits(a) ^ _bits(b)).sum(axis=1).astype(np.int64)), "long")
        total = F.col("a_n") + F.col("b_n")
        most = total - 2 * F.ceil(self.percent * total / (100 + self.percent))
        sizes = 100 * F.least("a_n", "b_n") >= self.percent * F.greatest("a_n", "b_n")
        # Sizes rule out most pairs before any has to carry a sketch through a shuffle.
        pairs = pairs.join(about("a", "n"), "a").join(about("b", "n", TEXT_HASH, "sketch"), "b").where(sizes)
        pairs = pairs.join(about("a", TEXT_HASH, "sketch"), "a").where(alike("a_sketch", "b_sketch") <= most)
        pairs = sized = stash(pairs.select("a", "b", f"a_{TEXT_HASH}", f"b_{TEXT_HASH}", most.alias("most")), "pairs")
        wanted = pairs.select(F.col("a").alias("node"), F.col(f"a_{TEXT_HASH}").alias(TEXT_HASH)).union(pairs.select("b", f"b_{TEXT_HASH}")).distinct()
        texts = self.docs.where(in_any(F.col(TEXT_HASH), wanted, TEXT_HASH)).select(TEXT_HASH, "text").join(wanted, TEXT_HASH).select("node", "text")
        texts = texts.dropDuplicates(["node"])
        size = self.size
        sketch = F.arrow_udf(lambda t: pa.array(map(_fine_sketch, shingle_sets(as_bytes(t), size)), pa.binary()), "binary")
        texts = stash(texts.withColumn("sketch", sketch("text")), "texts")
        # Sketches that suit the length of the texts leave few pairs whose texts must meet.
        for side in "ab":
            pairs = pairs.join(texts.select(F.col("node").alias(side), F.col("sketch").alias(f"{side}_sketch")), side)
        differ = F.arrow_udf(lambda a, b: pa.array(map(_fine_difference, a.to_pylist(), b.to_pylist()), pa.int64()), "long")
        pairs = close = stash(pairs.where(differ("a_sketch", "b_sketch") <= F.col("most")).select("a", "b"), "close-pairs")
        for side in "ba":
            pairs = pairs.join(texts.select(F.col("node").alias(side), F.col("text").alias(f"{side}_text")), side)
        links = stash(pairs.where(self._verify()(F.col("a_text"), F.col("b_text"))).select("a", "b"), "links")
        discard(sized, texts, close)
        return links

    def _verify(self) -> Column:
        size, percent = self.size, self.percent

        def verify(ones: pa.Array, others: pa.Array) -> pa.Array:
            result, last, left = [], None, None
            for one, other in zip(as_bytes(ones), as_bytes(others), strict=True):
                if one != last:
                    last, left = one, next(shingle_sets([one], size))
                right = next(shingle_sets([other], size))
                shared = len(np.intersect1d(left, right, assume_unique=True))
                result.append(100 * shared >= percent * (len(left) + len(right) - shared))
            return pa.array(result, pa.bool_())
        return F.arrow_udf(verify, "boolean")

    def unresolved(self, groups: DataFrame, components: DataFrame) -> DataFrame:
        """Pairs with a common signature in different components that may be similar.

        Signatures of two documents are left out: one has been compared with the other.
        """
        rooted = groups.where("signature is not null").select("signature", "node").join(components, "node", "left").withColumn("root", F.coalesce("root", "node"))
        open_groups = rooted.groupBy("signature").agg(F.count("*").alias("members"), F.min("root").alias("low"), F.max("root").alias("high"))
        open_groups = open_groups.where("low != high").select("signature", "low", F.ceil(F.col("members") / BLOCK_ROWS).cast("int").alias("parts"))
        rows = rooted.join(open_groups, "signature").join(self.nodes.select("node", "n", "sketch"), "node")
        rows = rows.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        rows = rows.withColumns({"one": F.least("part", "with"), "other": F.greatest("part", "with")})
        # Near copies meet in many signatures; in one task, each of their pairs is found once.
        blocks = rows.repartition("low", "one", "other").groupBy("low", "signature", "one", "other").agg(F.collect_list(F.struct("node", "n", "root", "part", "sketch")).alias("members"))
        return stash(blocks.select("one", "other", "members").mapInArrow(_possible_pairs(self.percent), "a long, b long").distinct(), "open-pairs")


def _bits(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64)


def _rooted_sets(docs: DataFrame, doc_id: str, text: str, size: int, percent: int) -> DataFrame:
    """A row per document: ``id``, the text's hash, the measures of its set and the ``root`` of its component."""
    if percent < 75:
        raise ValueError("two similar sets are only sure to share a signature from 75 percent on")
    join = _Join(docs, doc_id, text, size, percent)
    groups = join.groups()
    stars = groups.where("first is not null").select(F.col("first").alias("a"), F.col("node").alias("b"))
    hot = groups.where("hot and first is null").select("signature", "node").distinct()
    hot = hot.withColumn("first", F.min("node").over(Window.partitionBy("signature"))).where("node != first")
    stars = stars.union(hot.select("first", "node")).distinct()
    components = connected_components(join.similar(stars))
    pairs = join.unresolved(groups, components)
    discard(groups)
    more = join.similar(pairs)
    discard(pairs, join.nodes)
    components = connected_components(components.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))
    return join.sets.join(components, "node", "left").withColumn("root", F.coalesce("root", "node"))


def link_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """A row per document: ``doc_id``, the text's hash, ``n_shingles`` and ``component_id``.

    Two documents are linked if ``100 * shared >= percent * all`` for their
    shingles; ``percent`` is 75 or more. ``component_id`` is the smallest id
    that can be reached by links.
    """
    rooted = _rooted_sets(docs, doc_id, text, size, percent)
    smallest = rooted.where("n > 0").groupBy("root").agg(F.min("id").alias("component_id"))
    return rooted.join(smallest, "root", "left").select(
        F.col("id").alias("doc_id"), TEXT_HASH, F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each component: that with the smallest id; of equal ids, any one.

    A document without an id stays if no linked document has one, and of several
    such, any one. Documents without shingles all stay.
    """
    rooted = _rooted_sets(docs, doc_id, text, size, percent)
    # Documents without shingles are no component: each id and text stands for itself.
    alone = F.when(F.col("n") == 0, F.struct("id", TEXT_HASH))
    kept = rooted.groupBy("root", alone.alias("alone")).agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", TEXT_HASH)).alias("kept"))
    kept = kept.select(F.col("kept.id").alias("__id"), F.col(f"kept.{TEXT_HASH}").alias("__hash"))
    rows = docs.join(kept, F.col(doc_id).eqNullSafe(F.col("__id")) & (text_hash(text) == F.col("__hash")), "left_semi")
    repeated = rooted.where("n > 0").groupBy("id", TEXT_HASH).count().where("count > 1")
    if repeated.isEmpty():
        return rows
    blank = ~F.coalesce(F.col(text), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    return rows.withColumn("__blank", F.when(blank, F.monotonically_increasing_id())).dropDuplicates([doc_id, text, "__blank"]).drop("__blank")
