"""Vectors as short codes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are found by Lloyd's method, sped up by cover trees. Each batch of
vectors gets one tree for each part: a node stands for vectors within a radius
of its centre, its children for closer ones. The vectors of a node lie next to
each other, so that cumulative sums give the sum of any subtree. In a round, a
subtree goes to an entry as a whole if the triangle inequality rules out that
another one is nearer to any of its vectors. Only the other nodes are opened,
down to single vectors, which are compared exactly. Trees are built once and
stored; a round reads them and returns one sum per entry and part.

Components are integers: the floor of 4096 times the number, of numbers cut to
-32768 to 32768. All sums and comparisons are exact, so results do not depend
on how the table is laid out. Ties go to the entry with the lower number.

Rows are dropped if their vector is null or empty, holds a null or a non-finite
component, or has another length than the first one; no distance would be
defined. The first entries are the vectors with the smallest ids (nulls last,
then by components), fewer if the table has fewer. Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.session import stash

SCALE, LARGEST = 4096, 32768.0
TREE = ("points", "order", "nodes")
#: Nodes with so few vectors are not split further.
LEAF = 8
#: By how much the radius shrinks from level to level.
SHRINK = 1.5


@dataclass(frozen=True)
class CoverTree:
    """Vectors in tree order, their places in the batch, and nodes level by level.

    A node is (first vector, end, radius, first child, children); its first
    vector is its centre.
    """
    points: np.ndarray
    order: np.ndarray
    nodes: np.ndarray

    def as_row(self) -> dict[str, bytes]:
        return {name: getattr(self, name).astype(np.int32).tobytes() for name in TREE}

    @staticmethod
    def from_row(row: dict[str, bytes]) -> CoverTree:
        order = np.frombuffer(row["order"], np.int32)
        return CoverTree(np.frombuffer(row["points"], np.int32).reshape(len(order), -1).astype(np.int64), order,
                         np.frombuffer(row["nodes"], np.int32).reshape(-1, 5).astype(np.int64))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def build_tree(points: np.ndarray) -> CoverTree:
    """A cover tree of the rows of ``points``, all nodes of a level at once."""
    order = np.arange(len(points))
    radius = int(np.ceil(np.sqrt(_squares(points, points[:1]).max())))
    nodes = [np.array([[0, len(points), radius, 0, 0]])]
    done = 0
    while True:
        level = nodes[-1]
        done += len(level)
        large = np.flatnonzero((level[:, 1] - level[:, 0] > LEAF) & (level[:, 2] > 0))
        if not len(large):
            return CoverTree(points[order], order, np.concatenate(nodes))
        starts, sizes = level[large, 0], level[large, 1] - level[large, 0]
        places = _ranges(starts, sizes)
        parent = np.repeat(np.arange(len(large)), sizes)
        within = np.floor(level[large, 2] / SHRINK) ** 2
        members = points[order[places]]
        child, away = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
        # Each node's first vector without a child becomes the centre of its next one.
        rest = np.arange(len(places))
        number = 0
        while len(rest):
            own = parent[rest]
            heads = np.flatnonzero(np.diff(own, prepend=-1))
            centres = np.repeat(rest[heads], np.diff(heads, append=len(rest)))
            squares = _squares(members[rest], members[centres])
            near = squares <= within[own]
            child[rest[near]], away[rest[near]] = number, squares[near]
            rest = rest[~near]
            number += 1
        key = parent * number + child
        by_child = np.argsort(key, kind="stable")
        order[places] = order[places[by_child]]
        firsts = np.flatnonzero(np.diff(key[by_child], prepend=-1))
        begins = places[firsts]
        reach = np.ceil(np.sqrt(np.maximum.reduceat(away[by_child], firsts))).astype(np.int64)
        counts = np.bincount(parent[by_child][firsts], minlength=len(large))
        level[large, 3], level[large, 4] = done + np.cumsum(counts) - counts, counts
        nodes.append(np.c_[begins, begins + np.diff(firsts, append=len(places)), reach, np.zeros((len(firsts), 2), np.int64)])


def nearest_entries(tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of every vector, as ranges of vectors in tree order: starts, ends, entries."""
    lengths = np.einsum("ij,ij->i", entries, entries)

    def squares(points: np.ndarray) -> np.ndarray:
        return lengths - 2 * points @ entries.T + np.einsum("ij,ij->i", points, points)[:, None]

    found = []
    opened = np.zeros(1, np.int64)
    while len(opened):
        start, end, radius, first, children = tree.nodes[opened].T
        away = squares(tree.points[start])
        best = away.argmin(1)
        distance = np.sqrt(away)
        nearest = distance[np.arange(len(best)), best]
        distance[np.arange(len(best)), best] = np.inf
        # The slack covers the rounding of square roots; without it, only equal vectors are safe.
        whole = (radius == 0) | (distance.min(1) - nearest > 2 * radius + 1e-3)
        found.append((start[whole], end[whole], best[whole]))
        single = ~whole & (children == 0)
        alone = _ranges(start[single], end[single] - start[single])
        found.append((alone, alone + 1, squares(tree.points[alone]).argmin(1)))
        inner = ~whole & (children > 0)
        opened = _ranges(first[inner], children[inner])
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def entry_sums(tree: CoverTree, entries: np.ndarray) -> np.ndarray:
    """For each entry, the number of its vectors and their sum."""
    start, end, best = nearest_entries(tree, entries)
    ahead = np.zeros((len(tree.points) + 1, 1 + tree.points.shape[1]), np.int64)
    np.cumsum(np.c_[np.ones(len(tree.points), np.int64), tree.points], axis=0, out=ahead[1:])
    sums = np.zeros((len(entries), ahead.shape[1]), np.int64)
    np.add.at(sums, best, ahead[end] - ahead[start])
    return sums


def encode(tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector, in the order of the batch, its nearest entry and the squared distance to it."""
    start, end, best = nearest_entries(tree, entries)
    by_place = np.argsort(start)
    codes = np.repeat(best[by_place], (end - start)[by_place])
    errors = _squares(tree.points, entries[codes])
    out = np.empty((2, len(codes)), np.int64)
    out[:, tree.order] = codes, errors
    return out[0], out[1]


def _is_usable(vector: Column) -> Column:
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _integers(values: np.ndarray) -> np.ndarray:
    return np.floor(np.clip(values.astype(np.float64), -LARGEST, LARGEST) * SCALE).astype(np.int64)


def compress_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = 8, entries: int = 16,
                     rounds: int = 6, into: str = "compressed") -> tuple[DataFrame, list[np.ndarray]]:
    """``vectors`` with a struct column ``into`` (replaced if it exists), and the codebook of each part.

    The fields are ``code``, two hexadecimal digits for each part, and
    ``error``, the squared distance to the entries. ``entries`` is at most 256.
    """
    if not 1 <= entries <= 256:
        raise ValueError(f"entries must be 1 to 256, not {entries}")
    usable = vectors.drop(into).where(_is_usable(F.col(vector)))
    first = usable.orderBy(F.col(vec_id).asc_nulls_last(), vector).limit(entries).select(vector).collect()
    size = len(first[0][0]) if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    seeds = _integers(np.array([row[0] for row in first if len(row[0]) == size], np.float64).reshape(-1, size))
    codebooks = [seeds[:, i:i + size // parts] for i in range(0, size, size // parts)]
    schema = T.StructType([*usable.schema.fields, T.StructField(into, T.StructType([T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]))])
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), codebooks
    place = usable.columns.index(vector)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                numbers = _integers(batch.column(place).flatten().to_numpy(zero_copy_only=False).reshape(-1, size))
                trees = [build_tree(part).as_row() for part in np.split(numbers, parts, axis=1)]
                rows = pa.StructArray.from_arrays(batch.columns, batch.schema.names)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows), pa.array([trees], tree_type)], ["rows", "trees"])

    tree_type = pa.list_(pa.struct([(name, pa.binary()) for name in TREE]))
    tree = T.StructType([T.StructField(name, T.BinaryType()) for name in TREE])
    batch_schema = T.StructType([T.StructField("rows", T.ArrayType(usable.schema)), T.StructField("trees", T.ArrayType(tree))])
    planted = stash(usable.where(F.size(vector) == size).mapInArrow(plant, batch_schema), "cover-trees")

    for _ in range(rounds):
        def assign(batches: Iterator[pa.RecordBatch], codebooks: list[np.ndarray] = codebooks) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((parts, len(codebooks[0]), 1 + size // parts), np.int64)
            for batch in batches:
                for trees in batch.column(0):
                    sums += [entry_sums(CoverTree.from_row(t.as_py()), book) for t, book in zip(trees, codebooks, strict=True)]
            part, entry, component = np.indices(sums.shape).reshape(3, -1)
            yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "component": component, "total": sums.ravel()})

        totals = planted.select("trees").mapInArrow(assign, "part long, entry long, component long, total long")
        sums = np.zeros((parts, len(codebooks[0]), 1 + size // parts), np.int64)
        # One row for each component of a codebook entry, whatever the size of the table.
        for row in totals.groupBy("part", "entry", "component").agg(F.sum("total").alias("total")).collect():
            sums[row.part, row.entry, row.component] = row.total
        codebooks = [np.where(own[:, :1] > 0, own[:, 1:] // np.maximum(own[:, :1], 1), book) for own, book in zip(sums, codebooks, strict=True)]

    def finish(batches: Iterator[pa.RecordBatch], codebooks: list[np.ndarray] = codebooks) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, trees in zip(batch.column(0), batch.column(1), strict=True):
                codes, errors = zip(*(encode(CoverTree.from_row(t.as_py()), book) for t, book in zip(trees, codebooks, strict=True)), strict=True)
                digits = np.stack(codes, axis=1).astype(np.uint8).tobytes().hex()
                text = [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
                coded = pa.StructArray.from_arrays([pa.array(text, pa.string()), pa.array(np.sum(errors, axis=0))], ["code", "error"])
                yield pa.RecordBatch.from_arrays([*rows.values.flatten(), coded], schema.names)

    return planted.mapInArrow(finish, schema), codebooks
