"""Sharding by a hierarchical weighted hash tree.

A document descends from the root through region and rack to a shard. At
each node every child draws a number from the document's id and the child's
name, scaled by the child's weight (the weight of all shards below it); the
smallest draw wins. A child thus gets documents in proportion to its weight,
and a draw depends on no other child. When weights change, documents move
only between subtrees whose weights changed: a new region takes documents
from the others and moves none between them.

The shard depends on the id and the tree alone. All documents without an id
share one shard; repeated ids share theirs. Everything runs as column
expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.numbering import number_rows

#: Nested names, down to shard number and weight.
Tree = Mapping[str, "Tree | tuple[int, float]"]


def layout(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2, first_region: int = 0) -> Tree:
    """Equal shards, numbered region by region and rack by rack."""
    tree: dict[str, dict[str, dict[str, tuple[int, float]]]] = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        region = tree.setdefault(f"region-{first_region + rack // racks_per_region}", {})
        region.setdefault(f"rack-{rack}", {})[f"shard-{shard}"] = (shard, 1.0)
    return tree


def grow(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard in a region of its own, so that documents move to it and nowhere else."""
    return {**tree, f"region-of-shard-{shard}": {f"rack-of-shard-{shard}": {f"shard-{shard}": (shard, weight)}}}


def _weight(node: Tree | tuple[int, float]) -> float:
    return node[1] if isinstance(node, tuple) else sum(map(_weight, node.values()))


def _descend(key: Column, node: Tree | tuple[int, float], path: str = "") -> Column:
    if isinstance(node, tuple):
        return F.lit(node[0])
    if len(node) == 1:
        (name, child), = node.items()
        return _descend(key, child, f"{path}/{name}")
    draws = []
    for i, (name, child) in enumerate(node.items()):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(uniform) / F.lit(_weight(child))).alias("draw"), F.lit(i).alias("child")))
    winner = F.array_min(F.array(*draws))["child"]
    below = [_descend(key, child, f"{path}/{name}") for name, child in node.items()]
    return F.element_at(F.array(*below), winner + 1)


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of a document with the id ``key``."""
    return _descend(key, tree)


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A row per document: where it goes, its place there, and where it would go in the tree ``grown``.

    Columns: doc_id, size (UTF-8 bytes and one separator), text_crc32, shard,
    grown_shard, slot (from 0 without gaps within a shard). A null text has size 1.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        shard_of(F.col(doc_id), tree).alias("shard"),
        shard_of(F.col(doc_id), grown).alias("grown_shard"),
    )
    return number_rows(rows, ["shard"], "slot")
