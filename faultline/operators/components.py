"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.session import discard, stash


def connected_components(edges: DataFrame) -> DataFrame:
    """A row (``node``, ``root``) per node of the edges (``a``, ``b``): the smallest node reachable from it.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours, then its smaller ones, to the smallest it knows. The number
    of rounds grows with the logarithm of the longest path, and the edges never grow in number.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = written = None
    while True:
        links = stash(links, "links")
        if written is not None:
            discard(written)
        written = links
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = smaller.union(least.select("a", F.col("least").alias("b"))).distinct()
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(links.select("b", "b").distinct())
