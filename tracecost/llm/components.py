"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    `links` has columns a and b. Returns node and component for every node of
    at least one link. Rounds alternate two steps: every node links its larger
    neighbours, then its smaller ones, to the smallest of them. The graph keeps
    its components and ends as stars, after a number of rounds that grows with
    the logarithm of the longest chain. Each round is checkpointed, so no
    lineage builds up and a lost executor costs one round at most.
    """
    edges = _ordered(links).checkpoint()
    while True:
        least = edges.select(F.col("a").alias("node"), "b").union(edges.select(F.col("b").alias("node"), F.col("a").alias("b"))).groupBy("node").agg(F.min("b").alias("least"))
        # Larger neighbours of a node move to the smallest node near it (itself included).
        nearest = least.select("node", F.least("node", "least").alias("root"))
        larger = edges.join(nearest, edges.a == nearest.node).select(F.col("b").alias("a"), F.col("root").alias("b"))
        moved = _ordered(larger).checkpoint()
        # Smaller neighbours of a node, and the node itself, move to the smallest of them.
        smallest = moved.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))
        smaller = moved.join(smallest, moved.b == smallest.node).select("a", F.col("root").alias("b"))
        after = _ordered(smaller.union(smallest.select("node", "root"))).checkpoint()
        if _same(edges, after):
            return after.select(F.col("b").alias("node"), F.col("a").alias("component")).union(after.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
        edges = after


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links from the smaller node a to the larger node b."""
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct()


def _same(before: DataFrame, after: DataFrame) -> bool:
    """Whether two tables of distinct links are equal, by count and by sums of two hashes."""
    sums = [
        df.agg(F.count("*"), *(F.sum(F.xxhash64(F.lit(seed), "a", "b").cast("decimal(38,0)")) for seed in (1, 2))).first()
        for df in (before, after)
    ]
    return sums[0] == sums[1]
