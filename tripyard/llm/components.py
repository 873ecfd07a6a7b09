"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.tables import saved


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """node -> component (its smallest node) for edges (a, b) of bigint nodes.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Each step is a
    grouped minimum and a join, so no neighbourhood is ever gathered in one row, and
    the number of rounds grows with the logarithm of the longest chain.  Each round
    is written out, which keeps the plan short and survives lost executors.
    """

    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else pairs
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        linked = both.join(least, "a")
        if larger:
            return linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Every pair has b < a here, so the smallest neighbour is below the node.
        up = linked.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return up.union(least.select("a", F.col("low").alias("b"))).distinct()

    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, before = saved(pairs, "components"), None
    for _ in range(max_rounds):
        pairs = saved(star(star(pairs, True), False), "components")
        now = tuple(pairs.agg(F.count("*"), F.sum("b"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == before:
            roots = pairs.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        before = now
    raise RuntimeError(f"components have not settled after {max_rounds} rounds")
