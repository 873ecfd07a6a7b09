"""Zone importance in the graph of trip flows (PageRank)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.joins import bounded_broadcast
from tripyard.plans.common import clean_trip_records
from tripyard.session import ensure_checkpoint_dir


def flow_edges(clean: DataFrame) -> DataFrame:
    """(src, dst, w): clean trips from pickup zone to drop-off zone, self-loops kept."""
    return (
        clean.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
        .groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-13,
    max_iter: int = 500,
    check_every: int = 5,
) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly; returns (node, rank).

    rank(v) = (1 - d) / N + d * (sum_u rank(u) * w(u, v) / out(u) + dangling / N).
    Each round joins the (broadcast) transition list to the current ranks and
    aggregates by destination; the dangling mass is a window sum over the node
    ranks, so no value leaves the cluster between rounds.  Each round's ranks
    (one row per node) are checkpointed to the shared checkpoint folder: every
    round then plans a shallow query, and a lost executor never replays the
    iteration.  The start vector is the share of inbound flow, which is close
    to the fixed point.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out"))
    trans = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
    trans = bounded_broadcast(trans.checkpoint(eager=True), max_rows=5_000_000)
    n_nodes = nodes.count()
    dangling = nodes.join(out_w.select(F.col("src").alias("node")), "node", "left_anti").withColumn("dangling", F.lit(True))
    inflow = edges.groupBy(F.col("dst").alias("node")).agg(F.sum("w").alias("inw"))
    everyone = Window.partitionBy()
    start = (
        nodes.join(dangling, "node", "left")
        .join(inflow, "node", "left")
        .select(
            "node",
            F.coalesce("dangling", F.lit(False)).alias("dangling"),
            ((F.coalesce("inw", F.lit(0.0)) + 1.0) / F.sum(F.coalesce("inw", F.lit(0.0)) + 1.0).over(everyone)).alias("rank"),
        )
    )
    ranks = start.checkpoint(eager=True)
    for i in range(1, max_iter + 1):
        contrib = (
            trans.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        mass = F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(F.lit(0.0))).over(everyone)
        step = ranks.withColumn("dmass", mass).join(contrib, "node", "left").select(
            "node",
            "dangling",
            F.col("rank").alias("old"),
            (F.lit((1 - damping) / n_nodes) + damping * (F.coalesce("c", F.lit(0.0)) + F.col("dmass") / n_nodes)).alias(
                "rank"
            ),
        )
        step = step.checkpoint(eager=True)
        ranks = step.select("node", "dangling", "rank")
        if i % check_every == 0 or i == max_iter:
            delta = step.agg(F.max(F.abs(F.col("rank") - F.col("old")))).first()[0]
            if delta is None or delta < tol:
                break
    return ranks.select("node", "rank")


def zone_flow_pagerank(spark: SparkSession, root: str, damping: float = 0.85) -> DataFrame:
    """PageRank of zones in the graph of clean trip flows; ranks sum to 1.

    Nodes are the zones seen as a non-NULL pickup or drop-off; edges weigh the
    trips between them.  The graph is built with one aggregation over the
    fact, after which the iteration works on zone-sized data.
    """
    clean = clean_trip_records(spark, root)
    edges = flow_edges(clean).checkpoint(eager=True)
    # A zone whose trips all lack the other end has no edge, but is a node.
    ends = clean.select(F.explode(F.array("PULocationID", "DOLocationID")).alias("node"))
    nodes = ends.where("node IS NOT NULL").distinct()
    return pagerank(nodes, edges, damping).select(F.col("node").cast("int").alias("zone_id"), "rank")
