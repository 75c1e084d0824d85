"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxflow.llm.corpus import materialise


def _contract(edges: DataFrame, large: bool) -> DataFrame:
    """Tie neighbours of each node to its least neighbour: the larger ones, or the smaller ones and the node."""
    if large:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    tied = edges.join(least, "a")
    if large:
        out = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return out.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `component` (its least reachable node) of every node that has an edge in `edges` (a, b).

    The edges of a round are checkpointed, and rounds end when a round changes nothing: every node then
    points to the least node of its component. Loops and repeated edges don't matter.
    """
    least, most = F.least("a", "b"), F.greatest("a", "b")
    edges = materialise(edges.select(most.alias("a"), least.alias("b")).where("a > b").distinct())
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or now[0] == 0:
            break
        mark = now
        edges = materialise(_contract(_contract(edges, large=True), large=False))
    pairs = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return pairs.unionByName(pairs.select(F.col("component").alias("node"), "component").distinct())
