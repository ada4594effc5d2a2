"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.session import staged


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); component is the least node reachable.

    Each round points every node at its least neighbour, follows the pointers
    to their ends by doubling, and contracts the graph to those ends, so long
    chains and large stars both shrink quickly.  The loop ends when no edge is
    left between two ends; there is no limit on rounds.  Edges with a null end
    are ignored, and a self-edge makes its node a component of its own.
    """
    known = edges.select("a", "b").dropna()
    left = staged(spark, _both_ways(known), "edges")
    ends = None
    while True:
        parents = staged(spark, left.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("to")), "parents")
        while True:
            ahead = parents.select(F.col("node").alias("to"), F.col("to").alias("next"))
            jumped = staged(spark, parents.join(ahead, "to").select("node", F.col("next").alias("to"), (F.col("next") != F.col("to")).alias("moved")), "parents")
            parents = jumped.select("node", "to")
            if jumped.filter("moved").isEmpty():
                break
        if ends is None:
            ends = parents.select("node", F.col("to").alias("component"))
        else:
            step = parents.select(F.col("node").alias("component"), F.col("to").alias("next"))
            ends = ends.join(step, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
        ends = staged(spark, ends, "components")
        a = parents.select(F.col("node").alias("a"), F.col("to").alias("end_a"))
        b = parents.select(F.col("node").alias("b"), F.col("to").alias("end_b"))
        left = staged(
            spark,
            left.join(a, "a").join(b, "b").filter("end_a != end_b").select(F.col("end_a").alias("a"), F.col("end_b").alias("b")).distinct(),
            "edges",
        )
        if left.isEmpty():
            return ends


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
