"""Connected components of a graph held in DataFrames.

Alternates two steps that re-hang every node under the smallest node it can
see (large-star and small-star; Kiveris et al., "Connected Components in
MapReduce and Beyond"), until nothing changes.  The graph never leaves the
executors and every step is a grouped minimum and a join.  The minimum is
combined before the shuffle; in the join, all edges of one node, a few bytes
each, meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.scratch import Scratch


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours under the smallest node around it."""
    around = _both_ways(edges)
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours under the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(scratch: Scratch, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Nodes without an edge are not listed.  Repeated edges and loops are harmless.
    """
    now = scratch.store(edges.where("a <> b").select("a", "b").distinct(), "edges")
    state = _state(now)
    while True:
        following = scratch.store(_small_star(_large_star(now)), "edges")
        scratch.drop(now)
        now, before, state = following, state, _state(following)
        if state == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
