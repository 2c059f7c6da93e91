"""Connected components of an edge table, by alternating star contractions.

Every step is a grouped minimum and a join, so no component is ever held in one
task, and the number of steps grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.io import write_table


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return both.join(low, "a").filter("b > a").select(F.col("low").alias("a"), "b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (a < b throughout)."""
    low = edges.groupBy("b").agg(F.min("a").alias("low"))
    moved = (edges.join(low, "b").filter("a > low")
             .select(F.col("low").alias("a"), F.col("a").alias("b")))
    return moved.unionByName(low.select(F.col("low").alias("a"), "b")).distinct()


def connected_components(edges: DataFrame, path: str) -> DataFrame:
    """Label the nodes of undirected ``edges`` (a, b) with their component's smallest node.

    Returns (node, component), one row per node with an edge to another node.
    Steps are written under ``path``, a folder of this run.
    """
    edges = edges.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    seen = None
    step = 0
    while True:
        edges = write_table(_small_star(_large_star(edges)), f"{path}/{step}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
                edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
        seen, step = state, step + 1
