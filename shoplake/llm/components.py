"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_least(edges: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node, to the smallest of them; `edges` has node and neighbour."""
    least = edges.groupBy(F.col("node").alias("of_node")).agg(F.min("neighbour").alias("least")).withColumn("least", F.least("of_node", "least"))
    moved = edges.join(least, F.col("node") == F.col("of_node")).select(F.col("neighbour").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("of_node", "least")).where("a <> b")


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component, the smallest node that it reaches, for every node of an edge.

    `edges` has long columns a and b. Each round links the neighbours of every
    node to the smallest one, until every component is a star around its smallest
    node; the rounds grow with the logarithm of the longest path. Minima are
    combined before they are shuffled, so a node with very many edges is no
    bottleneck.
    """
    stars = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        # In a star no centre hangs on another node, and every other node on one centre only.
        loose = stars.select("b").distinct().join(stars.select(F.col("a").alias("b")), "b", "left_semi").limit(1)
        double = stars.groupBy("a").count().where("count > 1").select("a").limit(1)
        if loose.union(double).isEmpty():
            break
        both = stars.select(F.col("a").alias("node"), F.col("b").alias("neighbour")).union(stars.select("b", "a"))
        stars = _to_least(both).distinct().checkpoint()
    centres = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
