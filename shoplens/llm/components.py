"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (columns a and b of one
    orderable type, no nulls); the component is its smallest node.

    Each round points every neighbour of a node to the smallest node seen
    around it, first those above the node, then those below. The smallest
    neighbour is an aggregate and the rest are joins, so a node with any number
    of links is never gathered in one task. A path of n links takes about
    log(n) rounds. No links give no rows.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    size, state = edges.count(), None
    while size:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = around.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        above = around.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = above.groupBy("a").agg(F.min("b").alias("low"))
        below = above.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(below.union(least).distinct())
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
