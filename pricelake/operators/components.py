"""Connected components of a graph given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every value in the pair columns; a component is named by its smallest node.

    Alternates large-star and small-star steps: each links nodes to the
    smallest neighbour known so far, so long chains shrink by about half a
    round and a hub's links are dealt out by their other end. It ends when
    every node has one link, to a node that has none. Each round is
    checkpointed to the session's shared folder. Pairs with a null are left
    out; a node paired with itself counts.
    """
    pairs = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct().checkpoint()
    edges = pairs.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
    while not settled(edges):
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("low")).withColumn("low", F.least("low", "node"))
        large = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("low").alias("to"))
        least = large.groupBy("node").agg(F.min("to").alias("low"))
        small = large.join(least, "node").where("to != low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        edges = small.unionByName(least.select("node", F.col("low").alias("to"))).distinct().checkpoint()
    own = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    return edges.unionByName(own.withColumn("to", F.col("node"))).groupBy("node").agg(F.min("to").alias("component"))


def settled(edges: DataFrame) -> bool:
    """Whether no node has two links or is linked to a node that has a link itself."""
    ends = edges.select("node", F.lit(1).alias("links")).unionByName(edges.select(F.col("to").alias("node"), F.lit(0).alias("links")))
    held = ends.groupBy("node").agg(F.sum("links").alias("links"), F.min("links").alias("least"))
    return held.where("links > 1 or links = 1 and least = 0").isEmpty()
