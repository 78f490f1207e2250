"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankkit.llm.tables import stored


def _toward_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each neighbour of a node to the smallest id around that node. With
    ``larger_only`` only neighbours above the node move, else only the others."""
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
    near = both if larger_only else both.where("b < a")
    root = near.groupBy("a").agg(F.min("b").alias("root")).select(
        "a", F.least("a", "root").alias("root"))
    moved = near.where("b > a") if larger_only else near
    pairs = moved.join(root, "a").select(F.col("b").alias("x"), "root")
    if not larger_only:
        pairs = pairs.union(root.select(F.col("a").alias("x"), "root"))
    return (pairs.where("x <> root").select(F.col("root").alias("a"), F.col("x").alias("b"))
            .distinct())


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node reachable) for every linked node that
    is not its component's smallest. ``links`` has columns a and b.

    Alternates two steps, each one aggregation and one join over the links:
    neighbours above a node, then those below, are tied to the smallest of them.
    Stars remain after about log(n) rounds; each round is stored.
    """
    links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    state, before = stored(spark, links.distinct(), "links"), None
    while True:
        n, digest = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (n, digest) == before or n == 0:
            return state.select(F.col("b").alias("node"), F.col("a").alias("root"))
        before = (n, digest)
        state = stored(spark, _toward_smallest(_toward_smallest(state, True), False), "links")
