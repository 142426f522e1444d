"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesworks.llm.storage import stored


def _to_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of each node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))


def _flatten(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).where("a <> b").distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every larger node has one link, to a node that links to no other."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("links"), F.lit(0).alias("centre")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("links"), F.lit(1).alias("centre")))
    nodes = ends.groupBy("node").agg(F.sum("links").alias("links"), F.max("centre").alias("centre"))
    return not nodes.agg(F.count_if(F.col("links") + F.col("centre") > 1)).first()[0]


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node of ``links`` (a, b) but the smallest.

    The links are rewritten towards the smallest nodes until every component is a star; the number
    of links never grows.
    """
    down = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = stored(down.distinct(), "links")
    while not _are_stars(current):
        current = stored(_flatten(_to_smallest_neighbour(current)), "links")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
