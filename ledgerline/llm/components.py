"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import keep


def components(links: DataFrame) -> DataFrame:
    """The nodes of ``links`` (a, b) with ``component``, the smallest node that each can reach.

    Every round hangs the larger neighbours of each node under its smallest
    neighbour, then the smaller ones, until the links form stars. Links of hubs
    meet only in partial minima and in joins that Spark can split. Null ends and
    links of a node to itself are left out; an empty table gives an empty one.
    """
    links = links.select("a", "b").where(F.col("a") != F.col("b"))
    edges = keep(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    state = None
    while True:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("near")).union(
            edges.select(F.col("low").alias("node"), F.col("high").alias("near")))
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
        large = (both.join(least, "node").where(F.col("near") > F.col("node"))
                 .select(F.col("near").alias("high"), F.col("least").alias("low")).distinct())
        smallest = large.groupBy("high").agg(F.min("low").alias("least"))
        hung = large.join(smallest, "high")
        small = (hung.select("high", F.col("least").alias("low"))
                 .union(hung.where(F.col("low") != F.col("least")).select(F.col("low"), F.col("least")))
                 .distinct())
        edges = keep(small, "links")
        new_state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).head()
        if new_state == state:
            break
        state = new_state
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select(F.col("low"), F.col("low")).distinct())
