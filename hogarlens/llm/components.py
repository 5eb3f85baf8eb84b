"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hogarlens.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``; a component is named by its smallest node.

    Each round hangs the larger neighbours of every node below its smallest neighbour, then does the
    same with the smaller ones, until only stars are left. Rounds grow with the logarithm of the
    longest path, and each is written to the shared folder. No node's neighbours are ever gathered
    in one row. Links of a node to itself only name the node.
    """
    def lowest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, state(edges)
    while now != before:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(lowest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(edges.where("a = b")).distinct())
        low = lowest(large)
        small = large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = written(small.union(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        before, now = now, state(edges)
    return edges.select("a", "b").union(edges.select("b", "b")).groupBy(F.col("a").alias("node")).agg(
        F.min("b").alias("component"))
