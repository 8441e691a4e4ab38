"""Connected groups of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.storage import saved


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node is connected to: node, root.

    ``links`` has two columns of nodes.  In turns, the larger and the smaller neighbours of every
    node are linked to its smallest one.  Paths shrink to stars around the smallest nodes in a
    number of rounds that grows with the logarithm of the graph.  A node linked only to itself is
    a group of its own.
    """
    ends = links.toDF("a", "b")
    nodes = ends.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = saved(ends.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                      .filter("node <> other").distinct(), "links")
    before = None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first()) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        far = (both.join(_least_neighbour(both), "node").filter("other > node")
                   .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        least = _least_neighbour(far)
        near = far.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        edges = saved(near.unionByName(least.select("node", F.col("least").alias("other"))).filter("node <> other").distinct(), "links")
    return nodes.join(edges, "node", "left").select("node", F.coalesce("other", "node").alias("root"))
