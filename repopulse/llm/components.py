"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node of a frame of (a, b) links; component is one of its nodes.

    Each round orders the nodes at random, gives every node to the first one within two links
    of it, and keeps the links between those.  The number of nodes shrinks by a constant
    factor a round whatever the graph looks like, and a node with all its neighbours becomes
    one at once, however many they are.  Equal links and loops do no harm.
    """
    spark = links.sparkSession
    links = cut_lineage(links.select("a", "b").where("a <> b").distinct())
    steps = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        order = lambda node: F.struct(F.xxhash64(F.lit(len(steps)), node), F.col(node).alias("node"))
        near = both.groupBy("a").agg(F.min(order("b")).alias("other")).select(F.col("a").alias("b"), F.least(order("a"), "other").alias("first"))
        step = cut_lineage(both.join(near, "b").groupBy(F.col("a").alias("node")).agg(F.min("first")["node"].alias("next")))
        steps.append(step)
        for end in ("a", "b"):
            links = links.join(step.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("next", end)
        links = cut_lineage(links.select("a", "b").where("a <> b").distinct())
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))

    def follow(later: DataFrame, earlier: DataFrame) -> DataFrame:
        """Where nodes of an earlier round end up, given where the later rounds' nodes do."""
        ends = later.select(F.col("node").alias("next"), "component")
        return cut_lineage(earlier.join(ends, "next", "left").select("node", F.coalesce("component", "next").alias("component")))

    return reduce(follow, reversed(steps[:-1]), steps[-1].withColumnRenamed("next", "component"))
