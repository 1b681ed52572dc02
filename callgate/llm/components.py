"""Connected components of a graph that is held in Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgate.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): ``component`` is the
    smallest node reachable. Each round takes the smallest label among a node's
    neighbours and then the label of that label, so long chains need few rounds;
    every round is written out, which cuts the lineage."""
    ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("link")
    links = materialize(links.filter("a != b").select(ends).select("link.*").distinct())
    labels = materialize(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("component")))
    while True:
        near = links.join(labels, links["b"] == labels["node"]).select(links["a"].alias("node"), "component")
        lower = near.union(labels).groupBy("node").agg(F.min("component").alias("component"))
        heads = labels.select(F.col("node").alias("head"), F.col("component").alias("of_head"))
        after = materialize(
            lower.join(heads, F.col("component") == F.col("head")).select("node", F.least("component", "of_head").alias("component"))
        )
        before = labels.select(F.col("node").alias("n"), F.col("component").alias("c"))
        if after.join(before, F.col("node") == F.col("n")).filter("component != c").isEmpty():
            return after
        labels = after
