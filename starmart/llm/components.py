"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import join_small
from starmart.operators.keys import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links(a, b)`` the smallest node it can reach.

    Returns ``(node, component)``. Each step takes the smallest label among a
    node's neighbours and then follows labels one hop, which shortens long
    chains quickly; it ends when no label changes. Labels are checkpointed
    after each step, so a lost executor costs one step at most. A node with very
    many links is combined map-side.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                         .select("node", F.least("node", "low").alias("component")))
    while True:
        near = (
            join_small(both, labels.select(F.col("node").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        )
        hop = labels.select(F.col("node").alias("component"), F.col("component").alias("far"))
        step = materialize(
            join_small(near.join(labels, "node"), hop, "component")
            .select("node", F.least("component", "near", "far").alias("component"),
                    (F.least("near", "far") < F.col("component")).alias("moved"))
        )
        labels = step.select("node", "component")
        if step.where("moved").isEmpty():
            return labels
