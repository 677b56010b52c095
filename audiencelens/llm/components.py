"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelens.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node that it can reach.

    ``edges`` has the long columns a and b. Returns node and component; nodes that
    stand in no edge, or only in edges to themselves or to null, have no row.

    Each step takes the smallest label among a node's neighbours, hands it on to the
    node that the old label names, and then takes the label of the new label. So whole
    groups of one label join at once, and the number of steps grows with the logarithm of
    the longest path, however its nodes are numbered. Labels are written between steps.
    """
    known = edges.where("a is not null and b is not null and a <> b").select("a", "b")
    both = written(known.unionByName(known.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "components")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                     .select("node", F.least("node", "low").alias("component")), "components")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("near"))
        lower = written(lower, "components")
        handed = lower.where("near < component").select("component", "near")
        jump = lower.select("node", "near").union(handed).groupBy(F.col("node").alias("near")).agg(F.min("near").alias("far"))
        moved = lower.join(jump, "near", "left").select(
            "node", F.coalesce("far", "near").alias("component"), (F.coalesce("far", "near") < F.col("component")).alias("moved")
        )
        moved = written(moved, "components")
        labels = moved.select("node", "component")
        if moved.where("moved").isEmpty():
            return labels
