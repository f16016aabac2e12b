"""Connected components of a large graph by repeated joins, for grouping linked documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakwise.session import shared_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (``a``, ``b``, both long); a component is its least node.

    Each round gives every node the least label among its neighbours and
    itself, then the label of that label, so chains shorten by more than half.
    Rounds are checkpointed to the shared folder and stop when no label moves.
    """
    shared_folder(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component"))
    labels = labels.checkpoint()
    while True:
        named = labels.select(F.col("node").alias("b"), F.col("component").alias("near"))
        near = both.join(named, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("low"))
        above = labels.select(F.col("node").alias("low"), F.col("component").alias("top"))
        moved = lower.join(above, "low").select(
            "node", F.least("low", "top").alias("component"), (F.least("low", "top") < F.col("component")).alias("moved")
        )
        moved = moved.checkpoint()
        labels = moved.select("node", "component")
        if moved.where("moved").isEmpty():
            return labels
