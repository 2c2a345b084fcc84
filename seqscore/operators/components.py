"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqscore.plans.workspace import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``); ``component`` is the smallest node reachable.

    Each round takes the smallest label among a node and its neighbours and
    then that label's own label, so labels travel twice as far every round.
    Labels are stored after each round; nothing but one count reaches the
    driver. An empty table of edges gives an empty result.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "component-edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "component-labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("of")).agg(F.min("component").alias("nearest"))
        step = labels.join(near, F.col("node") == F.col("of")).select("node", F.col("component").alias("before"), F.least("component", "nearest").alias("next"))
        far = labels.select(F.col("node").alias("at"), F.col("component").alias("there"))
        moved = stored(step.join(far, F.col("next") == F.col("at")).select("node", "before", F.least("next", "there").alias("component")), "component-labels")
        labels = moved.select("node", "component")
        if moved.where(F.col("before") != F.col("component")).isEmpty():
            return labels
