"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from flightstats.llm.tasks import stored


def components(edges: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node reachable, for every node of the edges `a`, `b`.

    Every round takes the smallest label among a node's neighbours and then the label of that label, so paths
    shrink by half; rounds go on until no label changes. Labels and edges stay on the executors.
    """
    both = stored(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    changed = 1
    while changed:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        new = labels.join(near, labels.node == near.a).select("node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        up = labels.select(F.col("node").alias("new"), F.col("component").alias("up"))
        seen = Observation()
        labels = stored(
            new.join(up, "new", "left")
            .select("node", F.least("new", "up").alias("component"), "old")
            .observe(seen, F.count(F.when(F.col("component") != F.col("old"), 1)).alias("changed"))
            .select("node", "component"),
            "labels",
        )
        changed = seen.get["changed"]
    return labels
