"""Connected components of a graph given by its links, as iterated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node``, ``component``.

    ``links`` has columns ``a`` and ``b``; null ends are ignored.  Each round a node takes the
    smallest label among its neighbours' and its own, then the label of that label, so labels
    travel at least two links a round and long chains shorten quickly.  Rounds are
    checkpointed and end when no label changes.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a is not null and b is not null").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")).checkpoint()
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy("a").agg(F.min("component").alias("near"))
        moved = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("was"), F.least("component", "near").alias("next"))
        jumped = labels.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        moved = moved.join(jumped, "next", "left").select(
            "node", "was", F.least("next", "beyond").alias("component")).checkpoint()
        labels = moved.select("node", "component")
        if moved.where("component < was").isEmpty():
            return labels
