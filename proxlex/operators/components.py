"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxlex.operators.partitioning import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``label`` for every node of ``links`` (columns ``a``, ``b``).

    The label is the smallest node reachable.  Every round gives a node the
    smallest label among its neighbours and then follows that label's own
    label, so long chains shrink by halves.  Stars around a hub are reduced
    before they are shuffled.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(
        F.min(F.least("a", "b")).alias("label")), "labels")
    while True:
        seen = (both.join(labels, both["b"] == labels["node"])
                .groupBy("a").agg(F.min("label").alias("seen")))
        nearer = labels.join(seen, labels["node"] == seen["a"]).select(
            "node", F.col("label").alias("old"), F.least("label", "seen").alias("next"))
        hop = labels.select(F.col("node").alias("next"), F.col("label").alias("hop"))
        moved = materialize(nearer.join(hop, "next", "left").select(
            "node", F.least("next", F.coalesce("hop", "next")).alias("label"), "old"), "labels")
        labels = moved.select("node", "label")
        if moved.where("label <> old").isEmpty():
            return labels
