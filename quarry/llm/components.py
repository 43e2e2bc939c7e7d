"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node, label``, from links ``a, b``.

    In each round a node takes the smallest label among its neighbours, then the label of
    that label, so the rounds needed grow with the logarithm of a chain's length. Nothing
    but the number of changed labels reaches the caller.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
    labels = stored(labels.select("node", F.least("node", "label").alias("label")))
    while True:
        seen = both.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node"))
        lower = labels.join(seen.agg(F.min("label").alias("near")), "node")
        lower = lower.select("node", F.col("label").alias("old"), F.least("label", "near").alias("via"))
        jumped = lower.join(labels.select(F.col("node").alias("via"), F.col("label").alias("next")), "via")
        moved = stored(jumped.select("node", F.least("via", "next").alias("label"), "old"))
        labels = moved.select("node", "label")
        if moved.filter("label <> old").isEmpty():
            return labels
