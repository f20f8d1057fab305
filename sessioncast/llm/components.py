"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessioncast.sources.tables import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every end of ``links`` (a, b).

    Each round points every id to the smallest label around it and then follows that pointer, so paths
    shorten by at least half. Rounds end when no label changes.
    """
    both = checkpointed(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = checkpointed(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("a"), F.min("b")).alias("component")))
    while True:
        around = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("least"))
        hooked = labels.join(around, labels["id"] == around["a"]).select("id", F.col("component").alias("old"), F.least("component", "least").alias("next"))
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("further"))
        moved = checkpointed(hooked.join(jump, "next").select("id", "old", F.least("next", "further").alias("component")))
        labels = moved.select("id", "component")
        if moved.where("component <> old").isEmpty():
            return labels
