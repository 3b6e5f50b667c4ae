"""Connected components of a link table that may hold far more links than one machine's memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.sources.store import checkpoint_dir


def component_labels(links: DataFrame) -> DataFrame:
    """One row ``(node, label)`` per linked node; nodes share a label when links connect them.

    ``links`` has two long columns ``a`` and ``b``. Every round points each node
    at its smallest neighbour and replaces the ends of the links by those
    neighbours. That merges every node but local minima, so the table at least
    halves per round, and stars collapse in two rounds. Minima are combined
    before the shuffle, so a hub with very many links is no burden on one task.
    """
    checkpoint_dir(links.sparkSession)
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    labels = None
    while not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hop = ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        hop = hop.select("node", F.least("node", "least").alias("label")).checkpoint()
        if labels is None:
            labels = hop
        else:
            onward = hop.select(F.col("node").alias("label"), F.col("label").alias("next"))
            labels = labels.join(onward, "label", "left").select("node", F.coalesce("next", "label").alias("label"))
            labels = labels.checkpoint()
        links = (
            links.join(hop.select(F.col("node").alias("a"), F.col("label").alias("x")), "a")
            .join(hop.select(F.col("node").alias("b"), F.col("label").alias("y")), "b")
            .filter("x <> y").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))
            .distinct().checkpoint()
        )
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return labels
