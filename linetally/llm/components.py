"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``).

    ``component`` is the smallest node that can be reached.  Each round takes
    the least label among a node's neighbours and then the label of that
    label, so the distance covered doubles; minima are combined before each
    shuffle, and a node with very many links is an ordinary skewed join.
    """
    edges = stored(
        links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    )
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
        "node", F.least("node", "near").alias("component")
    ))
    while True:
        heard = (
            edges.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("heard"))
        )
        nearer = labels.join(heard, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "heard").alias("next")
        )
        leaders = labels.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        nearer = stored(
            nearer.join(leaders, "next").select(
                "node", "before", F.least("next", "beyond").alias("component")
            )
        )
        labels = nearer.select("node", "component")
        if nearer.where("before <> component").isEmpty():
            return labels
