"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); the component is its smallest node.

    Each round every node takes the smallest label among itself and its neighbours
    and then its label's label, so long chains shrink by half or more a round. The
    rounds read and write tables; a node with very many links is split over tasks by
    adaptive execution, since both sides of each join are plain tables.
    """
    links = stored(links.select("a", "b"), "given-links")
    nodes = links.select("a", F.col("a").alias("b"))
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.unionByName(nodes).unionByName(links.select(F.col("b").alias("a"), "b")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")), "labels")
    total = F.sum(F.col("component").cast("decimal(38,0)"))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b")
        near = stored(near.groupBy(F.col("a").alias("node")).agg(F.min("component").alias("component")), "labels")
        if near.agg(total).first() == labels.agg(total).first():
            return near
        next_labels = near.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = stored(near.join(next_labels, "component").select("node", F.col("next").alias("component")), "labels")
