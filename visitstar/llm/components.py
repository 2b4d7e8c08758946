"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitstar.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns ``a`` and ``b``, 64-bit integers).

    In each round every node points to its smallest neighbour or itself, and the
    links move on to what their ends point to.  Links inside one root vanish, so the
    graph shrinks by a constant factor a round; hubs of any degree are only ever
    aggregated, never gathered.  The graph and the labels stay distributed.
    """
    links = cut_lineage(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    labels = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(
            F.least(F.min("b"), F.first("a")).alias("next")))
        if labels is None:
            labels = step.select("node", F.col("next").alias("root"))
        else:
            moved = step.withColumnRenamed("node", "root")
            labels = cut_lineage(labels.join(moved, "root", "left").select(
                "node", F.coalesce("next", "root").alias("root")))
        for end in ("a", "b"):
            links = links.join(step.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("next", end)
        links = cut_lineage(links.where("a != b").select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
