"""Connected components of a table of links, as repeated joins and minimum aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deflator.storage import cut_lineage


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node of ``links``.

    ``links`` has columns ``a`` and ``b``; order and repeats do not matter, links of a node to
    itself are ignored. Every round hangs each node's larger neighbours, then its smaller ones,
    under its smallest neighbour, until every node hangs directly under the smallest of its
    component. The number of rounds grows with the logarithm of the longest path.
    """
    low, high = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    edges = cut_lineage(links.where("a != b").select(low, high).distinct(), name)
    seen = _digest(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.join(least, "a").where("b > a").select("b", "least").distinct()
        root = large.groupBy("b").agg(F.min("least").alias("root"))
        small = large.join(root, "b").select(
            F.col("root").alias("a"), F.explode(F.array("b", "least")).alias("b")).where("a != b").distinct()
        edges = cut_lineage(small, name)
        now = _digest(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        edges.select("a", "a").distinct())


def _digest(edges: DataFrame) -> tuple:
    """A value that is equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1000003)).first())
