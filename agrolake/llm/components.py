"""Connected components of a link table, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolake.llm.storage import WorkTables


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 40))).first())


def connected_components(links: DataFrame, work: WorkTables) -> DataFrame:
    """Every linked node with the smallest node it can reach: ``node``, ``component``.

    ``links`` has the long columns ``a`` and ``b``; direction, repeats and loops don't matter.
    Each round points all neighbours of a node at the smallest one, first the larger
    neighbours, then the smaller ones, until only stars are left. Rounds grow with the
    logarithm of the longest path. The smallest neighbours are written before they are joined
    back, so that both join sides can be split where a node has very many links.
    """
    edges = work.keep(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                      .distinct(), "links")
    before = _fingerprint(edges)
    while before[0]:
        both = edges.union(edges.select("v", "u"))
        smallest = work.keep(both.groupBy("u").agg(F.min("v").alias("m")), "smallest")
        larger = both.join(smallest, "u").where("v > u").select(
            F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        larger = work.keep(larger, "larger")
        smallest = work.keep(larger.groupBy("u").agg(F.min("v").alias("m")), "smallest")
        edges = larger.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = work.keep(edges.union(smallest).distinct(), "stars")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
