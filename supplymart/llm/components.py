"""Connected components of a link table, as alternating star contractions in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplymart.session import shared_dir


def _pull(edges: DataFrame, near: DataFrame) -> DataFrame:
    """Hangs both ends of each ``(u, v)`` on the smallest node seen from ``u``.

    The smallest neighbour is aggregated first and joined back, so the links
    of a hub never have to meet in one task.
    """
    smallest = near.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    return edges.join(smallest, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a`` and ``b``).

    ``component`` is the smallest node reachable.  Each pass is written to the
    session's shared checkpoint folder, which cuts the lineage.  An empty link
    table gives an empty result; links of a node to itself are ignored.
    """
    shared_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _pull(both.where("v > u"), both).select(F.col("v").alias("u"), F.col("low").alias("v"))
        # A node without larger neighbours is reached from its own smallest one.
        large = large.where("u <> v").distinct()
        small = _pull(large, large)
        edges = (
            small.select(F.col("v").alias("u"), F.col("low").alias("v"))
            .union(small.select("u", F.col("low").alias("v")))
            .where("u <> v").distinct().checkpoint()
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
