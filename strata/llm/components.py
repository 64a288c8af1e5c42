"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import stage


def _to_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours of each node ``u`` to the least node next to it: its
    larger neighbours, or else itself and its smaller ones."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    tied = edges.join(least, "u")
    if larger:
        return tied.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
    moved = tied.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
    return moved.where("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node in ``edges`` (columns ``a`` and ``b``): ``node``
    and ``component``, the least node reachable.

    Every node in turn ties its larger, then its smaller neighbours to the
    least one it sees, until each component is a star around its least node.
    Nothing but a count and a checksum reaches the driver, and each pass is
    written to the shared checkpoint folder.
    """
    pairs = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        pairs = stage(_to_least(_to_least(both, larger=True), larger=False))
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    centres = pairs.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)
