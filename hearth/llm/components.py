"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hook(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Move the far end ``v`` of every edge (u, v) from u to the smallest neighbour of u."""
    return edges.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).where("a != b")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``links`` (columns ``a`` and ``b``).

    Returns ``node`` and ``component`` of every node that is not the smallest of
    its own component; links with a null end do not count. Each round ties every node's larger
    neighbours, then its smaller ones, to the smallest node near it, until only
    stars are left; rounds grow with the logarithm of the longest chain. A
    node's smallest neighbour is found by an aggregation, so a node with very
    many links is no single task's work. Rounds are kept as checkpoints.
    """
    larger = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = links.where("a != b").select(*larger).distinct().checkpoint()
    before = None
    while True:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = _hook(both.where("v > u"), least).select(*larger).distinct().checkpoint()
        down = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        least = down.groupBy("u").agg(F.min("v").alias("m"))
        hooked = _hook(down, least).union(least.select("u", "m"))
        edges = hooked.select(*larger).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
