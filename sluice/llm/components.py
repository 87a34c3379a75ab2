"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.checkpoints import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node in the links (``a``, ``b``).

    Alternates two steps until nothing changes: every neighbour above a node is
    linked to that node's smallest neighbour, then all neighbours below a node
    are linked to the smallest of them.  Each component ends as a star around
    its smallest node after about log² n rounds, few in practice.  Links of a
    node to itself are ignored; nodes without links are not returned.

    Every round is a checkpoint, and the minima are aggregated before they are
    joined back, so that adaptive execution can split a node with many links.
    """
    links = cut_lineage(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(links)
    while state[0]:
        both_ways = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = cut_lineage(both_ways.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("least")).filter("least < b"))
        links = cut_lineage(links.join(nearest, "b", "left").select("a", F.coalesce("least", "b").alias("b")).distinct())
        lowest = cut_lineage(links.groupBy("a").agg(F.min("b").alias("least")))
        below = links.join(lowest, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = cut_lineage(lowest.select("a", F.col("least").alias("b")).union(below).distinct())
        before, state = state, _state(links)
        if before == state:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def _state(links: DataFrame) -> tuple[int, int | None]:
    """Number and combined hash of the links, equal only when a round changed nothing."""
    row = links.agg(F.count("*").alias("links"), F.bit_xor(F.xxhash64("a", "b")).alias("hash")).first()
    return row.links, row.hash
