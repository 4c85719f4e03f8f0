"""Connected components of a graph too large for one machine, and joins that know the size of their small side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: So many keys go to every task; more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000


def sized(keys: DataFrame) -> DataFrame:
    """``keys``, a small table of numbers or one that may have grown, marked for broadcast if it is small."""
    return F.broadcast(keys) if keys.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS else keys


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for nodes of ``links`` (``a``, ``b``) but
    those smallest ones.

    Large and small stars in turn hang every node on the smallest neighbour known. Minima are aggregated and joined
    back, so a node may have any number of links.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while (now := tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        hung = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = hung.where("a != b").distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
