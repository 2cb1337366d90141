"""Connected components of a large graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapvault.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node first hangs its larger
    neighbours, then its smaller ones, below its smallest neighbour.  Neighbourhoods are
    only ever reduced to a minimum and joined, so a node with very many links is no
    bottleneck.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, state(edges)
    while now != before:
        both = edges.unionAll(edges.select("b", "a"))
        large = both.where("b > a").join(smallest(both), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Every pair of ``large`` now points from the larger to the smaller node.
        low = smallest(large)
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(low)
        edges = stored(small.toDF("a", "b").where("a <> b").distinct(), "links")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
