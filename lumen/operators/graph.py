"""Graph operators over edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumen.session import cut_lineage


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every node with an edge to another node; the component is its smallest node.

    Each pass hangs the larger neighbours of every node onto the node's smallest
    neighbour, then the smaller ones. Paths shrink by a constant factor a pass, so
    even a long chain ends in a number of passes that grows with the logarithm of
    its length. It stops when a pass changes nothing. Every pass is written to the
    checkpoint folder, so a lost executor costs one pass at most.
    """
    def stored(high, low, pairs: DataFrame) -> DataFrame:
        return cut_lineage(pairs.select(F.greatest(high, low).alias("u"), F.least(high, low).alias("v")).where("u != v").distinct())

    def summary(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())

    pairs = stored(src, dst, edges)
    state = summary(pairs)
    while state[0]:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = cut_lineage(both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select("v", "low").unionByName(lowest.select(F.col("u").alias("v"), "low"))
        pairs = stored("v", "low", small)
        before, state = state, summary(pairs)
        if state == before:
            break
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
