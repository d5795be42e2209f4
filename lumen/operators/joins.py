"""Join operators.

A side is broadcast only after its rows were counted (``small_side``). Beyond the
limit Spark joins by shuffling, and adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumen.session import cut_lineage

BROADCAST_ROW_LIMIT = 1_000_000


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a dimension for broadcast only after checking its row count against ``limit``."""
    return F.broadcast(df) if df.count() <= limit else df


def group_stats(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Aggregates per group, ready to be joined back on the detail rows.

    They are stored once, counted, and broadcast when they are few. The detail
    rows then stay where they are, however many of them share a key.
    """
    return small_side(cut_lineage(df.groupBy(*keys).agg(*aggs)))


def role_join(fact: DataFrame, dim: DataFrame, dim_key: str,
              roles: Mapping[str, tuple[str, str]], columns: Sequence[str]) -> DataFrame:
    """Join one dimension once per role.

    ``roles`` maps a prefix to ``(fact_key, how)``, e.g.
    ``{"origin": ("origin_airport_id", "left"), "dest": ("dest_airport_id", "inner")}``;
    dimension columns come out as ``<prefix>_<column>``.
    """
    out = fact
    for prefix, (fact_key, how) in roles.items():
        side = dim.select(F.col(dim_key).alias(f"_{prefix}_key"),
                          *[F.col(c).alias(f"{prefix}_{c}") for c in columns])
        out = out.join(side, out[fact_key] == side[f"_{prefix}_key"], how).drop(f"_{prefix}_key")
    return out


def attach_group_stats(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Put group aggregates back on every detail row; NULL keys form a group of their own."""
    stats = group_stats(df, keys, aggs)
    return df.join(stats, [df[k].eqNullSafe(stats[k]) for k in keys], "left").drop(*[stats[k] for k in keys])


def count_children(parent: DataFrame, child: DataFrame, on: str, name: str = "children",
                   distinct_col: str | None = None, distinct_name: str = "distinct") -> DataFrame:
    """Child count per parent row, zero included (children are pre-aggregated before the join)."""
    aggs = [F.count(F.lit(1)).alias(name)]
    if distinct_col:
        aggs.append(F.count_distinct(distinct_col).alias(distinct_name))
    counts = child.groupBy(on).agg(*aggs)
    out = parent.join(counts, on, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))
    if distinct_col:
        out = out.withColumn(distinct_name, F.coalesce(F.col(distinct_name), F.lit(0)))
    return out


def reconcile(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Every key of two sides that have one row a key. ``found`` tells where: 'both', 'left' or 'right'."""
    sides = [df.withColumn(mark, F.lit(True)) for df, mark in ((left, "_left"), (right, "_right"))]
    found = F.when(F.col("_left") & F.col("_right"), "both").when(F.col("_left"), "left").otherwise("right")
    return sides[0].join(sides[1], on, "full").withColumn("found", found).drop("_left", "_right")


def align_series(a: DataFrame, b: DataFrame, on: str) -> DataFrame:
    """Inner-align two series on a key and keep only rows complete on both sides."""
    return a.join(b, on, "inner").dropna()
