"""Sorting, top-k, slicing and set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, cols: Sequence[str], ascending: Sequence[bool] | None = None) -> DataFrame:
    asc = ascending or [True] * len(cols)
    return df.orderBy(*[F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last() for c, a in zip(cols, asc)])


def sort_by_category(df: DataFrame, col: str, order: Sequence[str]) -> DataFrame:
    """Sort in a caller-defined category order; unknown categories go last."""
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), F.col(col))
    return df.orderBy(F.when(pos == 0, F.lit(len(order) + 1)).otherwise(pos))


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first k rows under ``order_by`` with a 1-based rank.

    Planned as a bounded per-partition top-k followed by a merge of at most
    k rows per partition (``TakeOrderedAndProject``).
    """
    best = df.orderBy(*order_by).limit(k)
    if rank_col is None:
        return best
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int,
                    rank_col: str = "rank", dense: bool = False) -> DataFrame:
    """Up to k rows per group with a rank.

    Spark applies the rank limit on each partition before the shuffle
    (``WindowGroupLimit``), so a hot group sends at most k rows per partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    fn = F.rank() if dense else F.row_number()
    return df.withColumn(rank_col, fn.over(w).cast("int")).where(F.col(rank_col) <= k)


def slice_rows(df: DataFrame, order_by: Sequence[Column], start: int = 0, stop: int | None = None) -> DataFrame:
    """Rows ``start`` (inclusive) to ``stop`` (exclusive) under an explicit order."""
    out = df.orderBy(*order_by).offset(start)
    if stop is not None:
        out = out.limit(stop - start)
    return out


def union_all(*frames: DataFrame) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def union_distinct(*frames: DataFrame) -> DataFrame:
    return union_all(*frames).distinct()
