"""Window functions and time-series operators.

Every window over rows is partitioned. A global order (a running total, a row
index) splits the rows into ranges, and only one row per range is put in order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumen.session import cut_lineage


def _w(keys: Sequence[str], order_by: Sequence[Column | str]):
    return Window.partitionBy(*keys).orderBy(*order_by)


def moving_sum(df: DataFrame, keys: Sequence[str], order_by: Sequence, col: str,
               preceding: int = 1, out: str = "moving_sum") -> DataFrame:
    """Sum of the current row and ``preceding`` rows before it (the first row is itself)."""
    w = _w(keys, order_by).rowsBetween(-preceding, 0)
    return df.withColumn(out, F.sum(col).over(w))


def cumulative_sum(df: DataFrame, keys: Sequence[str], order_by: Sequence, col: str,
                   out: str = "running") -> DataFrame:
    w = _w(keys, order_by).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.sum(col).over(w))


def centered_average(df: DataFrame, keys: Sequence[str], order_by: Sequence, col: str,
                     n: int = 30, out: str = "centered_avg") -> DataFrame:
    """Zero-padded centred mean: sum over positions i - n//2 .. i + (n - n//2 - 1), divided by n."""
    before = n // 2
    after = n - before - 1
    w = _w(keys, order_by).rowsBetween(-before, after)
    return df.withColumn(out, F.sum(col).over(w) / F.lit(float(n)))


def difference(df: DataFrame, keys: Sequence[str], order_by: Sequence, col: str,
               out: str = "difference") -> DataFrame:
    return df.withColumn(out, F.col(col) - F.lag(col).over(_w(keys, order_by)))


def percent_change(df: DataFrame, keys: Sequence[str], order_by: Sequence, col: str,
                   out: str = "pct_change") -> DataFrame:
    """``value / previous - 1``; NULL for the first row or a zero previous value."""
    prev = F.lag(col).over(_w(keys, order_by))
    return df.withColumn(out, F.try_divide(F.col(col).cast("double"), prev.cast("double")) - F.lit(1.0))


def demean(df: DataFrame, keys: Sequence[str], col: str, out: str = "demeaned") -> DataFrame:
    """Value minus its group mean (group means computed by aggregate and joined back)."""
    means = df.groupBy(*keys).agg(F.avg(col).alias("_mean"))
    return df.join(means, list(keys), "left").withColumn(out, F.col(col) - F.col("_mean")).drop("_mean")


def running_totals(df: DataFrame, order_by: Sequence[Column], sums: Mapping[str, str]) -> DataFrame:
    """Running totals over the whole table: ``sums`` maps each new column to the column it adds up.

    ``order_by`` must order the rows totally. Rows are stored in ranges of that
    order, each range is summed on its own, and starts at the sum of those before it.
    """
    placed = cut_lineage(df.repartitionByRange(*order_by).withColumn("_part", F.spark_partition_id()))
    parts = placed.groupBy("_part").agg(*[F.sum(c).alias(out) for out, c in sums.items()])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_part", *[F.coalesce(F.sum(out).over(before), F.lit(0)).alias(f"_{out}") for out in sums])
    inside = Window.partitionBy("_part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    return placed.join(F.broadcast(starts), "_part").select(
        *df.columns, *[(F.sum(c).over(inside) + F.col(f"_{out}")).alias(out) for out, c in sums.items()])


def empirical_cdf(df: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """Cumulative share of rows at or below each distinct value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    c = running_totals(counts, [F.col(col)], {"_below": count_name})
    total = c.agg(F.max("_below")).first()[0]
    return c.select(col, count_name, (F.col("_below") / F.lit(total)).alias("share"))


def fill_missing_dates(df: DataFrame, keys: Sequence[str], date: str, value: str,
                       start=None, end=None, fill=0) -> DataFrame:
    """Reindex each key onto a full daily calendar; missing days get ``fill``.

    The calendar spans the overall earliest to latest date unless given (a
    one-row summary); each key's days are generated with ``explode``.
    """
    lo, hi = start, end
    if lo is None or hi is None:
        b = df.agg(F.min(date), F.max(date)).first()
        lo, hi = lo if lo is not None else b[0], hi if hi is not None else b[1]
    keys_df = df.select(*keys).distinct()
    days = F.sequence(F.lit(lo).cast("date"), F.lit(hi).cast("date"), F.expr("INTERVAL 1 DAY"))
    grid = keys_df.select(*keys, F.explode(days).alias(date))
    return (grid.join(df, [*keys, date], "left")
            .withColumn(value, F.coalesce(F.col(value), F.lit(fill))))


def add_row_index(df: DataFrame, order_by: Sequence, out: str = "row_index") -> DataFrame:
    """Zero-based position under a total order, computed without a single-partition window.

    Rows are range-partitioned by the order and written once with a row id that
    names the partition and the place in it. The sizes of the partitions come from
    that same copy, so the two can never disagree, whatever boundaries were drawn.
    """
    placed = cut_lineage(df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
                         .withColumn("_row", F.monotonically_increasing_id()))
    # the id holds the partition above bit 33 and counts the partition's rows below
    part = F.shiftright("_row", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    return (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(out, F.col("_before") + F.col("_row").bitwiseAND((1 << 33) - 1)).drop("_part", "_row", "_before"))
