"""Group-relative scores: weighted rate impacts, z-scores, max-abs normalisation, experience.

All per-group statistics come from keyed aggregates joined back by the group
key. The normalising extreme of a z-score is derived from the group's min and
max of the raw value (a z-score is monotone in its input), so normalisation
needs no extra pass over the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumen.operators.joins import group_stats


def _z(x: Column, mean: Column, sd: Column) -> Column:
    return F.try_divide(x - mean, sd)


def weighted_rate_impact(df: DataFrame, group: str, specs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """``out = (rate - the group's unweighted mean rate) * volume`` for each ``out: (rate, volume)``."""
    means = group_stats(df, [group], [F.avg(rate).alias(f"_m_{out}") for out, (rate, _) in specs.items()])
    j = df.join(means, group)
    j = j.withColumns({out: (F.col(rate) - F.col(f"_m_{out}")) * F.col(vol) for out, (rate, vol) in specs.items()})
    return j.drop(*[f"_m_{out}" for out in specs])


def group_zscores(df: DataFrame, group: str, specs: Mapping[str, str], negate: Sequence[str] = (),
                  normalized_prefix: str | None = "n_") -> DataFrame:
    """Population z-scores within each group, optionally negated, and each z divided by the
    group's largest absolute z (giving [-1, 1]). A zero divisor gives NULL.

    ``specs`` maps output z columns (``z_x``) to input columns; normalised columns are named
    ``normalized_prefix`` + the part after ``z_``.
    """
    aggs = []
    for out, col in specs.items():
        aggs += [F.avg(col).alias(f"_m_{out}"), F.stddev_pop(col).alias(f"_s_{out}"),
                 F.min(col).alias(f"_lo_{out}"), F.max(col).alias(f"_hi_{out}")]
    j = df.join(group_stats(df, [group], aggs), group)
    zs, norm = {}, {}
    for out, col in specs.items():
        m, s = F.col(f"_m_{out}"), F.col(f"_s_{out}")
        z = _z(F.col(col), m, s)
        zs[out] = -z if out in negate else z
        if normalized_prefix is not None:
            extreme = F.greatest(F.abs(_z(F.col(f"_lo_{out}"), m, s)), F.abs(_z(F.col(f"_hi_{out}"), m, s)))
            norm[normalized_prefix + out.split("_", 1)[-1]] = F.try_divide(F.col(out), extreme)
    j = j.withColumns(zs)
    if norm:
        j = j.withColumns(norm)
    return j.drop(*[f"_{p}_{out}" for out in specs for p in ("m", "s", "lo", "hi")])


def column_total(cols: Sequence[str]) -> Column:
    """Sum of columns (NULL when any is NULL)."""
    total = F.col(cols[0])
    for c in cols[1:]:
        total = total + F.col(c)
    return total


def experience(df: DataFrame, entity: str, age: str, out: str = "exp") -> DataFrame:
    """Age minus the entity's smallest age (a keyed minimum joined back)."""
    youngest = df.groupBy(entity).agg(F.min(age).alias("_min_age"))
    j = df.join(youngest, df[entity].eqNullSafe(youngest[entity]), "left").drop(youngest[entity])
    return j.withColumn(out, (F.col(age) - F.col("_min_age")).cast("int")).drop("_min_age")
