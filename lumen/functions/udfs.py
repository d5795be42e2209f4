"""Caller-supplied Python logic, run vectorised through Arrow.

These are the escape hatch for logic the built-in expressions cannot state.
Each runs on executors per Arrow batch (or per group), never per row on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def positive_probability(col: str | Column) -> Column:
    """Element 1 (the positive class) of a probability vector."""
    return vector_to_array(col)[1]


def apply_function(df: DataFrame, fn: Callable[[pd.Series], pd.Series], col: str, return_type: str,
                   out: str | None = None) -> DataFrame:
    """Apply a caller's vectorised function (Series to Series) to one column."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(out or col, udf(F.col(col)))


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Turn each batch of rows into any number of output rows."""
    def run(batches):
        for b in batches:
            yield fn(b)
    return df.mapInPandas(run, schema)


def group_transform(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run a caller's function once per group. Use it only when groups are bounded in size."""
    return df.groupBy(*keys).applyInPandas(fn, schema)
