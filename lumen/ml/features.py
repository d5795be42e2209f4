"""Feature preparation: repeatable splits, folds, assembly and encoders.

Splits and folds are derived from a hash of the row's key (or of all its
values), so the assignment does not depend on partitioning or reruns, unlike
``randomSplit``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumen.operators.windows import add_row_index

BUCKETS = 10_000


def hash_bucket(cols: Sequence[str], seed: int = 42) -> Column:
    """A bucket in [0, 10000) from a hash of the given columns and a seed."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols], F.lit(seed)), F.lit(BUCKETS))


def split_rows(df: DataFrame, train_share: float, key: Sequence[str] | None = None, seed: int = 42,
               col: str = "set") -> DataFrame:
    """Label each row 'train' or 'test' by a hash of its key columns (all columns by default)."""
    b = hash_bucket(list(key or df.columns), seed)
    return df.withColumn(col, F.when(b < int(round(train_share * BUCKETS)), F.lit("train")).otherwise(F.lit("test")))


def train_test(df: DataFrame, train_share: float, key: Sequence[str] | None = None, seed: int = 42):
    s = split_rows(df, train_share, key, seed, "_set")
    return s.where("_set = 'train'").drop("_set"), s.where("_set = 'test'").drop("_set")


def stratified_folds(df: DataFrame, label: str, k: int, key: Sequence[str] | None = None, seed: int = 7,
                     col: str = "fold") -> DataFrame:
    """Exactly stratified folds: rows ordered by (label, hash) take folds round-robin.

    The row index is computed with range partitioning and per-partition
    offsets, so no single task numbers all rows of a label.
    """
    h = hash_bucket(list(key or df.columns), seed)
    ordered = add_row_index(df.withColumn("_h", h).withColumn("_x", F.xxhash64(*[F.col(c) for c in (key or df.columns)])),
                            [F.col(label), F.col("_h"), F.col("_x")], "_i")
    return ordered.withColumn(col, (F.col("_i") % k).cast("int")).drop("_h", "_x", "_i")


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(df)


def array_features(df: DataFrame, col: str, out: str = "features") -> DataFrame:
    """Array of numbers to an ML vector (doubles)."""
    return df.withColumn(out, array_to_vector(F.transform(F.col(col), lambda x: x.cast("double"))))


def index_and_one_hot(col: str, drop_last: bool = False, handle_invalid: str = "error"):
    """Stages that index a category by descending frequency and expand it to one indicator per level."""
    return [StringIndexer(inputCol=col, outputCol=f"{col}_idx", stringOrderType="frequencyDesc", handleInvalid=handle_invalid),
            OneHotEncoder(inputCols=[f"{col}_idx"], outputCols=[f"{col}_vec"], dropLast=drop_last, handleInvalid=handle_invalid)]


def sample_rows(df: DataFrame, fraction: float, key: Sequence[str] | None = None, seed: int = 42) -> DataFrame:
    """A repeatable random subset: rows whose key hash falls below the fraction."""
    return df.where(hash_bucket(list(key or df.columns), seed) < int(round(fraction * BUCKETS)))


def standard_scale(df: DataFrame, col: str, out: str = "scaled") -> DataFrame:
    """Zero mean and unit (sample) variance per vector slot, fitted on ``df``."""
    from pyspark.ml.feature import StandardScaler
    return StandardScaler(inputCol=col, outputCol=out, withMean=True, withStd=True).fit(df).transform(df)


def minmax_scale(train: DataFrame, test: DataFrame, col: str, out: str = "scaled"):
    """Scale both frames to [0, 1] with the training range."""
    from pyspark.ml.feature import MinMaxScaler
    m = MinMaxScaler(inputCol=col, outputCol=out).fit(train)
    return m.transform(train), m.transform(test)


def index_strings(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Category to an index by descending frequency."""
    return StringIndexer(inputCol=col, outputCol=out or f"{col}_idx", stringOrderType="frequencyDesc",
                         handleInvalid="keep").fit(df).transform(df)


def index_vector(df: DataFrame, col: str, out: str = "indexed", max_categories: int = 20) -> DataFrame:
    """Mark vector slots with at most ``max_categories`` distinct values as categorical and re-index them."""
    from pyspark.ml.feature import VectorIndexer
    return VectorIndexer(inputCol=col, outputCol=out, maxCategories=max_categories, handleInvalid="keep").fit(df).transform(df)
