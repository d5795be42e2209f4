"""Whole-number vectors: the common input of the operators on embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Larger components count as this, so that sums of squares stay exact in 64 bits.
LARGEST = 2.0 ** 18


def whole_vectors(table: DataFrame, id_col: str, vec_col: str, scale: int, others: list[Column] | None = None) -> tuple[DataFrame, int]:
    """Rows ``vec_id, *others, x`` with ``x = floor(scale * component)``, and the vectors' common length.

    Rows whose vector is NULL or empty, or holds a NULL, NaN or infinite
    component, are left out. So are vectors of another length than that of the
    smallest id, because they lie in another space. Without any vector the length is 0.
    """
    vec = F.transform(table[vec_col], lambda c: c.cast("double"))
    finite = F.forall(vec, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    near = F.transform(vec, lambda c: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), c)) * scale).cast("int"))
    found = table.where(finite & (F.size(vec) > 0)).select(table[id_col].alias("vec_id"), *(others or []), near.alias("x"))
    first = found.select("vec_id", F.size("x").alias("width")).orderBy("vec_id", "width").first()
    width = first["width"] if first else 0
    return found.where(F.size("x") == width), width


def matrix(batch: pa.RecordBatch, width: int, column: str = "x") -> np.ndarray:
    """An Arrow column of equally long lists as one matrix of 64-bit integers."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)
