"""Compression of vectors to one byte per part, with whole-number codebooks.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry of that part's codebook. Components are whole numbers with few
distinct values, so each dimension of a batch gets a dictionary of its values,
and the squared difference of every value to every entry is tabulated once. The
distance of a part is then a sum of looked-up table rows. All arithmetic is on
integers, so results do not depend on how the rows are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumen.llm.vectors import matrix, whole_vectors
from lumen.operators.joins import attach_group_stats
from lumen.session import cut_lineage


def nearest_entries(x: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and part, the number of the nearest entry (ties: the lowest) and the squared distance to it.

    ``books`` has the axes part, entry and position within the part.
    """
    parts, entries, width = books.shape
    codes, distances = np.empty((len(x), parts), np.uint8), np.empty((len(x), parts), np.int64)
    for part in range(parts):
        total = np.zeros((len(x), entries), np.int64)
        for at in range(width):
            values, places = np.unique(x[:, part * width + at], return_inverse=True)
            table = (values[:, None] - books[part, :, at]) ** 2
            total += table[places]
        codes[:, part] = total.argmin(axis=1)
        distances[:, part] = total.min(axis=1)
    return codes, distances


def refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them. Unused entries stay."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, totals = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            x = matrix(batch, parts * width)
            codes, _ = nearest_entries(x, books)
            for part in range(parts):
                rows[part] += np.bincount(codes[:, part], minlength=entries)
                for at in range(width):
                    # exact in double precision: a batch's sum stays far below 2**53
                    totals[part, :, at] += np.bincount(codes[:, part], x[:, part * width + at], entries).astype(np.int64)
        part, entry = np.nonzero(rows)
        for at in range(width):
            yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "at": np.full(len(part), at), "total": totals[part, entry, at],
                                              "n": rows[part, entry]})

    partial = vectors.select("x").mapInArrow(sums, "part long, entry long, at long, total long, n long")
    new = books.copy()
    # at most one row per number in the codebooks
    for r in partial.groupBy("part", "entry", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        new[r["part"], r["entry"], r["at"]] = r["total"] // r["n"]
    return new


def compress_vectors(table: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding", label_col: str = "label", scale: int = 256,
                     parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` for each usable vector, and the codebooks.

    ``code`` is binary with one byte per part, and ``error`` the squared distance
    to the vector that it stands for, in steps of ``1 / scale``. The codebooks start from
    the vectors with the smallest ids; with fewer than ``entries`` vectors they are
    shorter. Which vectors are usable, see ``whole_vectors``. Repeated rows are
    coded once each. An empty table gives an empty result.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte, so a codebook has 1 to 256 entries")
    vectors, width = whole_vectors(table, id_col, vec_col, scale, [table[label_col].alias("label")])
    if width % parts:
        raise ValueError(f"vectors of length {width} cannot be cut into {parts} equal parts")
    vectors = cut_lineage(vectors)
    start = vectors.select("vec_id", "x").orderBy("vec_id", "x").limit(entries).collect()
    books = np.array([r["x"] for r in start], np.int64).reshape(len(start), parts, width // parts).transpose(1, 0, 2)
    for _ in range(rounds if start else 0):
        books = refined(vectors, books)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, distances = nearest_entries(matrix(batch, width), books)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes() for c in codes], pa.binary()),
                                              pa.array(distances.sum(axis=1))], ["vec_id", "label", "code", "error"])

    types = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.mapInArrow(coded, f"vec_id {types['vec_id']}, label {types['label']}, code binary, error long"), books


def restored(codes: np.ndarray, books: np.ndarray, scale: int = 256) -> np.ndarray:
    """The vectors that rows of codes stand for, each component in the middle of its step."""
    return (books[np.arange(books.shape[0]), codes].reshape(len(codes), -1) + 0.5) / scale


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 (lowercase hex) of all entries' decimal components by part, entry and position, comma-joined."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_error(coded: DataFrame) -> DataFrame:
    """Add ``label_error``, the error summed over all rows of the same label; rows without a label are one group."""
    return attach_group_stats(cut_lineage(coded), ["label"], [F.sum("error").alias("label_error")])
