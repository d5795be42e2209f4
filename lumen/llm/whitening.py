"""Whitening of vectors by principal components that are found with exact arithmetic.

Vectors of whole numbers have a whole-number scatter matrix. Its characteristic
polynomial is computed modulo many primes, one small job row each, by reduction
to Hessenberg form, and put together by Chinese remaindering. All roots of that
polynomial are real, so the sign changes of its shifted coefficients count the
roots above any number exactly, and bisection finds each variance to as many
digits as asked for. Components follow by inverse iteration with the same
precision, so close variances are still told apart.

The driver only holds values whose number depends on the vectors' length, never
on the number of rows.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.llm.vectors import matrix, whole_vectors
from lumen.session import cut_lineage

#: Products of two residues, summed over a row, stay below 2**63.
PRIMES_BELOW = 1 << 26
#: Binary digits of the largest variance; smaller ones are found to the same absolute precision.
PRECISION = 192
#: Numbers are split here so that sums of their products are exact in double precision.
SPLIT = 1 << 14


# ---------------------------------------------------------------- exact sums

def exact_scatter(vectors: DataFrame, width: int) -> tuple[int, list[int], np.ndarray]:
    """Row count, sums and the matrix of summed products ``x_i * x_j``, as Python integers."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros(width, np.int64)
        products = np.zeros((3, width, width), np.int64)
        for batch in batches:
            x = matrix(batch, width)
            high, low = np.divmod(x, SPLIT)
            h, l = high.astype(float), low.astype(float)
            n, sums = n + len(x), sums + x.sum(axis=0)
            products += np.array([h.T @ h, h.T @ l, l.T @ l]).astype(np.int64)
        if n:
            hh, hl, ll = (p.astype(object) for p in products)
            total = hh * SPLIT ** 2 + (hl + hl.T) * SPLIT + ll
            i, j = np.triu_indices(width)
            cells = [(-1, -1, n), *((-1, k, v) for k, v in enumerate(sums.tolist())), *zip(i.tolist(), j.tolist(), total[i, j])]
            rows, columns, values = zip(*cells)
            yield pa.RecordBatch.from_pydict({"i": rows, "j": columns, "value": pa.array([Decimal(v) for v in values], pa.decimal128(38, 0))})

    cells = vectors.select("x").mapInArrow(partial, "i long, j long, value decimal(38,0)").groupBy("i", "j").agg(F.sum("value").alias("value"))
    found = {(r["i"], r["j"]): int(r["value"]) for r in cells.collect()}  # about width**2 / 2 rows
    products = np.array([[found.get((min(i, j), max(i, j)), 0) for j in range(width)] for i in range(width)], object)
    return found.get((-1, -1), 0), [found.get((-1, j), 0) for j in range(width)], products


# ---------------------------------------------------------------- characteristic polynomial

def primes_below(limit: int, least_bits: int) -> list[int]:
    """The largest primes below ``limit`` whose product has more than ``least_bits`` bits."""
    small = [p for p in range(2, math.isqrt(limit) + 1) if all(p % q for q in range(2, math.isqrt(p) + 1))]
    found, bits, candidate = [], 0.0, limit
    while bits <= least_bits:
        candidate -= 1
        if all(candidate % p for p in small):
            found.append(candidate)
            bits += math.log2(candidate)
    return found


def polynomial_modulo(a: np.ndarray, p: int) -> list[int]:
    """Coefficients of ``det(t - a)`` modulo ``p``, the highest first, from the matrix in Hessenberg form."""
    a, d = a.copy() % p, len(a)
    for k in range(d - 2):
        pivots = np.flatnonzero(a[k + 1:, k])
        if not len(pivots):
            continue
        at = k + 1 + pivots[0]
        a[[k + 1, at]] = a[[at, k + 1]]
        a[:, [k + 1, at]] = a[:, [at, k + 1]]
        factors = a[k + 2:, k] * pow(int(a[k + 1, k]), -1, p) % p
        a[k + 2:] = (a[k + 2:] - factors[:, None] * a[k + 1]) % p
        a[:, k + 1] = (a[:, k + 1] + a[:, k + 2:] @ factors) % p
    # leading[k] is the polynomial of the upper left k x k block, the lowest coefficient first
    leading = np.zeros((d + 1, d + 1), np.int64)
    leading[0, 0] = 1
    for k in range(1, d + 1):
        weights, below = np.zeros(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            weights[i] = int(a[i, k - 1]) * below % p
            below = below * int(a[i, i - 1]) % p if i else 0
        leading[k, 1:] = leading[k - 1, :-1]
        leading[k] = (leading[k] - weights @ leading[:k]) % p
    return leading[d, ::-1].tolist()


def characteristic_polynomial(spark: SparkSession, a: np.ndarray) -> list[int]:
    """Exact coefficients of ``det(t - a)``, the highest first, for a symmetric matrix without negative eigenvalues."""
    d, trace = len(a), int(np.trace(a))
    # by Maclaurin's inequality no coefficient exceeds that of d equal roots
    bits = max(math.log2(math.comb(d, k)) + k * max(0.0, math.log2(max(trace, 1)) - math.log2(d)) for k in range(d + 1)) + 2

    def residues(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            primes = frame["prime"].tolist()
            yield pd.DataFrame({"prime": primes, "residues": [polynomial_modulo((a % p).astype(np.int64), p) for p in primes]})

    primes = primes_below(PRIMES_BELOW, bits)
    rows = spark.createDataFrame([(p,) for p in primes], "prime long").mapInPandas(residues, "prime long, residues array<long>").collect()
    whole = math.prod(primes)
    shares = [whole // r["prime"] * pow(whole // r["prime"], -1, r["prime"]) for r in rows]
    values = [sum(r["residues"][k] * s for r, s in zip(rows, shares)) % whole for k in range(d + 1)]
    return [v - whole if 2 * v > whole else v for v in values]


# ---------------------------------------------------------------- roots and components

def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots exceed ``at``, each as often as it occurs; all roots must be real."""
    shifted = list(polynomial)
    for end in range(len(shifted), 1, -1):
        for k in range(1, end):
            shifted[k] += at * shifted[k - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], top: int, count: int) -> list[int]:
    """The ``count`` largest positive roots, falling, rounded up to whole numbers; none exceeds ``top``."""
    def value(at: int) -> int:
        total = 0
        for c in polynomial:
            total = total * at + c
        return total

    known, found = {0: roots_above(polynomial, 0), top: 0}, []
    for i in range(1, min(count, known[0]) + 1):
        low = max(at for at, above in known.items() if above >= i)
        high = min(at for at, above in known.items() if above < i)
        while high - low > 1 and known[low] - known[high] > 1:
            middle = (low + high) // 2
            known[middle] = roots_above(polynomial, middle)
            low, high = (middle, high) if known[middle] >= i else (low, middle)
        # a root on its own is where the sign changes
        after = value(high) > 0
        low = high - 1 if value(high) == 0 else low
        while high - low > 1:
            middle = (low + high) // 2
            at_middle = value(middle)
            low, high = (low, middle) if at_middle == 0 or (at_middle > 0) == after else (middle, high)
        found.append(high)
    return found


def null_vector(a: np.ndarray, start: list[int]) -> np.ndarray:
    """A step of inverse iteration: the solution of ``a z = start`` for a nearly singular ``a``, scaled to length 1."""
    d, bits = len(a), max(int(abs(v)).bit_length() for v in a.ravel())
    rows = np.column_stack([a, np.array([s << (2 * bits) for s in start], object)])
    for k in range(d):
        at = max(range(k, d), key=lambda i: abs(rows[i, k]))
        rows[[k, at]] = rows[[at, k]]
        rows[k, k] = rows[k, k] or 1
        factors = (rows[k + 1:, k] << bits) // rows[k, k]
        rows[k + 1:, k:] -= (factors[:, None] * rows[k, k:]) >> bits
    z = np.zeros(d, object)
    for k in range(d - 1, -1, -1):
        z[k] = ((rows[k, d] << bits) - (rows[k, k + 1:d] * z[k + 1:]).sum()) // rows[k, k]
    largest = max(abs(v) for v in z)
    unit = np.array([float((int(v) << 80) // largest) for v in z])
    return unit / np.linalg.norm(unit)


def components(a: np.ndarray, roots: list[int], shift: int) -> np.ndarray:
    """Orthonormal eigenvectors of ``a``, one row for each root, which is given times ``2**shift``."""
    draw, found = random.Random(0), np.zeros((len(roots), len(a)))
    for i, root in enumerate(roots):
        z = null_vector(a * (1 << shift) - np.diag(np.array([root] * len(a), object)), [draw.randrange(1, 1 << 20) for _ in a])
        for _ in range(2):
            # only components of the same variance are not orthogonal yet
            z = z - found[:i].T @ (found[:i] @ z)
            z /= np.linalg.norm(z)
        found[i] = z
    return found


# ---------------------------------------------------------------- whitening

@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors, their sums, and for each component its variance, its share of the total, and its unit vector."""
    n: int
    sums: list[int]
    variances: np.ndarray
    explained: np.ndarray
    axes: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        """The rows' coordinates on the components, each in standard deviations from the mean."""
        whole, part = [s // self.n for s in self.sums], [s % self.n for s in self.sums]
        centred = (x - np.array(whole, np.int64)) - np.array(part, float) / self.n
        return centred @ self.axes.T / np.sqrt(self.variances)

    def deviation(self, x: np.ndarray) -> list[int]:
        """For each row the exact sum of ``(n * x - sums) ** 2``."""
        most = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums), default=0)
        kind = np.int64 if most ** 2 * max(x.shape[1], 1) < 2 ** 63 else object
        apart = x.astype(kind) * self.n - np.array(self.sums, kind)
        return (apart * apart).sum(axis=1).tolist()


def fit_whitening(distinct: DataFrame, width: int, count: int = 16) -> Whitening:
    """The whitening of stored, distinct vectors ``x`` by their ``count`` largest components of positive variance."""
    n, sums, products = exact_scatter(distinct, width)
    # n**2 times the covariance: centred exactly, so nothing is lost however far from zero the vectors lie
    scatter = products * n - np.outer(np.array(sums, object), np.array(sums, object))
    trace = int(np.trace(scatter)) if width else 0
    if not trace:
        return Whitening(n, sums, np.zeros(0), np.zeros(0), np.zeros((0, width)))
    shift = max(0, PRECISION - trace.bit_length())
    polynomial = [c << (k * shift) for k, c in enumerate(characteristic_polynomial(distinct.sparkSession, scatter))]
    roots = largest_roots(polynomial, trace << shift, count)
    exact = [r / (trace << shift) for r in roots]
    return Whitening(n, sums, np.array(exact) * (trace / n ** 2), np.array(exact), components(scatter, roots, shift))


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """The largest absolute entry of the whitened vectors' covariance minus the identity matrix."""
    k, width = len(model.variances), len(model.sums)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            y = model.apply(matrix(batch, width))
            total += np.vstack([y.sum(axis=0), y.T @ y])
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_pydict({"i": i.ravel(), "j": j.ravel(), "value": total.ravel()})

    total = np.zeros((k + 1, k))
    for r in distinct.select("x").mapInArrow(partial, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        total[r["i"], r["j"]] = r["value"]
    mean = total[0] / max(model.n, 1)
    return float(np.abs(total[1:] / max(model.n, 1) - np.outer(mean, mean) - np.eye(k)).max(initial=0.0))


def whiten_vectors(table: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding", scale: int = 64, offset: int = 0,
                   count: int = 16) -> tuple[DataFrame, Whitening, float]:
    """``vec_id, deviation, whitened`` for each usable vector, the fitted whitening, and its identity error.

    Components become ``floor(scale * c) + offset``. The fit counts each distinct vector
    once. ``whitened`` has up to ``count`` numbers; components without variance are
    left out, so a table with a single distinct vector gives empty arrays. Which
    vectors are usable, see ``whole_vectors``. An empty table gives an empty result.
    """
    vectors, width = whole_vectors(table, id_col, vec_col, scale)
    vectors = vectors.withColumn("x", F.transform("x", lambda v: v + offset))
    distinct = cut_lineage(vectors.select("x").distinct())
    model = fit_whitening(distinct, width, count)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch, width)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([Decimal(v) for v in model.deviation(x)], pa.decimal128(38, 0)),
                                              pa.array(list(model.apply(x)), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    key = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(whitened, f"vec_id {key}, deviation decimal(38,0), whitened array<double>"), model, identity_error(distinct, model)
