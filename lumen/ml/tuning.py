"""Model selection: k-fold scores, grid searches, validation curves and split sensitivity.

Each routine takes a ``make(params)`` function returning an unfitted Spark
estimator (or pipeline) and a ``score(model, rows)`` function returning a
number, so any Spark ML model and any metric from ``lumen.ml.evaluation``
can be tuned. Every fit is a distributed Spark job; only parameters and
scores reach the driver. Folds and splits come from row hashes, so they are
repeatable and independent of partitioning.
"""

from __future__ import annotations

import statistics
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumen.ml.features import stratified_folds, train_test

Make = Callable[[object], object]
Score = Callable[[object, DataFrame], float]

# Independent fits are submitted from a few driver threads at once; Spark runs their jobs
# concurrently, which keeps executors busy when each single fit is small.
PARALLEL_FITS = 4


def fit_cached(estimator: Estimator, rows: DataFrame) -> Model:
    """Fit on ``rows``, which stay in memory only while the stages and iterations of the fit read them."""
    rows = rows.cache()
    try:
        return estimator.fit(rows)
    finally:
        rows.unpersist()


def run_concurrently(tasks: Sequence[Callable[[], object]], parallelism: int = PARALLEL_FITS) -> list:
    """Run independent Spark actions from a few driver threads; results keep the task order."""
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda t: t(), tasks))


def cross_val_scores(df: DataFrame, label: str, make: Make, params, score: Score, folds: int = 2,
                     key: Sequence[str] | None = None) -> list[float]:
    """One score per fold; folds are stratified by the label."""
    f = stratified_folds(df, label, folds, key).cache()
    out = run_concurrently([(lambda k=k: float(score(make(params).fit(f.where(F.col("fold") != k)), f.where(F.col("fold") == k))))
                     for k in range(folds)])
    f.unpersist()
    return out


def grid_search_cv(df: DataFrame, label: str, grid: Sequence, make: Make, score: Score, folds: int = 2,
                   key: Sequence[str] | None = None) -> tuple[list[tuple[object, float]], object]:
    """Mean k-fold score of every grid point and the best point (ties go to the earliest listed)."""
    f = stratified_folds(df, label, folds, key).cache()
    tasks = [(lambda p=params, k=k: float(score(make(p).fit(f.where(F.col("fold") != k)), f.where(F.col("fold") == k))))
             for params in grid for k in range(folds)]
    scores = run_concurrently(tasks)
    means = [(params, sum(scores[i * folds:(i + 1) * folds]) / folds) for i, params in enumerate(grid)]
    f.unpersist()
    best = max(range(len(means)), key=lambda i: (means[i][1], -i))
    return means, means[best][0]


def grid_search_holdout(train: DataFrame, grid: Sequence, make: Make, score: Score, ratio: float = 0.8,
                        key: Sequence[str] | None = None, seed: int = 11) -> tuple[list[tuple[object, float]], object]:
    """Score of every grid point on one repeatable validation split of the training rows."""
    fit_rows, valid = train_test(train, ratio, key, seed=seed)
    fit_rows = fit_rows.cache()
    scores = run_concurrently([(lambda p=params: float(score(make(p).fit(fit_rows), valid))) for params in grid])
    results = list(zip(grid, scores))
    fit_rows.unpersist()
    best = max(range(len(results)), key=lambda i: (results[i][1], -i))
    return results, results[best][0]


def validation_curve(df: DataFrame, label: str, values: Sequence, make: Make, score: Score, folds: int = 3,
                     key: Sequence[str] | None = None) -> list[tuple[object, float, float, float, float]]:
    """Mean and sample deviation of train and test scores over stratified folds, per parameter value."""
    f = stratified_folds(df, label, folds, key).cache()
    values = list(values)

    def one(v, k):
        fit_on, held = f.where(F.col("fold") != k), f.where(F.col("fold") == k)
        model = make(v).fit(fit_on)
        return float(score(model, fit_on)), float(score(model, held))

    pairs = run_concurrently([(lambda v=v, k=k: one(v, k)) for v in values for k in range(folds)])
    rows = []
    for i, v in enumerate(values):
        tr = [p[0] for p in pairs[i * folds:(i + 1) * folds]]
        te = [p[1] for p in pairs[i * folds:(i + 1) * folds]]
        rows.append((v, statistics.mean(tr), statistics.stdev(tr), statistics.mean(te), statistics.stdev(te)))
    f.unpersist()
    return rows


def split_sensitivity(df: DataFrame, fractions: Sequence[float], repeats: int, make: Make, params, score: Score,
                      key: Sequence[str] | None = None, seed: int = 100) -> list[tuple[float, float, float]]:
    """Mean and sample deviation of the test score by training fraction over repeated seeded splits."""
    data = df.cache()

    def one(frac, r):
        tr, te = train_test(data, frac, key, seed=seed + r)
        return float(score(make(params).fit(tr), te))

    fractions = list(fractions)
    scores = run_concurrently([(lambda fr=fr, r=r: one(fr, r)) for fr in fractions for r in range(repeats)])
    rows = [(float(fr), statistics.mean(scores[i * repeats:(i + 1) * repeats]),
             statistics.stdev(scores[i * repeats:(i + 1) * repeats])) for i, fr in enumerate(fractions)]
    data.unpersist()
    return rows
