import datetime as dt
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from lumen.ml import clusters
from lumen.ml import neighbors as nb
from lumen.plans import movies
from tests.helpers import duck


def _data(d):
    rows = duck(d).sql("SELECT vec_id, embedding, label FROM embeddings ORDER BY vec_id").fetchall()
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1] for r in rows], dtype=np.float64)
    y = np.array([r[2] for r in rows])
    return ids, x, y


def _brute_knn(d, k=5):
    ids, x, y = _data(d)
    q = ids % 5 == 0
    out = {}
    for i in np.where(q)[0]:
        dist = ((x[~q] - x[i]) ** 2).sum(1)
        tid = ids[~q]
        order = np.lexsort((tid, dist))[:k]
        labs = y[~q][order]
        vals, cnt = np.unique(labs, return_counts=True)
        best = vals[np.lexsort((vals, -cnt))][0]
        out[ids[i]] = (int(best), int(cnt[vals == best][0]), float(labs.mean()))
    return out


def apart_groups(spark, n=600, groups=12):
    """Made-up vectors in groups far from each other, with repeated vectors."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(groups, 8))[rng.integers(0, groups, n)] * 20 + rng.normal(size=(n, 8))
    x[n // 2::7] = x[0]
    return x, spark.createDataFrame([(i, v.tolist(), i % 3) for i, v in enumerate(x)], "vec_id long, vec array<double>, label int")


def test_vectors_visit_few_cells_and_miss_no_neighbour(spark):
    x, rows = apart_groups(spark)
    members, cells = nb.place_in_cells(rows.where("vec_id % 5 != 0"), 4, cell_rows=20)
    visits = nb.find_cells(rows.where("vec_id % 5 = 0"), cells)
    assert visits.selectExpr("avg(size(cells))").first()[0] < 0.5 * len(cells.pivots)
    found = nb.nearest(rows.where("vec_id % 5 = 0"), rows.where("vec_id % 5 != 0"), 4, block_rows=30, cell_rows=20)
    got = {(r.query_id, r["rank"]): r.train_id for r in found.collect()}
    train = np.flatnonzero(np.arange(len(x)) % 5)
    for q in range(0, len(x), 5):
        order = np.lexsort((train, ((x[train] - x[q]) ** 2).sum(1)))[:4]
        assert [got[q, i + 1] for i in range(4)] == train[order].tolist()


@pytest.mark.parametrize("eps", [0.0, 2.5, 30.0])
def test_density_clusters_over_many_cells(spark, eps):
    x, rows = apart_groups(spark, 300)
    got = {r.vec_id: (r.cluster, r.is_core) for r in nb.density_clusters(rows, eps, 3, block_rows=25, cell_rows=20).collect()}
    assert got == plain_clusters(range(len(x)), x, eps, 3)


def test_copies_of_a_vector_do_not_grow_with_the_table(spark):
    rows = apart_groups(spark)[1].drop("label")
    members, cells = nb.place_in_cells(rows, cell_rows=5)
    assert nb.find_cells(members, cells, 1e6).agg(F.max(F.size("cells"))).first()[0] <= 32


def test_small_vectors_are_compared_in_many_tasks(spark):
    rows = apart_groups(spark)[1].drop("label")
    members, cells = nb.place_in_cells(rows, cell_rows=20)

    def task(a, b):
        return pd.DataFrame({"task": [TaskContext.get().partitionId()], "pairs": [len(a) * len(b)]})

    met = nb.cell_join(nb.find_cells(members, cells, 1e6), members, task, "task long, pairs long", block_rows=100)
    count, pairs = met.agg(F.count_distinct("task"), F.sum("pairs")).first()
    assert count > 50 and pairs == 600 * 600


def test_neighbours_without_vectors(spark):
    x, rows = apart_groups(spark, 10)
    assert nb.nearest(rows, rows.where("false"), 3).count() == 0
    assert nb.nearest(rows.where("false"), rows, 3).count() == 0
    assert nb.nearest(rows, rows.where("vec_id < 2"), 3).count() == 20
    assert nb.density_clusters(rows.where("false")).count() == 0


def test_density_clusters_small_case(spark):
    # made-up 2-d points: two dense groups, one border point and one isolated point
    pts = [(1, [0.0, 0.0]), (2, [0.5, 0.0]), (3, [10.0, 10.0]), (4, [10.4, 10.0]), (5, [11.1, 10.0]), (6, [50.0, 50.0])]
    df = spark.createDataFrame(pts, "vec_id long, vec array<double>")
    got = {r.vec_id: (r.cluster, r.is_core) for r in nb.density_clusters(df, eps=0.8, min_samples=2, block_rows=2).collect()}
    assert got == {1: (0, True), 2: (0, True), 3: (1, True), 4: (1, True), 5: (1, True), 6: (-1, False)}
    got3 = {r.vec_id: (r.cluster, r.is_core) for r in nb.density_clusters(df, eps=0.8, min_samples=3, block_rows=2).collect()}
    assert got3 == {1: (-1, False), 2: (-1, False), 3: (0, False), 4: (0, True), 5: (0, False), 6: (-1, False)}


def plain_clusters(ids, x, eps, least):
    """DBSCAN by its definition: core vectors, their connected groups, then the vectors near them."""
    near = ((x[:, None] - x[None]) ** 2).sum(2) <= eps * eps
    core, found = near.sum(1) >= least, {}
    for start in np.flatnonzero(core):
        if start not in found:
            number, todo = len(set(found.values())), [start]
            while todo:
                i = todo.pop()
                if i not in found:
                    found[i] = number
                    todo += np.flatnonzero(near[i] & core).tolist()
    for i in np.flatnonzero(~core):
        reached = [found[j] for j in np.flatnonzero(near[i] & core)]
        if reached:
            found[i] = min(reached)
    return {int(v): (found.get(i, -1), bool(core[i])) for i, v in enumerate(ids)}


def test_recommender(spark, mid_dir):
    out = movies.movie_recommender(spark, mid_dir)
    rows = out.collect()
    assert rows and all(np.isfinite(r.prediction) for r in rows)
    rmse = float(np.sqrt(np.mean([(r.rating - r.prediction) ** 2 for r in rows])))
    assert rmse <= 2.0


@pytest.mark.parametrize("job", [movies.movie_recommender, movies.movie_top_picks])
def test_recommender_accepts_ids_beyond_32_bits(spark, tmp_path, job):
    far = 10 ** 12
    rows = [(far + u, far * m, float(1 + (u * m) % 5), dt.datetime(2020, 1, 1)) for u in range(20) for m in range(1, 31) if (u + m) % 3]
    spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at timestamp").write.parquet(f"{tmp_path}/movie_ratings.parquet")
    spark.createDataFrame([(far, "One (2001)")], "movie_id long, title string").write.parquet(f"{tmp_path}/movies.parquet")
    got = job(spark, str(tmp_path)).collect()
    rated = {(u, m) for u, m, _, _ in rows}
    assert got and all(np.isfinite(r.prediction) and ((r.user_id, r.movie_id) in rated) == (job is movies.movie_recommender) for r in got)
    assert {r.title for r in got if r.movie_id == far} <= {"One (2001)"}


def test_slow_clusters_are_fitted_once(spark, monkeypatch):
    fits = []

    class Slow(clusters.KMeans):
        """Says that it needed 400 steps, or as many as it may take."""

        def fit(self, rows):
            model = super().fit(rows)
            fits.append(min(400, self.getMaxIter()))
            return SimpleNamespace(summary=SimpleNamespace(numIter=fits[-1]), transform=model.transform, clusterCenters=model.clusterCenters)

    monkeypatch.setattr(clusters, "KMeans", Slow)
    rows = spark.range(20).select(F.array(F.col("id").cast("double")).alias("vec")).select(array_to_vector("vec").alias("features"))
    assert clusters.settled_clusters(rows, 2)[0].count() == 20
    assert fits == [400]
