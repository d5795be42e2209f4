"""Exact neighbour search and density clustering on vector columns.

Vectors are grouped into cells around a bounded sample of pivots. The triangle
inequality tells from a vector's distances to the pivots which cells can hold a
neighbour, so a vector travels only to those, and the answer stays exact. A cell
with many vectors or visitors is cut into parts of bounded size, and each part of
the visitors meets each part of the members in one task, a strip of distances at a time.

A task returns only bounded results: the k nearest candidates of each visitor,
neighbour counts, or a spanning forest of the close pairs. All pairs are never
listed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumen.ml.products import largest_products
from lumen.operators.graph import connected_components
from lumen.operators.windows import add_row_index
from lumen.session import cut_lineage, discard

BLOCK_ROWS = 20_000
CELL_ROWS = 500
#: A vector travels once to each cell in reach, which is every cell where vectors have no groups.
MOST_CELLS = 32
#: Tasks in which visitors meet members.
MOST_TASKS = 2_000
STRIP_DISTANCES = 2_000_000
#: Rounding of distances, relative to the length of the vectors.
SLACK = 1e-6
#: Rounding of products of vectors, relative to their squared length.
ROUNDING = 1e-12


class Cells(NamedTuple):
    """Pivots, and how far from its pivot each cell's nearest members and its last member are."""

    pivots: np.ndarray
    nearest: np.ndarray
    radius: np.ndarray


def _matrix(col: pd.Series) -> np.ndarray:
    return np.array(col.tolist(), dtype=np.float64)


def _sq_dists(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    d = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2.0 * (a @ b.T)
    return np.maximum(d, 0.0)


def _strips(x: np.ndarray, y: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The squared distances of ``x`` to ``y`` in strips of bounded size, each with its first row."""
    rows = max(1, STRIP_DISTANCES // len(y))
    for start in range(0, len(x), rows):
        yield start, _sq_dists(x[start:start + rows], y)


def place_in_cells(members: DataFrame, k: int = 1, cell_rows: int = CELL_ROWS) -> tuple[DataFrame, Cells]:
    """``members`` (``vec_id, vec, ...``) with the ``cell`` of their nearest pivot, stored, and what is known of the cells."""
    wanted = min(MOST_CELLS, members.count() // cell_rows + 1)
    sample = members.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).select("vec").toPandas()
    if sample.empty:
        return members.withColumn("cell", F.lit(0)), Cells(np.empty((0, 0)), np.empty((0, k)), np.empty(0))
    pivots = _matrix(sample["vec"])

    def placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                d = _sq_dists(_matrix(frame["vec"]), pivots)
                yield frame.assign(cell=d.argmin(1).astype(np.int32), gap=np.sqrt(d.min(1)))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in members.schema)
    stored = cut_lineage(members.mapInPandas(placed, f"{fields}, cell int, gap double"))
    # gaps of similar size are counted together, so a cell has a bounded number of rows here
    steps = stored.groupBy("cell", F.ceil(8 * F.log2("gap")).alias("step")).agg(F.max("gap").alias("gap"), F.count(F.lit(1)).alias("n")).toPandas()
    nearest, radius = np.full((len(pivots), k), np.inf), np.full(len(pivots), -np.inf)
    for cell, rows in steps.sort_values("gap").groupby("cell"):
        first = np.repeat(rows["gap"].to_numpy(), np.minimum(rows["n"], k))[:k]
        nearest[cell, :len(first)] = first
        radius[cell] = rows["gap"].max()
    return stored.drop("gap"), Cells(pivots, nearest, radius)


def cells_in_reach(x: np.ndarray, cells: Cells, within: float | None = None) -> np.ndarray:
    """For each row of ``x``, which cells can hold a vector at most ``within`` away, or one of the k nearest vectors.

    A member at distance g from its pivot is at most d + g away, if the pivot is d away. The k-th smallest
    of these sums bounds the distance of the k-th neighbour.
    """
    d = np.sqrt(_sq_dists(x, cells.pivots))
    if within is None:
        k = cells.nearest.shape[1]
        sums = (d[:, :, None] + cells.nearest).reshape(len(x), -1)
        limit = np.partition(sums, k - 1, axis=1)[:, k - 1:k]
    else:
        limit = np.full((len(x), 1), within)
    limit = limit + SLACK * (np.linalg.norm(x, axis=1)[:, None] + np.linalg.norm(cells.pivots, axis=1).max() + cells.radius.max())
    home = d.argmin(1)
    apart = np.sqrt(_sq_dists(cells.pivots, cells.pivots))[home]
    # members of another cell lie beyond the plane halfway between its pivot and the nearest one
    beyond = d * d - d.min(1)[:, None] ** 2 <= 2 * apart * limit + SLACK * d * d
    return (d - cells.radius <= limit) & beyond


def find_cells(vectors: DataFrame, cells: Cells, within: float | None = None) -> DataFrame:
    """``vec_id, vec, cells``: the cells that each vector has to visit, stored."""
    def visiting(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 500):
                part = frame.iloc[start:start + 500]
                reach = cells_in_reach(_matrix(part["vec"]), cells, within)
                yield part.assign(cells=[np.flatnonzero(r).astype(np.int32) for r in reach])

    return cut_lineage(vectors.select("vec_id", "vec").mapInPandas(visiting, "vec_id long, vec array<double>, cells array<int>"))


def cell_join(visitors: DataFrame, members: DataFrame, fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
              schema: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Run ``fn`` once for each part of a cell's visitors with each part of its members."""
    visits = visitors.withColumn("cell", F.explode("cells")).drop("cells")

    def parts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias(name))

    # one row per cell
    known = parts(visits, "visitor_parts").join(parts(members, "member_parts"), "cell")
    counts = known.collect()
    sizes = F.broadcast(visitors.sparkSession.createDataFrame(counts, known.schema))
    # the work grows with the pairs and not with the bytes, so the number of tasks does too; twice as many spread more evenly
    tasks = min(MOST_TASKS, 2 * sum(c["visitor_parts"] * c["member_parts"] for c in counts) or 1)

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_parts"))
        rows = df.join(sizes, "cell").withColumn(own, part).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_parts") - 1)))
        # new aliases keep the two sides apart, as both contain the sizes
        rows = rows.select(*[F.col(c).alias(c) for c in [*df.columns, "visitor", "member"]])
        return rows.repartition(tasks, "cell", "visitor", "member").groupBy("cell", "visitor", "member")

    def met(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return fn(a, b) if len(a) and len(b) else pd.DataFrame()

    return dealt(visits, "visitor", "member").cogroup(dealt(members, "member", "visitor")).applyInPandas(met, schema)


def nearest(queries: DataFrame, train: DataFrame, k: int, vec: str = "vec", id_col: str = "vec_id",
            value: str = "label", block_rows: int = BLOCK_ROWS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """The k nearest training rows of every query (Euclidean; ties by training id ascending).

    Returns ``(query_id, train_id, distance, value, rank)``. Vectors must be complete. Without training rows
    the result is empty.
    """
    q = queries.select(F.col(id_col).alias("vec_id"), F.col(vec).alias("vec"))
    t = train.select(F.col(id_col).alias("vec_id"), F.col(vec).alias("vec"), F.col(value).cast("double").alias("value"))

    def local_top(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        b = b.sort_values("vec_id")
        x, y = _matrix(a["vec"]), _matrix(b["vec"])
        # of equal vectors only the first k can be among the nearest
        first = pd.DataFrame({"vec": [v.tobytes() for v in y]}).groupby("vec").cumcount().to_numpy() < k
        y, ids, values = y[first], b["vec_id"].to_numpy()[first], b["value"].to_numpy()[first]
        half = (y * y).sum(1) / 2
        row, column, score = largest_products(
            np.column_stack([x, np.ones(len(x))]), np.column_stack([y, -half]), k, ROUNDING * ((x * x).sum(1) + half.max()),
            lambda i, j: -((y[j] - x[i]) ** 2).sum(1))
        return pd.DataFrame({"query_id": a["vec_id"].to_numpy()[row], "train_id": ids[column], "distance": np.sqrt(-score), "value": values[column]})

    members, cells = place_in_cells(t, k, cell_rows)
    schema = "query_id long, train_id long, distance double, value double"
    if not len(cells.pivots):
        return queries.sparkSession.createDataFrame([], f"{schema}, rank int")
    visitors = find_cells(q, cells)
    best = Window.partitionBy("query_id").orderBy("distance", "train_id")
    ranked = cell_join(visitors, members, local_top, schema, block_rows).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    result = cut_lineage(ranked)
    discard(members, visitors)
    return result


def knn_classify(neighbours: DataFrame) -> DataFrame:
    """Majority label of each query's neighbours; a tie goes to the lowest label."""
    votes = neighbours.groupBy("query_id", "value").agg(F.count(F.lit(1)).alias("votes"))
    w = Window.partitionBy("query_id").orderBy(F.desc("votes"), F.asc("value"))
    return votes.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        "query_id", F.col("value").cast("int").alias("predicted"), F.col("votes").cast("int"))


def knn_regress(neighbours: DataFrame) -> DataFrame:
    return neighbours.groupBy("query_id").agg(F.avg("value").alias("prediction"))


# ---------------------------------------------------------------- density clustering

def spanning_links(close: Iterable[np.ndarray], left: np.ndarray, right: np.ndarray) -> pd.DataFrame:
    """``src, dst``: every id of a connected group of close pairs with the group's smallest id.

    ``close`` has one row for each id of ``left``, which tells the ids of ``right`` that are close to it.
    """
    group, joined = np.arange(len(right)), np.full(len(left), -1)
    for i, row in enumerate(close):
        columns = np.flatnonzero(row)
        if len(columns):
            joined[i] = columns[0]
            first, *others = np.flatnonzero(np.bincount(group[columns]))
            if others:
                merged = np.arange(len(right))
                merged[others] = first
                group = merged[group]
    linked = joined >= 0
    src, of = np.concatenate([left[linked], right]), np.concatenate([group[joined[linked]], group])
    smallest = np.full(len(right), np.iinfo(np.int64).max)
    np.minimum.at(smallest, of, src)
    links = pd.DataFrame({"src": src, "dst": smallest[of]})
    return links[links["src"] != links["dst"]].drop_duplicates()


def density_clusters(points: DataFrame, eps: float = 2.0, min_samples: int = 2, vec: str = "vec",
                     block_rows: int = BLOCK_ROWS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """DBSCAN: core points have at least ``min_samples`` points (themselves included) within ``eps``;
    clusters are connected groups of core points; a border point joins the lowest-numbered cluster
    among its core neighbours; the rest are noise (-1). Clusters are numbered by their smallest core id.
    Ids must be unique and vectors complete.
    """
    members, cells = place_in_cells(points.select("vec_id", F.col(vec).alias("vec")), cell_rows=cell_rows)
    if not len(cells.pivots):
        return members.select("vec_id", F.lit(-1).alias("cluster"), F.lit(False).alias("is_core"))
    visitors = find_cells(members, cells, eps)

    def within(a: pd.DataFrame, b: pd.DataFrame) -> Iterator[np.ndarray]:
        return (d <= eps * eps for _, d in _strips(_matrix(a["vec"]), _matrix(b["vec"])))

    def count_within(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"vec_id": a["vec_id"], "n": np.concatenate([close.sum(1) for close in within(a, b)])})

    def forest(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return spanning_links(chain.from_iterable(within(a, b)), a["vec_id"].to_numpy(), b["vec_id"].to_numpy())

    def lowest_cluster(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        none, clusters = np.iinfo(np.int32).max, b["cluster"].to_numpy(np.int32)
        lowest = np.concatenate([np.where(close, clusters, none).min(1) for close in within(a, b)])
        return pd.DataFrame({"vec_id": a["vec_id"], "cluster": lowest})[lowest != none]

    counts = cell_join(visitors, members, count_within, "vec_id long, n long", block_rows).groupBy("vec_id").agg(F.sum("n").alias("n"))
    flagged = cut_lineage(counts.select("vec_id", (F.col("n") >= min_samples).alias("is_core")))
    core = flagged.where("is_core").select("vec_id")
    core_members = members.join(core, "vec_id", "left_semi")
    links = cell_join(visitors.join(core, "vec_id", "left_semi"), core_members, forest, "src long, dst long", block_rows)
    groups = connected_components(links)
    labelled = core.join(groups, F.col("vec_id") == F.col("node"), "left").select("vec_id", F.coalesce("component", "vec_id").alias("label"))
    numbers = add_row_index(labelled.select("label").distinct(), [F.col("label")], "cluster")
    clusters = cut_lineage(labelled.join(numbers, "label").select("vec_id", F.col("cluster").cast("int")))

    border = cell_join(visitors.join(core, "vec_id", "left_anti"), members.join(clusters, "vec_id"), lowest_cluster, "vec_id long, cluster int", block_rows)
    found = clusters.unionByName(border.groupBy("vec_id").agg(F.min("cluster").alias("cluster")))
    result = cut_lineage(flagged.join(found, "vec_id", "left").select("vec_id", F.coalesce("cluster", F.lit(-1)).alias("cluster"), "is_core"))
    discard(members, visitors, flagged, groups, clusters)
    return result
