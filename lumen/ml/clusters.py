"""k-means that runs until nothing changes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumen.session import cut_lineage

#: As many as Spark can count: a fit ends when the centres rest, and a lower limit would only make it start again.
MOST_STEPS = 2 ** 31 - 1


def settled_clusters(rows: DataFrame, k: int, seed: int = 0) -> tuple[DataFrame, list[list[float]]]:
    """``rows`` with ``cluster`` (from 0) and ``cluster_size``, and the centres.

    The fit ends at a fixed point: every row is in the cluster of its nearest
    centre, and every centre is the mean of its rows. ``rows`` needs a vector column ``features``.
    """
    rows = cut_lineage(rows)
    model = KMeans(k=k, seed=seed, maxIter=MOST_STEPS, tol=0.0, featuresCol="features").fit(rows)
    placed = model.transform(rows).withColumn("cluster", F.col("prediction").cast("int")).drop("prediction")
    sizes = placed.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return placed.join(F.broadcast(sizes), "cluster"), [c.tolist() for c in model.clusterCenters()]
