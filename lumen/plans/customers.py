"""Customer segments from balances and orders."""

from __future__ import annotations

from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.ml.clusters import settled_clusters
from lumen.session import cut_lineage, scratch_path
from lumen.sources.files import from_records, write_json
from lumen.sources.tables import load

MEASURES = ["c_acctbal", "orders", "spent"]


def customer_segments(spark: SparkSession, data_dir: str, k: int = 5, output: str | None = None) -> DataFrame:
    """Customers in ``k`` segments of similar balance, number of orders and spending.

    The measures are standardised first, so that none outweighs the others. The
    segments' centres, in the measures' own units, are written as JSON. Customers without a balance stay outside all segments.
    """
    placed = load(spark, data_dir, "orders").groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").cast("double").alias("spent"))
    people = load(spark, data_dir, "customer").select("c_custkey", F.col("c_acctbal").cast("double").alias("c_acctbal")).join(placed, "c_custkey", "left")
    people = cut_lineage(people.fillna({"orders": 0, "spent": 0.0}))
    known = VectorAssembler(inputCols=MEASURES, outputCol="raw").transform(people.where("c_acctbal is not null"))
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(known)
    segments, centres = settled_clusters(scaler.transform(known).select("c_custkey", "features"), k)
    own = [(i, *(float(c * s + m) for c, s, m in zip(centre, scaler.std, scaler.mean))) for i, centre in enumerate(centres)]
    write_json(from_records(spark, own, "cluster int, c_acctbal double, orders double, spent double"), output or scratch_path(spark, "segment_centres"))
    return people.join(segments, "c_custkey", "left").select("c_custkey", "orders", "spent", "cluster", "cluster_size")
