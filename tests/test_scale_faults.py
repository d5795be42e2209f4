"""Cases that only show once data is large, deep or long."""

import math

from pyspark.sql import functions as F
from lumen.operators.graph import connected_components
from lumen.operators.windows import add_row_index
from lumen.session import cut_lineage


def test_row_index_is_complete_on_a_large_table(spark):
    rows = spark.range(300_000).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 50).alias("wide"))
    got = cut_lineage(add_row_index(rows, ["k"], "i"))
    assert got.agg(F.count_distinct("i"), F.min("i"), F.max("i")).first() == (300_000, 0, 299_999)
    ordered = got.where("i < 1000").orderBy("i").collect()
    assert [r.k for r in ordered] == sorted(r.k for r in ordered)


def test_long_chain_is_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    apart = spark.createDataFrame([(1000, 1001), (7, 7)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(chain.unionByName(apart)).collect()}
    assert got == {**{i: 0 for i in range(301)}, 1000: 1000, 1001: 1000}
