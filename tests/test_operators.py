"""Generic operators on small hand-built rows, including NULLs, ties and repeats."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lumen.functions.dates import quarter_label, round_time, weekday_monday0, weekday_short
from lumen.functions.numbers import parse_number, rating_of_five
from lumen.functions.text import pairs_to_map, split_fields
from lumen.ml.features import sample_rows, split_rows, stratified_folds
from lumen.operators import clean, joins, ordering, windows


def test_split_fields_follows_jvm_rule(spark):
    df = spark.createDataFrame([("a  b ",), ("",), ("  ",), ("x",)], "v string")
    got = [r[0] for r in df.select(split_fields("v", " ", True)).collect()]
    assert got == [["a", "", "b"], [""], [], ["x"]]


def test_pairs_to_map_last_key_wins(spark):
    df = spark.createDataFrame([(["a", "b", "a"], ["1", "2", "3"])], "k array<string>, v array<string>")
    assert df.select(pairs_to_map(F.col("k"), F.col("v"))).first()[0] == {"a": "3", "b": "2"}


def test_filter_in_negated_keeps_nulls(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "c string")
    assert sorted(r[0] or "-" for r in clean.filter_in(df, "c", ["a"], negate=True).collect()) == ["-", "b"]


def test_bins_status_and_threshold(spark):
    df = spark.createDataFrame([(-60,), (-59,), (0,), (15,), (16,), (1440,), (1441,), (None,)], "d int")
    labels = [r[0] for r in df.select(clean.bin_labels(F.col("d"), [-60, 0, 15, 1440], ["e", "o", "l"])).collect()]
    assert labels == [None, "e", "e", "o", "l", "l", None, None]
    s = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2023, 12, 31),), (None,)], "d date")
    assert [r[0] for r in s.select(clean.status_as_of(F.col("d"), "2024-01-01")).collect()] == ["Active", "Completed", None]


def test_duplicate_rows_and_rows_with_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, None), (2, None), (3, "c")], "i int, s string")
    assert sorted(tuple(r) for r in clean.duplicate_rows(df).collect()) == [(1, "a"), (1, "a"), (2, None)]
    n = clean.rows_with_nulls(df).collect()
    assert len(n) == 2 and all(r.missing == ["s"] for r in n)


def test_row_index_matches_a_global_order(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("v")).repartition(7)
    got = windows.add_row_index(df, [F.col("v")], "i").collect()
    assert sorted((r.v, r.i) for r in got) == [(v, v) for v in range(500)]


def test_fill_missing_dates_and_running_total(spark):
    df = spark.createDataFrame([("a", dt.date(2024, 1, 1), 2), ("a", dt.date(2024, 1, 3), 5), ("b", dt.date(2024, 1, 2), 1)],
                               "k string, d date, n int")
    f = windows.fill_missing_dates(df, ["k"], "d", "n")
    c = windows.cumulative_sum(f, ["k"], ["d"], "n", "run").orderBy("k", "d").collect()
    assert [(r.k, r.d.day, r.n, r.run) for r in c] == [("a", 1, 2, 2), ("a", 2, 0, 2), ("a", 3, 5, 7),
                                                         ("b", 1, 0, 0), ("b", 2, 1, 1), ("b", 3, 0, 1)]


def test_centered_average_and_percent_change(spark):
    df = spark.createDataFrame([("s", i, float(i)) for i in range(1, 5)], "k string, t int, v double")
    c = {r.t: r.c for r in windows.centered_average(df, ["k"], ["t"], "v", n=4, out="c").collect()}
    # n = 4 covers two rows before and one after, as n = 30 covers fifteen before and fourteen after
    assert c == {1: (1 + 2) / 4, 2: (1 + 2 + 3) / 4, 3: (1 + 2 + 3 + 4) / 4, 4: (2 + 3 + 4) / 4}
    z = spark.createDataFrame([("s", 1, 0.0), ("s", 2, 5.0), ("s", 3, 10.0)], "k string, t int, v double")
    p = {r.t: r.p for r in windows.percent_change(z, ["k"], ["t"], "v", "p").collect()}
    assert p == {1: None, 2: None, 3: 1.0}


def test_top_k_ties_and_group_limits(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 5), ("d", 1)], "k string, n int")
    assert [(r.rank, r.k) for r in ordering.top_k(df, [F.desc("n"), F.asc("k")], 3).collect()] == [(1, "c"), (2, "a"), (3, "b")]
    g = spark.createDataFrame([("x", i) for i in range(10)] + [("y", 1)], "g string, v int")
    assert ordering.top_k_per_group(g, ["g"], [F.desc("v")], 3).count() == 4


def test_attach_stats_and_count_children(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None)], "k string, v double")
    out = {(r.k, r.v): r.m for r in joins.attach_group_stats(df, ["k"], [F.avg("v").alias("m")]).collect()}
    assert out == {("a", 1.0): 2.0, ("a", 3.0): 2.0, ("b", None): None}
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    child = spark.createDataFrame([(1, "u"), (1, "u"), (1, "w")], "id int, who string")
    c = {r.id: (r.children, r.distinct) for r in joins.count_children(parent, child, "id", "children", "who").collect()}
    assert c == {1: (3, 2), 2: (0, 0)}


def test_dates_and_numbers(spark):
    ts = dt.datetime(2024, 3, 4, 9, 30, 0)
    df = spark.createDataFrame([(ts, "$1,234.50", "4 of 5 bubbles")], "t timestamp, p string, r string")
    r = df.select(round_time("t").alias("h"), weekday_short("t").alias("w"), weekday_monday0("t").alias("m"),
                  quarter_label("t").alias("q"), parse_number("p").alias("n"), rating_of_five("r").alias("s")).first()
    assert (r.h, r.w, r.m, r.q, r.n, r.s) == (dt.datetime(2024, 3, 4, 10, 0), "Mon", 0, "2024Q1", 1234.5, 4)


def test_hash_splits_and_folds_are_repeatable(spark):
    df = spark.range(0, 2000).select(F.col("id"), (F.col("id") % 3 == 0).cast("int").alias("y"))
    a = {r.id: r.set for r in split_rows(df, 0.7).collect()}
    b = {r.id: r.set for r in split_rows(df.repartition(5), 0.7).collect()}
    assert a == b and abs(sum(v == "test" for v in a.values()) / 2000 - 0.3) < 0.04
    s = sample_rows(df, 0.1)
    assert s.count() == sample_rows(df.repartition(3), 0.1).count()
    f = stratified_folds(df, "y", 2, ["id"]).groupBy("y", "fold").count().collect()
    by = {(r.y, r.fold): r["count"] for r in f}
    assert abs(by[(0, 0)] - by[(0, 1)]) <= 1 and abs(by[(1, 0)] - by[(1, 1)]) <= 1
