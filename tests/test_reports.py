"""Reports on feeds, flights, films, tweets and customers, against SQL or a plain computation."""

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumen.ml.evaluation import auc_value
from lumen.plans import customers, feeds, flight_log, movies, reviews
from lumen.sources.tables import load
from tests.helpers import assert_matches_sql

JOBS = [(feeds.expense_reconciliation, feeds.EXPENSE_RECONCILIATION_SQL), (feeds.booking_price_periods, feeds.BOOKING_PRICE_PERIODS_SQL),
        (feeds.dispatch_week_sheet, feeds.DISPATCH_WEEK_SHEET_SQL), (feeds.landing_feed_profile, feeds.LANDING_FEED_PROFILE_SQL),
        (flight_log.delay_by_local_hour, flight_log.DELAY_BY_LOCAL_HOUR_SQL), (flight_log.carrier_delay_trend, flight_log.CARRIER_DELAY_TREND_SQL),
        (reviews.normalize_words, reviews.NORMALIZE_WORDS_SQL)]


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_reports_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


def feed_folder(spark, path, rows):
    rows = [(i, feed, "f", i, line) for i, (feed, line) in enumerate(rows)]
    spark.createDataFrame(rows, "line_id long, feed string, file_name string, line_no long, line string").write.parquet(f"{path}/landing_lines.parquet")
    return str(path)


def test_reconciliation_keeps_both_sides(spark, tmp_path):
    rows = [("employees", "a, x ,y"), ("employees", "a,x,y"), ("employees", "b,x,y"), ("employees", "short,x"), ("expenses", " a ,5,,"), ("expenses", "a,no,,"),
            ("expenses", "A,7,,"), ("expenses", ",1,,"), ("expenses", "c,,,")]
    got = {tuple(r) for r in feeds.expense_reconciliation(spark, feed_folder(spark, tmp_path, rows)).collect()}
    assert got == {("a", 2, 2, 5, "matched"), ("b", 1, 0, None, "no expenses"), ("A", 0, 1, 7, "unknown employee"), ("", 0, 1, 1, "unknown employee"),
                   ("c", 0, 1, None, "unknown employee")}


def test_local_hours_follow_daylight_saving(spark, tmp_path):
    """One flight on each side of both changes, and one logged twice."""
    times = [(1, "2023-03-12 06:30:00"), (2, "2023-03-12 07:30:00"), (3, "2023-11-05 05:30:00"), (4, "2023-11-05 06:30:00"), (4, "2023-11-05 06:30:00")]
    flights = spark.createDataFrame([(i, t, 10 * i if i > 1 else None) for i, t in times], "flight_id long, t string, dep_delay int")
    flights.select("flight_id", F.to_timestamp("t").alias("departs_at"), "dep_delay").write.parquet(f"{tmp_path}/flight_log.parquet")
    got = {tuple(r) for r in flight_log.delay_by_local_hour(spark, str(tmp_path)).collect()}
    assert got == {(6, 1, 3, 35.0), (6, 3, 1, 20.0)}


def test_trend_never_bridges_a_gap(spark, tmp_path):
    rows = [(1, "2023-01-02", 4), (2, "2023-01-08", 8), (3, "2023-01-09", 1), (3, "2023-01-09", 1), (4, "2023-01-23", 5), (5, "2023-01-17", None)]
    log = spark.createDataFrame([("X", *r) for r in rows], "carrier string, flight_id long, t string, arr_delay int")
    log.withColumn("departs_at", F.to_timestamp("t")).write.parquet(f"{tmp_path}/flight_log.parquet")
    got = {(str(r.week_start), r.flights, r.mean_delay, r.change) for r in flight_log.carrier_delay_trend(spark, str(tmp_path)).collect()}
    assert got == {("2023-01-02", 2, 6.0, None), ("2023-01-09", 1, 1.0, -5.0), ("2023-01-23", 1, 5.0, None)}


def test_saved_model_scores_every_flight(spark, odd_dir):
    scored = flight_log.late_arrival_scoring(spark, odd_dir)
    log = flight_log.logged_flights(spark, odd_dir).select("flight_id", "dep_delay")
    both = scored.join(log, "flight_id")
    assert scored.count() == both.count() == log.count()
    assert both.where("(dep_delay is null) != (probability is null) or (probability > 0.5) != (predicted = 1) or probability not between 0 and 1").count() == 0
    assert auc_value(scored.dropna().withColumn("actual", F.col("actual").cast("double")), "actual", "probability") >= 0.8


def test_top_picks_are_unseen_and_ranked(spark, mid_dir):
    kept = movies.latest_ratings(spark, mid_dir).toPandas()
    picks = movies.movie_top_picks(spark, mid_dir).toPandas().sort_values(["user_id", "rank"])
    assert set(picks["user_id"]) == set(kept["user_id"]) and np.isfinite(picks["prediction"]).all()
    assert not set(zip(picks["user_id"], picks["movie_id"])) & set(zip(kept["user_id"], kept["movie_id"]))
    assert not picks.duplicated(["user_id", "movie_id"]).any()
    for _, own in picks.groupby("user_id"):
        assert own["rank"].tolist() == list(range(1, 11))
        order = list(zip(-own["prediction"], own["movie_id"]))
        assert order == sorted(order)
    mean = kept.groupby("movie_id")["rating"].mean()
    assert picks["movie_id"].map(mean).mean() >= kept["rating"].mean()


@pytest.mark.parametrize("block_rows", [3, 100])
def test_top_unseen_equals_all_scores(spark, block_rows):
    rng = np.random.default_rng(1)
    items = {i: (rng.integers(-2, 3, 2).astype(float).tolist(), float(i % 3)) for i in range(12)}
    users = {u: (rng.integers(-2, 3, 2).astype(float).tolist(), 1.0, sorted(set(rng.integers(0, 12, 3 * u).tolist()))) for u in range(6)}
    got = movies.top_unseen(spark.createDataFrame([(u, *v) for u, v in users.items()], "user long, factors array<double>, base double, seen array<long>"),
                            spark.createDataFrame([(i, *v) for i, v in items.items()], "item long, factors array<double>, base double"), 4, block_rows)
    want = {(u, i, r) for u, (f, b, seen) in users.items() for r, (_, i) in enumerate(
        sorted((-(np.dot(f, g) + b + c), i) for i, (g, c) in items.items() if i not in seen)[:4], 1)}
    assert {(r.user, r.item, r["rank"]) for r in got.collect()} == want


def test_customer_segments_are_a_fixed_point(spark, data_dir, tmp_path):
    out = str(tmp_path / "centres")
    got = customers.customer_segments(spark, data_dir, output=out).join(load(spark, data_dir, "customer").select("c_custkey", "c_acctbal"), "c_custkey").toPandas()
    assert len(got) == load(spark, data_dir, "customer").count() and got["orders"].sum() == load(spark, data_dir, "orders").count()
    known = got.dropna(subset="c_acctbal")
    x = known[["c_acctbal", "orders", "spent"]].to_numpy(float)
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    labels = known["cluster"].to_numpy(int)
    centres = np.array([x[labels == c].mean(axis=0) for c in range(5)])
    apart = np.linalg.norm(x[:, None] - centres, axis=2)
    assert (apart[np.arange(len(x)), labels] <= apart.min(axis=1) * (1 + 1e-6)).all()
    assert (known["cluster_size"].to_numpy() == np.bincount(labels)[labels]).all() and spark.read.json(out).count() == 5


def test_text_classifier_reports_its_zero_weights(spark, mid_dir, tmp_path):
    out = str(tmp_path / "weights")
    scored = reviews.tfidf_text_classifier(spark, mid_dir, report=out)
    labels = load(spark, mid_dir, "venue_reviews").select(F.col("review_id").alias("id"), F.col("label").cast("double").alias("label"))
    judged = scored.where("source = 'review'").join(labels, "id")
    assert auc_value(judged, "label", "probability_1") >= 0.7
    assert scored.where("source = 'tweet'").count() == reviews.tweet_texts(spark, mid_dir).count()
    assert 0 < spark.read.json(out).first()["zero_share"] < 1
