"""Model jobs are checked by the properties a correct fit must have, on enough rows to be meaningful."""

import pytest
from pyspark.sql import functions as F

from lumen.plans import flight_models as fm
from lumen.plans.flights import clean_flights


@pytest.fixture(scope="module")
def d(mid_dir):
    return mid_dir


def test_split_is_complete_and_repeatable(spark, d):
    a = fm.flight_train_test_split(spark, d)
    n = clean_flights(spark, d).count()
    assert a.count() == n
    assert abs(a.where("set = 'test'").count() / n - 0.3) < 0.03
    b = fm.flight_train_test_split(spark, d).repartition(7)
    assert a.exceptAll(b).count() == 0


def test_classifier(spark, d):
    r = fm.flight_delay_classifier(spark, d).first()
    assert r.train_rows + r.test_rows == clean_flights(spark, d).count()
    assert r.tp + r.fp + r.tn + r.fn == r.test_rows and r.auc >= 0.8


def test_regression(spark, d):
    r = fm.flight_delay_regression(spark, d).first()
    assert r.r2 >= 0.5 and r.dep_delay_coef > 0


def test_threshold_metrics(spark, d):
    rows = {r.threshold: r for r in fm.flight_threshold_metrics(spark, d).collect()}
    assert rows[0.35].tp + rows[0.35].fp >= rows[0.5].tp + rows[0.5].fp


def test_tree_model_and_report(spark, d):
    out = fm.flight_tree_model(spark, d)
    assert out.where((F.col("probability_1") >= 0.5).cast("double") != F.col("prediction")).count() == 0
    rep = fm.flight_tree_report(spark, d).collect()
    assert abs(sum(r.importance for r in rep) - 1) < 1e-9
    assert [r.feature for r in rep if r.rank == 1] == ["dep_delay"]


def test_tuning_and_cross_validation(spark, d):
    t = fm.flight_tuning_holdout(spark, d).collect()
    assert len(t) == 12 and sum(r.chosen for r in t) == 1
    best = [r for r in t if r.chosen][0]
    assert best.validation_auc == max(r.validation_auc for r in t) and best.test_auc >= 0.8
    c = fm.flight_cross_validation(spark, d).collect()
    assert len(c) == 4 and sum(r.chosen for r in c) == 1 and c[0].test_auc >= 0.8


def test_comparison_and_coefficients(spark, d):
    m = fm.flight_model_comparison(spark, d).collect()
    assert all(r.auc >= 0.8 for r in m) and sorted(m, key=lambda r: r.rank)[0].auc == max(r.auc for r in m)
    w = {r.feature: r for r in fm.flight_coefficient_report(spark, d).collect()}
    assert w["dep_delay"].weight > 0


def test_sweeps_and_grid(spark, d):
    s = fm.flight_ridge_lasso_sweep(spark, d).collect()
    l1 = [r.nonzero for r in sorted((r for r in s if r.penalty == "l1"), key=lambda r: r.strength)]
    assert len(s) == 10 and all(a >= b for a, b in zip(l1, l1[1:]))
    assert [r for r in s if r.strength == 0.01 and r.penalty == "l2"][0].test_r2 >= 0.5
    p = fm.polynomial_regression(spark, d).first()
    assert p.terms == 9 and p.test_r2 >= 0.5
    g = fm.flight_decision_grid(spark, d).collect()
    assert len(g) == 43 * 7 and all(r.predicted == int(r.probability >= 0.5) for r in g)


def test_validation_curve_and_sensitivity(spark, d):
    v = sorted(fm.flight_validation_curve(spark, d).collect(), key=lambda r: r.depth)
    assert len(v) == 6 and v[4].test_mean >= 0.8
    assert all(b.train_mean >= a.train_mean - 0.01 for a, b in zip(v, v[1:]))
    s = fm.flight_split_sensitivity(spark, d).collect()
    assert len(s) == 4 and all(r.mean_accuracy >= 0.5 for r in s)


def test_jobs_leave_nothing_in_memory(spark, data_dir):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    for job in (fm.flight_delay_classifier, fm.flight_ridge_lasso_sweep, fm.flight_tree_report):
        job(spark, data_dir).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= before
