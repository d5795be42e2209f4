import math

import pytest
from lumen.plans import flights as fl
from tests.helpers import assert_matches_sql, duck

CASES = [
    (fl.flight_route_roles, fl.FLIGHT_ROUTE_ROLES_SQL),
    (fl.flight_city_delays, fl.FLIGHT_CITY_DELAYS_SQL),
    (fl.busy_late_routes, fl.BUSY_LATE_ROUTES_SQL),
    (fl.arrival_delay_bins, fl.ARRIVAL_DELAY_BINS_SQL),
    (fl.flight_quality_counts, fl.FLIGHT_QUALITY_COUNTS_SQL),
    (fl.flight_delay_describe, fl.FLIGHT_DELAY_DESCRIBE_SQL),
    (fl.delay_histogram, fl.DELAY_HISTOGRAM_SQL),
    (fl.delay_box_stats, fl.DELAY_BOX_STATS_SQL),
    (fl.delay_kernel_density, fl.DELAY_KERNEL_DENSITY_SQL),
    (fl.delay_correlation, fl.DELAY_CORRELATION_SQL),
    (fl.carrier_weekday_pivot, fl.CARRIER_WEEKDAY_PIVOT_SQL),
    (fl.carrier_weekday_shares, fl.CARRIER_WEEKDAY_SHARES_SQL),
    (fl.flight_carrier_stats_attached, fl.FLIGHT_CARRIER_STATS_ATTACHED_SQL),
    (fl.delay_score_binary_metrics, fl.DELAY_SCORE_BINARY_METRICS_SQL),
    (fl.delay_score_roc_auc, fl.DELAY_SCORE_ROC_AUC_SQL),
    (fl.delay_score_roc_curve, fl.DELAY_SCORE_ROC_CURVE_SQL),
    (fl.delay_score_pr_curve, fl.DELAY_SCORE_PR_CURVE_SQL),
    (fl.delay_band_confusion_matrix, fl.DELAY_BAND_CONFUSION_MATRIX_SQL),
    (fl.delay_regression_metrics, fl.DELAY_REGRESSION_METRICS_SQL),
    (fl.delay_worst_errors, fl.DELAY_WORST_ERRORS_SQL),
    (fl.route_delay_quantiles, fl.ROUTE_DELAY_QUANTILES_SQL),
    (fl.delay_band_report, fl.DELAY_BAND_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_flight_jobs_match_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_matches_sql(job(spark, d), d, sql, digits=8)


def test_band_report_micro_and_macro(spark, data_dir):
    rep = {r["band"]: r for r in fl.delay_band_report(spark, data_dir).collect()}
    assert set(rep) == {"early", "on_time", "late", "micro", "macro"}
    cm = {(r["actual"], r["predicted"]): r["flights"] for r in fl.delay_band_confusion_matrix(spark, data_dir).collect()}
    total = sum(cm.values())
    acc = sum(v for (a, p), v in cm.items() if a == p) / total
    assert abs(rep["micro"]["precision"] - acc) < 1e-12
    for band in ["early", "on_time", "late"]:
        tp = cm.get((band, band), 0)
        pp = sum(v for (a, p), v in cm.items() if p == band)
        assert abs(rep[band]["precision"] - (tp / pp if pp else 0.0)) < 1e-12
        assert rep[band]["support"] == sum(v for (a, p), v in cm.items() if a == band)
    assert abs(rep["macro"]["f1"] - sum(rep[b]["f1"] for b in ["early", "on_time", "late"]) / 3) < 1e-12


def test_approx_quantiles_rank_error(spark, data_dir):
    rows = duck(data_dir).sql("SELECT origin_airport_id, arr_delay FROM flights WHERE arr_delay IS NOT NULL").fetchall()
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    for r in fl.approx_delay_quantiles(spark, data_dir).collect():
        vals = sorted(groups[r["origin_airport_id"]])
        n = len(vals)
        assert r["flights"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = r[name]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
