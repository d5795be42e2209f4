"""Flight-delay statistics, reports and score evaluations.

``flights`` is a large fact table with one hot origin airport; ``airports``
is a fixed-size dimension. Aggregations are partial before any shuffle, and
dimension joins are left to adaptive execution, which broadcasts the
airport table once its measured size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.ml import evaluation as ev
from lumen.operators import stats
from lumen.operators.clean import bin_labels
from lumen.operators.joins import attach_group_stats, role_join
from lumen.operators.reshape import pivot_table
from lumen.sources.tables import load

FLIGHT_COLUMNS = ["day_of_month", "day_of_week", "carrier", "origin_airport_id", "dest_airport_id",
                  "dep_delay", "arr_delay"]
DELAY_BANDS = ["early", "on_time", "late"]


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "flights")


def complete_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with both delays present, repeats kept."""
    return flights(spark, data_dir).where(F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull())


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats removed, then rows missing either delay removed."""
    return complete_flights(spark, data_dir).dropDuplicates()


# ---------------------------------------------------------------- joins with airports

def flight_route_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin details by left join (kept when unknown), destination details by inner join."""
    out = role_join(flights(spark, data_dir), load(spark, data_dir, "airports"), "airport_id",
                    {"origin": ("origin_airport_id", "left"), "dest": ("dest_airport_id", "inner")},
                    ["city", "name"])
    return out.select(*FLIGHT_COLUMNS, "origin_city", "origin_name", "dest_city", "dest_name")


FLIGHT_ROUTE_ROLES_SQL = """
SELECT f.*, o.city AS origin_city, o.name AS origin_name, d.city AS dest_city, d.name AS dest_name
FROM flights f LEFT JOIN airports o ON f.origin_airport_id = o.airport_id
JOIN airports d ON f.dest_airport_id = d.airport_id
"""


def flight_city_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and mean departure delay per origin city; mean arrival delay per destination city.

    Each side is aggregated per airport first (partial aggregate), so the
    airport join sees one row per airport instead of one per flight.
    """
    f = clean_flights(spark, data_dir)
    ap = load(spark, data_dir, "airports").select("airport_id", "city")
    by_origin = f.groupBy(F.col("origin_airport_id").alias("airport_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("dep_delay").alias("s"))
    by_dest = f.groupBy(F.col("dest_airport_id").alias("airport_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("arr_delay").alias("s"))
    parts = []
    for role, side in (("origin", by_origin), ("destination", by_dest)):
        parts.append(side.join(ap, "airport_id").groupBy("city").agg(
            F.sum("n").alias("flights"), (F.sum("s") / F.sum("n")).alias("mean_delay"))
            .select(F.lit(role).alias("role"), "city", "flights", "mean_delay"))
    return parts[0].unionByName(parts[1])


FLIGHT_CITY_DELAYS_SQL = """
WITH f AS (SELECT DISTINCT * FROM flights WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL)
SELECT 'origin' AS role, a.city, COUNT(*)::BIGINT AS flights, AVG(f.dep_delay) AS mean_delay
FROM f JOIN airports a ON f.origin_airport_id = a.airport_id GROUP BY a.city
UNION ALL
SELECT 'destination', a.city, COUNT(*)::BIGINT, AVG(f.arr_delay)
FROM f JOIN airports a ON f.dest_airport_id = a.airport_id GROUP BY a.city
"""


# ---------------------------------------------------------------- group statistics

def busy_late_routes(spark: SparkSession, data_dir: str, min_flights: int = 100, min_delay: float = 15) -> DataFrame:
    """Routes with more than ``min_flights`` flights and mean arrival delay above ``min_delay``."""
    g = flights(spark, data_dir).groupBy("origin_airport_id", "dest_airport_id").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("arr_delay").alias("mean_arr_delay"))
    return g.where((F.col("flights") > min_flights) & (F.col("mean_arr_delay") > min_delay))


BUSY_LATE_ROUTES_SQL = """
SELECT origin_airport_id, dest_airport_id, COUNT(*)::BIGINT AS flights, AVG(arr_delay) AS mean_arr_delay
FROM flights GROUP BY 1, 2 HAVING COUNT(*) > 100 AND AVG(arr_delay) > 15
"""


def arrival_delay_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per labelled right-closed arrival-delay bin; out-of-range and NULL count under NULL."""
    label = bin_labels(F.col("arr_delay"), [-60, 0, 15, 60, 180, 1440],
                       ["early", "on_time", "late", "very_late", "extreme"])
    return flights(spark, data_dir).groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("flights"))


ARRIVAL_DELAY_BINS_SQL = """
SELECT CASE WHEN arr_delay > -60 AND arr_delay <= 0 THEN 'early'
            WHEN arr_delay > 0 AND arr_delay <= 15 THEN 'on_time'
            WHEN arr_delay > 15 AND arr_delay <= 60 THEN 'late'
            WHEN arr_delay > 60 AND arr_delay <= 180 THEN 'very_late'
            WHEN arr_delay > 180 AND arr_delay <= 1440 THEN 'extreme' END AS label,
       COUNT(*)::BIGINT AS flights
FROM flights GROUP BY 1
"""


def flight_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.quality_counts(flights(spark, data_dir), ["dep_delay", "arr_delay"])


FLIGHT_QUALITY_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM flights)
SELECT (SELECT COUNT(*) FROM flights)::BIGINT AS rows, (SELECT COUNT(*) FROM d)::BIGINT AS distinct_rows,
       (SELECT COUNT(*) FROM d WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL)::BIGINT AS clean_rows,
       ((SELECT COUNT(*) FROM flights) - (SELECT COUNT(*) FROM d))::BIGINT AS lost_to_duplicates,
       ((SELECT COUNT(*) FROM d) - (SELECT COUNT(*) FROM d WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL))::BIGINT AS lost_to_missing
"""


def flight_delay_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.describe_columns(flights(spark, data_dir), ["dep_delay", "arr_delay"])


FLIGHT_DELAY_DESCRIBE_SQL = """
SELECT 'dep_delay' AS "column", COUNT(dep_delay)::BIGINT AS count, AVG(dep_delay) AS mean, STDDEV_SAMP(dep_delay) AS stddev,
       MIN(dep_delay)::DOUBLE AS min, quantile_cont(dep_delay, 0.25) AS p25, quantile_cont(dep_delay, 0.5) AS p50,
       quantile_cont(dep_delay, 0.75) AS p75, MAX(dep_delay)::DOUBLE AS max FROM flights
UNION ALL
SELECT 'arr_delay', COUNT(arr_delay), AVG(arr_delay), STDDEV_SAMP(arr_delay), MIN(arr_delay)::DOUBLE,
       quantile_cont(arr_delay, 0.25), quantile_cont(arr_delay, 0.5), quantile_cont(arr_delay, 0.75),
       MAX(arr_delay)::DOUBLE FROM flights
"""


def delay_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    return stats.histogram(flights(spark, data_dir), "arr_delay", bins, ["carrier"])


DELAY_HISTOGRAM_SQL = """
WITH v AS (SELECT carrier, arr_delay::DOUBLE AS d FROM flights WHERE arr_delay IS NOT NULL),
r AS (SELECT MIN(d) AS lo, MAX(d) AS hi, (MAX(d) - MIN(d)) / 10 AS w FROM v),
b AS (SELECT i AS bin, r.lo + i * r.w AS lo, CASE WHEN i = 9 THEN r.hi ELSE r.lo + (i + 1) * r.w END AS hi
      FROM range(10) t(i), r),
c AS (SELECT carrier, len(list_filter(list_transform(range(1, 10), lambda i: r.lo + i * r.w), lambda x: d >= x))::INTEGER AS bin,
             COUNT(*) AS n FROM v, r GROUP BY 1, 2)
SELECT g.carrier, b.bin::INTEGER AS bin, b.lo, b.hi, COALESCE(c.n, 0)::BIGINT AS flights
FROM (SELECT DISTINCT carrier FROM v) g CROSS JOIN b LEFT JOIN c ON c.carrier = g.carrier AND c.bin = b.bin
"""


def delay_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.box_stats(flights(spark, data_dir), "arr_delay", ["carrier"])


DELAY_BOX_STATS_SQL = """
WITH q AS (SELECT carrier, quantile_cont(arr_delay, 0.25) AS q1, quantile_cont(arr_delay, 0.5) AS median,
                  quantile_cont(arr_delay, 0.75) AS q3 FROM flights WHERE arr_delay IS NOT NULL GROUP BY 1)
SELECT q.carrier, q1, median, q3,
       MIN(CASE WHEN arr_delay >= q1 - 1.5 * (q3 - q1) THEN arr_delay END)::DOUBLE AS low_whisker,
       MAX(CASE WHEN arr_delay <= q3 + 1.5 * (q3 - q1) THEN arr_delay END)::DOUBLE AS high_whisker,
       COUNT(*) FILTER (WHERE arr_delay < q1 - 1.5 * (q3 - q1) OR arr_delay > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM flights f JOIN q ON f.carrier = q.carrier WHERE arr_delay IS NOT NULL GROUP BY q.carrier, q1, median, q3
"""


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of arrival delay per origin airport.

    Uses mergeable quantile sketches (bounded memory per group and partition),
    so the hot origin airport costs no more than any other group.
    """
    q = stats.rank_quantiles(flights(spark, data_dir), ["origin_airport_id"], "arr_delay",
                             [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    return q.select("origin_airport_id", F.col("n").alias("flights"),
                    F.col("p50").cast("int"), F.col("p90").cast("int"), F.col("p99").cast("int"))


def delay_kernel_density(spark: SparkSession, data_dir: str, step: float = 1.0) -> DataFrame:
    return stats.kernel_density(flights(spark, data_dir), "dep_delay", step, 0.25)


DELAY_KERNEL_DENSITY_SQL = """
WITH v AS (SELECT dep_delay::DOUBLE AS v FROM flights WHERE dep_delay IS NOT NULL),
p AS (SELECT MIN(v) AS lo, MAX(v) AS hi, 0.25 * STDDEV_SAMP(v) AS h, COUNT(*) AS n FROM v),
g AS (SELECT p.lo + i * 1.0 AS x FROM p, range(0, CAST(FLOOR(p.hi - p.lo) AS BIGINT) + 1) t(i))
SELECT g.x, SUM(EXP(-POW((g.x - v.v) / p.h, 2) / 2) / (p.h * SQRT(2 * PI()))) / MAX(p.n) AS density
FROM g, v, p GROUP BY g.x
"""


def delay_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    out = stats.trend_with_band(flights(spark, data_dir), "dep_delay", "arr_delay", 0.05)
    return out.select(F.col("x").cast("int").alias("x"), "fit", "lower", "upper", "slope", "intercept")


def delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of the two delays per carrier, plus a row with carrier NULL for all."""
    f = flights(spark, data_dir)
    per = stats.correlation(f, "dep_delay", "arr_delay", ["carrier"])
    overall = stats.correlation(f, "dep_delay", "arr_delay").select(
        F.lit(None).cast("string").alias("carrier"), "pairs", "pearson")
    return per.select("carrier", "pairs", "pearson").unionByName(overall)


DELAY_CORRELATION_SQL = """
WITH b AS (SELECT * FROM flights WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL)
SELECT carrier, COUNT(*)::BIGINT AS pairs,
       CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(dep_delay) > 0 AND STDDEV_SAMP(arr_delay) > 0
            THEN CORR(dep_delay, arr_delay) END AS pearson FROM b GROUP BY carrier
UNION ALL
SELECT NULL, COUNT(*)::BIGINT, CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(dep_delay) > 0 AND STDDEV_SAMP(arr_delay) > 0
            THEN CORR(dep_delay, arr_delay) END FROM b
"""


def carrier_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay by carrier (rows) and day of week 1..7 (columns d1..d7)."""
    f = flights(spark, data_dir).where(F.col("arr_delay").isNotNull())
    return pivot_table(f, ["carrier"], "day_of_week", list(range(1, 8)), F.avg("arr_delay"),
                       [f"d{i}" for i in range(1, 8)])


CARRIER_WEEKDAY_PIVOT_SQL = """
SELECT carrier, """ + ", ".join(
    f"AVG(arr_delay) FILTER (WHERE day_of_week = {i}) AS d{i}" for i in range(1, 8)) + """
FROM flights WHERE arr_delay IS NOT NULL GROUP BY carrier
"""


def carrier_weekday_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per carrier and weekday as percentages of the carrier's and of the day's totals."""
    cells = flights(spark, data_dir).groupBy("carrier", "day_of_week").agg(F.count(F.lit(1)).alias("flights"))
    rows = cells.groupBy("carrier").agg(F.sum("flights").alias("_rt"))
    cols = cells.groupBy("day_of_week").agg(F.sum("flights").alias("_ct"))
    return (cells.join(rows, "carrier").join(cols, "day_of_week")
            .select("carrier", "day_of_week", "flights",
                    (F.col("flights") * 100.0 / F.col("_rt")).alias("row_pct"),
                    (F.col("flights") * 100.0 / F.col("_ct")).alias("col_pct")))


CARRIER_WEEKDAY_SHARES_SQL = """
WITH c AS (SELECT carrier, day_of_week, COUNT(*) AS flights FROM flights GROUP BY 1, 2)
SELECT carrier, day_of_week, flights::BIGINT AS flights,
       100.0 * flights / SUM(flights) OVER (PARTITION BY carrier) AS row_pct,
       100.0 * flights / SUM(flights) OVER (PARTITION BY day_of_week) AS col_pct FROM c
"""


def flight_carrier_stats_attached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's flight count and mean arrival delay on every row, and the row's difference."""
    out = attach_group_stats(flights(spark, data_dir), ["carrier"],
                             [F.count(F.lit(1)).alias("carrier_flights"), F.avg("arr_delay").alias("carrier_mean")])
    return out.select(*FLIGHT_COLUMNS, "carrier_flights", "carrier_mean",
                      (F.col("arr_delay") - F.col("carrier_mean")).alias("diff"))


FLIGHT_CARRIER_STATS_ATTACHED_SQL = """
SELECT *, COUNT(*) OVER w AS carrier_flights, AVG(arr_delay) OVER w AS carrier_mean,
       arr_delay - AVG(arr_delay) OVER w AS diff
FROM flights WINDOW w AS (PARTITION BY carrier)
"""


# ---------------------------------------------------------------- departure delay as a predictor

def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    f = complete_flights(spark, data_dir)
    return f.withColumns({"actual": (F.col("arr_delay") > 15).cast("int"),
                          "predicted": (F.col("dep_delay") > 15).cast("int")})


def delay_score_binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.binary_metrics(_scored(spark, data_dir), "actual", "predicted")


DELAY_SCORE_BINARY_METRICS_SQL = """
WITH c AS (SELECT COUNT(*) FILTER (WHERE arr_delay > 15 AND dep_delay > 15) AS tp,
                  COUNT(*) FILTER (WHERE arr_delay <= 15 AND dep_delay > 15) AS fp,
                  COUNT(*) FILTER (WHERE arr_delay <= 15 AND dep_delay <= 15) AS tn,
                  COUNT(*) FILTER (WHERE arr_delay > 15 AND dep_delay <= 15) AS fn
           FROM flights WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL),
m AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
                CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c)
SELECT tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM m
"""


def delay_score_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc(_scored(spark, data_dir), "actual", "dep_delay")


DELAY_SCORE_ROC_AUC_SQL = """
WITH b AS (SELECT dep_delay AS s, arr_delay > 15 AS y FROM flights WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL),
c AS (SELECT s, COUNT(*) FILTER (WHERE y) AS pos, COUNT(*) FILTER (WHERE NOT y) AS neg FROM b GROUP BY s),
k AS (SELECT *, SUM(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM c)
SELECT SUM(pos)::BIGINT AS positives, SUM(neg)::BIGINT AS negatives,
       SUM(pos * COALESCE(below, 0) + 0.5 * pos * neg) / (SUM(pos) * SUM(neg)) AS auc FROM k
"""


def delay_score_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_curve(_scored(spark, data_dir), "actual", "dep_delay")


DELAY_SCORE_ROC_CURVE_SQL = """
WITH b AS (SELECT dep_delay AS s, arr_delay > 15 AS y FROM flights WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL),
c AS (SELECT s, COUNT(*) FILTER (WHERE y) AS pos, COUNT(*) FILTER (WHERE NOT y) AS neg FROM b GROUP BY s),
k AS (SELECT s, SUM(pos) OVER (ORDER BY s DESC) AS tp, SUM(neg) OVER (ORDER BY s DESC) AS fp,
             SUM(pos) OVER () AS p, SUM(neg) OVER () AS n FROM c)
SELECT s AS threshold, CASE WHEN n > 0 THEN fp / n END AS fpr, CASE WHEN p > 0 THEN tp / p END AS tpr FROM k
"""


def delay_score_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.precision_recall_curve(_scored(spark, data_dir), "actual", "dep_delay")


DELAY_SCORE_PR_CURVE_SQL = """
WITH b AS (SELECT dep_delay AS s, arr_delay > 15 AS y FROM flights WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL),
c AS (SELECT s, COUNT(*) FILTER (WHERE y) AS pos, COUNT(*) FILTER (WHERE NOT y) AS neg FROM b GROUP BY s),
k AS (SELECT s, SUM(pos) OVER (ORDER BY s DESC) AS tp, SUM(neg) OVER (ORDER BY s DESC) AS fp,
             SUM(pos) OVER () AS p, ROW_NUMBER() OVER (ORDER BY ABS(s), s) AS r FROM c)
SELECT s AS threshold, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN p > 0 THEN tp / p END AS recall, r = 1 AS nearest_zero FROM k
"""


def _band(c):
    return F.when(c < 0, "early").when(c <= 15, "on_time").otherwise("late")


def delay_band_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    f = complete_flights(spark, data_dir).select(_band(F.col("arr_delay")).alias("a"), _band(F.col("dep_delay")).alias("p"))
    return ev.confusion_matrix(f, "a", "p", "flights")


DELAY_BAND_CONFUSION_MATRIX_SQL = """
SELECT CASE WHEN arr_delay < 0 THEN 'early' WHEN arr_delay <= 15 THEN 'on_time' ELSE 'late' END AS actual,
       CASE WHEN dep_delay < 0 THEN 'early' WHEN dep_delay <= 15 THEN 'on_time' ELSE 'late' END AS predicted,
       COUNT(*)::BIGINT AS flights
FROM flights WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL GROUP BY 1, 2
"""


def delay_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    f = complete_flights(spark, data_dir).select(_band(F.col("arr_delay")).alias("a"), _band(F.col("dep_delay")).alias("p"))
    return ev.classification_report(f, "a", "p", DELAY_BANDS)


def delay_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.regression_metrics(complete_flights(spark, data_dir), "arr_delay", "dep_delay")


DELAY_REGRESSION_METRICS_SQL = """
WITH b AS (SELECT * FROM flights WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL)
SELECT COUNT(*)::BIGINT AS rows, AVG(POW(arr_delay - dep_delay, 2)) AS mse, SQRT(AVG(POW(arr_delay - dep_delay, 2))) AS rmse,
       1 - SUM(POW(arr_delay - dep_delay, 2)) / (VAR_POP(arr_delay) * COUNT(*)) AS r2 FROM b
"""


def delay_worst_errors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    f = complete_flights(spark, data_dir).withColumn("error", F.col("arr_delay") - F.col("dep_delay"))
    return ev.worst_errors(f, F.col("error"), k).select(*FLIGHT_COLUMNS, "error")


DELAY_WORST_ERRORS_SQL = """
WITH b AS (SELECT *, arr_delay - dep_delay AS error FROM flights WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL),
t AS (SELECT MIN(a) AS cut FROM (SELECT ABS(error) AS a FROM b ORDER BY a DESC LIMIT 10))
SELECT day_of_month, day_of_week, carrier, origin_airport_id, dest_airport_id, dep_delay, arr_delay, error
FROM b, t WHERE ABS(error) >= t.cut
"""


def route_delay_quantiles(spark: SparkSession, data_dir: str, min_flights: int = 100) -> DataFrame:
    """Exact median and 90th percentile of arrival delay per route with at least ``min_flights``
    flights with a known delay, to rank routes by how unreliable their arrivals are.

    Quantiles interpolate between order statistics (position p*(n-1)) and are computed from counts
    per distinct delay, so a busy route costs one row per distinct delay, not one per flight.
    """
    q = stats.exact_quantiles(flights(spark, data_dir), ["origin_airport_id", "dest_airport_id"], "arr_delay",
                              [0.5, 0.9], ["median_delay", "p90_delay"])
    return q.where(F.col("n") >= min_flights).select(
        "origin_airport_id", "dest_airport_id", F.col("n").alias("flights"), "median_delay", "p90_delay")


ROUTE_DELAY_QUANTILES_SQL = """
SELECT origin_airport_id, dest_airport_id, COUNT(arr_delay)::BIGINT AS flights,
       quantile_cont(arr_delay, 0.5) AS median_delay, quantile_cont(arr_delay, 0.9) AS p90_delay
FROM flights WHERE arr_delay IS NOT NULL GROUP BY 1, 2 HAVING COUNT(arr_delay) >= 100
"""


DELAY_BAND_REPORT_SQL = """
WITH b AS (SELECT CASE WHEN arr_delay < 0 THEN 'early' WHEN arr_delay <= 15 THEN 'on_time' ELSE 'late' END AS a,
                  CASE WHEN dep_delay < 0 THEN 'early' WHEN dep_delay <= 15 THEN 'on_time' ELSE 'late' END AS p
           FROM flights WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL),
bands AS (SELECT unnest(['early', 'on_time', 'late']) AS band),
c AS (SELECT band, COUNT(*) FILTER (WHERE a = band AND p = band) AS tp, COUNT(*) FILTER (WHERE p = band) AS pp,
             COUNT(*) FILTER (WHERE a = band) AS ap FROM bands, b GROUP BY band),
m AS (SELECT band, CASE WHEN pp > 0 THEN tp / pp ELSE 0 END AS precision, CASE WHEN ap > 0 THEN tp / ap ELSE 0 END AS recall,
             ap AS support FROM c),
f AS (SELECT band, precision, recall,
             CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1, support FROM m),
t AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE a = p) AS ok FROM b)
SELECT band, precision, recall, f1, support::BIGINT AS support FROM f
UNION ALL SELECT 'micro', ok / n, ok / n, ok / n, n::BIGINT FROM t
UNION ALL SELECT 'macro', AVG(precision), AVG(recall), AVG(f1), (SELECT n FROM t)::BIGINT FROM f
"""
