"""Jobs on the dated flight log: delays by local hour, weekly trends, and scores of a saved model.

A flight can be logged twice; its copies are equal, so any one of them stands for it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.functions.dates import to_zone, weekday_monday0
from lumen.operators.clean import threshold_label
from lumen.plans.flight_models import labelled, logistic_pipeline, prob1
from lumen.session import cut_lineage, scratch_path
from lumen.sources.tables import load


def logged_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "flight_log").dropDuplicates(["flight_id"])


def delay_by_local_hour(spark: SparkSession, data_dir: str, zone: str = "America/New_York") -> DataFrame:
    """Flights and mean departure delay by weekday (Monday is 0) and hour on the clocks of a named time zone."""
    local = to_zone("departs_at", zone)
    return logged_flights(spark, data_dir).groupBy(weekday_monday0(local).alias("weekday"), F.hour(local).alias("hour")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg("dep_delay").alias("mean_delay"))


DELAY_BY_LOCAL_HOUR_SQL = """
WITH f AS (SELECT flight_id, ANY_VALUE(departs_at::TIMESTAMP AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York') AS t, MAX(dep_delay) AS dep_delay
           FROM flight_log GROUP BY flight_id)
SELECT (isodow(t) - 1)::INTEGER AS weekday, hour(t)::INTEGER AS hour, COUNT(*)::BIGINT AS flights, AVG(dep_delay) AS mean_delay FROM f GROUP BY 1, 2
"""


def carrier_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per carrier and week, and its change from the calendar week before.

    The frame reaches back exactly seven days, so a carrier that paused for a
    week has no change after it.
    """
    weeks = logged_flights(spark, data_dir).where("arr_delay is not null").groupBy("carrier", F.to_date(F.date_trunc("week", "departs_at")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg("arr_delay").alias("mean_delay"))
    week_before = Window.partitionBy("carrier").orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)
    return weeks.withColumn("change", F.col("mean_delay") - F.first("mean_delay").over(week_before))


CARRIER_DELAY_TREND_SQL = """
WITH f AS (SELECT DISTINCT flight_id, carrier, date_trunc('week', departs_at::TIMESTAMP)::DATE AS week_start, arr_delay FROM flight_log WHERE arr_delay IS NOT NULL),
w AS (SELECT carrier, week_start, COUNT(*)::BIGINT AS flights, AVG(arr_delay) AS mean_delay FROM f GROUP BY 1, 2)
SELECT w.*, w.mean_delay - p.mean_delay AS change FROM w LEFT JOIN w p ON p.carrier = w.carrier AND p.week_start = w.week_start - 7
"""


def late_arrival_scoring(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """How likely each logged flight arrives more than 15 minutes late, by a model of all past flights.

    The model is saved and scored as loaded, so that a later run can score with
    ``model_path`` alone. Flights without a departure delay keep their row, without a score.
    """
    if model_path is None:
        model_path = scratch_path(spark, "late_arrival_model")
        logistic_pipeline().fit(cut_lineage(labelled(spark, data_dir))).write().save(model_path)
    flights = logged_flights(spark, data_dir).withColumns({
        "day_of_month": F.dayofmonth("departs_at"), "day_of_week": weekday_monday0("departs_at") + 1,
        "known": F.col("dep_delay").isNotNull(), "dep_delay": F.coalesce("dep_delay", F.lit(0))})
    scored = prob1(PipelineModel.load(model_path).transform(flights))
    return scored.select("flight_id", F.when(F.col("known"), F.col("probability_1")).alias("probability"),
                         F.when(F.col("known"), (F.col("probability_1") > 0.5).cast("int")).alias("predicted"),
                         threshold_label(F.col("arr_delay")).alias("actual"))
