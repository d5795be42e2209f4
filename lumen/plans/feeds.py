"""Jobs over raw delimited text feeds (the landing table).

Each feed is a set of text files stored one line per row
(``feed, file_name, line_no, line``). Parsing is positional: lines are split
on the feed's separator and fields are typed with ``try_cast`` so that dirty
values become NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.functions.dates import parse_date, parse_timestamp, quarter_label, weekday_long, weekday_short
from lumen.functions.numbers import to_long
from lumen.functions.text import field, prefix_before, split_fields
from lumen.operators.clean import drop_header_lines, in_date_range, map_values, parse_ragged_lines
from lumen.operators.joins import reconcile
from lumen.operators.ordering import top_k
from lumen.operators.reshape import pivot_table, single_values
from lumen.operators.stats import group_summary
from lumen.operators.windows import cumulative_sum, fill_missing_dates, moving_sum
from lumen.session import scratch_path
from lumen.sources.files import replace_table
from lumen.sources.tables import feed_lines, load

CALLS_HEADER = "lat,lng,desc,zip,title,timeStamp,twp,addr,e"
CALLS_COLUMNS = ["lat", "lng", "desc", "zip", "title", "timeStamp", "twp", "addr", "e"]
DISPATCH_HEADER = "dispatching_base_number,date,active_vehicles,trips"


# ---------------------------------------------------------------- employees and expenses

def parse_employees(lines: DataFrame) -> DataFrame:
    """Employee lines ``empid, designation, unit``: trimmed fields, exactly three of them."""
    return parse_ragged_lines(lines, "line", ",", ["empid", "designation", "unit"],
                              exact_fields=3, trim=True, keep=["line_id"])


def parse_expenses(lines: DataFrame) -> DataFrame:
    """Expense lines ``id, expendeture, start_date, end_date`` with declared types."""
    p = F.split(F.col("line"), ",", -1)
    return lines.select(
        F.col("line_id").alias("expense_line_id"),
        F.trim(field(p, 1)).alias("id"),
        F.trim(field(p, 2)).try_cast("int").alias("expendeture"),
        parse_date(F.trim(field(p, 3)), "yyyy-MM-dd").alias("start_date"),
        parse_date(F.trim(field(p, 4)), "yyyy-MM-dd").alias("end_date"))


def expense_report(employees: DataFrame, expenses: DataFrame) -> DataFrame:
    """Join employees to expenses and add each expense plus the previous one per employee."""
    joined = employees.join(expenses, employees.empid == expenses.id, "inner")
    order = [F.col("start_date").asc_nulls_first(), "expense_line_id", "designation", "unit", "line_id"]
    out = moving_sum(joined, ["empid"], order, "expendeture", 1, "date_expences")
    return out.select("expense_line_id", "empid", "designation", "unit", "start_date", "end_date",
                      "expendeture", F.col("date_expences").cast("bigint"))


def expense_report_job(spark: SparkSession, data_dir: str, table: str = "empdetails") -> DataFrame:
    """Parse both raw files, build the report and save it as a columnar (ORC) table."""
    emp = parse_employees(feed_lines(spark, data_dir, "employees"))
    exp = parse_expenses(feed_lines(spark, data_dir, "expenses"))
    report = expense_report(emp, exp)
    return replace_table(report, table, fmt="orc", path=scratch_path(spark, table))


EXPENSE_REPORT_SQL = """
WITH emp AS (
  SELECT line_id, trim(s[1]) AS empid, trim(s[2]) AS designation, trim(s[3]) AS unit
  FROM (SELECT line_id, string_split(line, ',') AS s FROM landing_lines WHERE feed = 'employees')
  WHERE len(s) = 3),
exp AS (
  SELECT line_id AS expense_line_id, trim(s[1]) AS id, TRY_CAST(trim(s[2]) AS INTEGER) AS expendeture,
         TRY_CAST(trim(s[3]) AS DATE) AS start_date, TRY_CAST(trim(s[4]) AS DATE) AS end_date
  FROM (SELECT line_id, string_split(line, ',') AS s FROM landing_lines WHERE feed = 'expenses'))
SELECT expense_line_id, empid, designation, unit, start_date, end_date, expendeture,
       CAST(SUM(expendeture) OVER (PARTITION BY empid ORDER BY start_date NULLS FIRST, expense_line_id,
            designation, unit, emp.line_id ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS BIGINT) AS date_expences
FROM emp JOIN exp ON emp.empid = exp.id
"""


def expense_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee and expense files matched both ways: lines per id in each, and what was spent.

    Each side is reduced to one row per id first, so an employee that is listed
    twice does not double the expenses.
    """
    staff = parse_employees(feed_lines(spark, data_dir, "employees")).groupBy(F.col("empid").alias("id")).agg(F.count(F.lit(1)).alias("employee_lines"))
    p = F.split("line", ",", -1)
    spent = (feed_lines(spark, data_dir, "expenses").select(F.trim(field(p, 1)).alias("id"), to_long(field(p, 2)).alias("amount"))
             .groupBy("id").agg(F.count(F.lit(1)).alias("expense_lines"), F.sum("amount").alias("total")))
    names = map_values(reconcile(staff, spent, "id"), "found", {"both": "matched", "left": "no expenses", "right": "unknown employee"}, out="status")
    return names.select("id", F.coalesce("employee_lines", F.lit(0)).alias("employee_lines"),
                        F.coalesce("expense_lines", F.lit(0)).alias("expense_lines"), "total", "status")


EXPENSE_RECONCILIATION_SQL = """
WITH l AS (SELECT feed, string_split(line, ',') AS s FROM landing_lines),
emp AS (SELECT trim(s[1], ' ') AS id, COUNT(*) AS n FROM l WHERE feed = 'employees' AND len(s) = 3 GROUP BY 1),
exp AS (SELECT trim(s[1], ' ') AS id, COUNT(*) AS n, SUM(CASE WHEN regexp_full_match(trim(s[2], ' '), '-?[0-9]+') THEN trim(s[2], ' ')::BIGINT END) AS total
        FROM l WHERE feed = 'expenses' GROUP BY 1)
SELECT COALESCE(emp.id, exp.id) AS id, COALESCE(emp.n, 0)::BIGINT AS employee_lines, COALESCE(exp.n, 0)::BIGINT AS expense_lines, total::BIGINT AS total,
       CASE WHEN emp.id IS NULL THEN 'unknown employee' WHEN exp.id IS NULL THEN 'no expenses' ELSE 'matched' END AS status
FROM emp FULL JOIN exp ON emp.id = exp.id
"""


# ---------------------------------------------------------------- dispatch

def parse_dispatch(lines: DataFrame) -> DataFrame:
    body = drop_header_lines(lines, "line", DISPATCH_HEADER)
    p = F.split(F.col("line"), ",", -1)
    return body.select(
        field(p, 1).alias("dispatching_base_number"),
        parse_date(field(p, 2), "M/d/yyyy").alias("date"),
        F.trim(field(p, 4)).try_cast("bigint").alias("trips"),
    ).where(F.col("date").isNotNull() & F.col("trips").isNotNull())


def dispatch_weekday_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total trips per dispatch base and weekday name, largest first."""
    d = parse_dispatch(feed_lines(spark, data_dir, "dispatch"))
    return (d.groupBy("dispatching_base_number", weekday_short("date").alias("weekday"))
            .agg(F.sum("trips").alias("trips")).orderBy(F.desc("trips")))


DISPATCH_WEEKDAY_TOTALS_SQL = """
WITH d AS (
  SELECT s[1] AS base, try_strptime(s[2], '%m/%d/%Y')::DATE AS dt, TRY_CAST(trim(s[4]) AS BIGINT) AS trips
  FROM (SELECT string_split(line, ',') AS s FROM landing_lines
        WHERE feed = 'dispatch' AND line <> 'dispatching_base_number,date,active_vehicles,trips'))
SELECT base AS dispatching_base_number, strftime(dt, '%a') AS weekday, SUM(trips)::BIGINT AS trips
FROM d WHERE dt IS NOT NULL AND trips IS NOT NULL GROUP BY 1, 2
"""


DAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def dispatch_week_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of each base and week with a column per day; two lines for the same base and date fail the job."""
    d = single_values(parse_dispatch(feed_lines(spark, data_dir, "dispatch")), ["dispatching_base_number", "date"], "trips")
    d = d.select("dispatching_base_number", F.trunc("date", "week").alias("week_start"), F.lower(weekday_short("date")).alias("day"), "trips")
    return pivot_table(d, ["dispatching_base_number", "week_start"], "day", DAYS, F.first("trips"))


DISPATCH_WEEK_SHEET_SQL = """
WITH d AS (
  SELECT s[1] AS base, try_strptime(s[2], '%m/%d/%Y')::DATE AS dt, TRY_CAST(trim(s[4]) AS BIGINT) AS trips
  FROM (SELECT string_split(line, ',') AS s FROM landing_lines
        WHERE feed = 'dispatch' AND line <> 'dispatching_base_number,date,active_vehicles,trips'))
SELECT base AS dispatching_base_number, date_trunc('week', dt)::DATE AS week_start,
       MAX(trips) FILTER (WHERE isodow(dt) = 1) AS mon, MAX(trips) FILTER (WHERE isodow(dt) = 2) AS tue, MAX(trips) FILTER (WHERE isodow(dt) = 3) AS wed,
       MAX(trips) FILTER (WHERE isodow(dt) = 4) AS thu, MAX(trips) FILTER (WHERE isodow(dt) = 5) AS fri, MAX(trips) FILTER (WHERE isodow(dt) = 6) AS sat,
       MAX(trips) FILTER (WHERE isodow(dt) = 7) AS sun
FROM d WHERE dt IS NOT NULL AND trips IS NOT NULL GROUP BY 1, 2
"""


def dispatch_daily_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips per base on a full calendar (missing days as 0) with a running total."""
    d = parse_dispatch(feed_lines(spark, data_dir, "dispatch"))
    daily = d.groupBy("dispatching_base_number", "date").agg(F.sum("trips").alias("trips"))
    filled = fill_missing_dates(daily, ["dispatching_base_number"], "date", "trips", fill=0)
    out = cumulative_sum(filled, ["dispatching_base_number"], ["date"], "trips", "running_trips")
    return out.select("dispatching_base_number", "date", F.col("trips").cast("bigint"),
                      F.col("running_trips").cast("bigint"))


DISPATCH_DAILY_FILLED_SQL = """
WITH d AS (
  SELECT s[1] AS base, try_strptime(s[2], '%m/%d/%Y')::DATE AS dt, TRY_CAST(trim(s[4]) AS BIGINT) AS trips
  FROM (SELECT string_split(line, ',') AS s FROM landing_lines
        WHERE feed = 'dispatch' AND line <> 'dispatching_base_number,date,active_vehicles,trips')),
ok AS (SELECT * FROM d WHERE dt IS NOT NULL AND trips IS NOT NULL),
cal AS (SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt FROM ok),
grid AS (SELECT b.base, cal.dt FROM (SELECT DISTINCT base FROM ok) b, cal),
daily AS (SELECT base, dt, SUM(trips) AS trips FROM ok GROUP BY 1, 2)
SELECT grid.base AS dispatching_base_number, grid.dt AS date, COALESCE(daily.trips, 0)::BIGINT AS trips,
       SUM(COALESCE(daily.trips, 0)) OVER (PARTITION BY grid.base ORDER BY grid.dt)::BIGINT AS running_trips
FROM grid LEFT JOIN daily ON grid.base = daily.base AND grid.dt = daily.dt
"""


# ---------------------------------------------------------------- bookings

def top_locations(df: DataFrame, col: str, k: int = 20, ranking: str | None = None) -> DataFrame:
    """The k most frequent locations, ties by location ascending, ranked 1..k."""
    counts = df.groupBy(F.col(col).alias("location")).agg(F.count(F.lit(1)).alias("bookings"))
    best = top_k(counts, [F.desc("bookings"), F.asc("location")], k)
    if ranking is not None:
        best = best.withColumn("ranking", F.lit(ranking))
    return best


def travel_rankings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top destinations, top origins and top destinations of air-only bookings."""
    p = F.split(F.col("line"), "\t", -1)
    b = feed_lines(spark, data_dir, "bookings").select(
        F.size(p).alias("n"), field(p, 2).alias("origin"), field(p, 3).alias("destination"),
        field(p, 4).alias("product_type")).where("n >= 3")
    parts = [top_locations(b, "destination", k, "destination"),
             top_locations(b, "origin", k, "origin"),
             top_locations(b.where(F.col("product_type") == "1"), "destination", k, "air_destination")]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("ranking", "rank", "location", "bookings")


TRAVEL_RANKINGS_SQL = """
WITH b AS (SELECT s[2] AS origin, s[3] AS destination, s[4] AS product_type
           FROM (SELECT string_split(line, chr(9)) AS s FROM landing_lines WHERE feed = 'bookings') WHERE len(s) >= 3),
c AS (
  SELECT 'destination' AS ranking, destination AS location, COUNT(*) AS bookings FROM b GROUP BY 2
  UNION ALL SELECT 'origin', origin, COUNT(*) FROM b GROUP BY 2
  UNION ALL SELECT 'air_destination', destination, COUNT(*) FROM b WHERE product_type = '1' GROUP BY 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY ranking ORDER BY bookings DESC, location) AS rank FROM c)
SELECT ranking, rank::INTEGER AS rank, location, bookings::BIGINT AS bookings FROM r WHERE rank <= 20
"""


# ---------------------------------------------------------------- videos

def top_video_categories(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Categories with the most video lines; lines shorter than four fields count under ''."""
    p = F.split(F.col("line"), "\t", -1)
    cat = F.when(F.size(p) >= 4, field(p, 4)).otherwise(F.lit(""))
    counts = feed_lines(spark, data_dir, "videos").groupBy(cat.alias("category")).agg(
        F.count(F.lit(1)).alias("videos"))
    return top_k(counts, [F.desc("videos"), F.asc("category")], k).select("rank", "category", "videos")


TOP_VIDEO_CATEGORIES_SQL = """
WITH c AS (SELECT CASE WHEN len(s) >= 4 THEN s[4] ELSE '' END AS category, COUNT(*) AS videos
           FROM (SELECT string_split(line, chr(9)) AS s FROM landing_lines WHERE feed = 'videos') GROUP BY 1)
SELECT rank::INTEGER AS rank, category, videos::BIGINT AS videos FROM
  (SELECT *, ROW_NUMBER() OVER (ORDER BY videos DESC, category) AS rank FROM c) WHERE rank <= 5
"""


def top_rated_videos(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Video ids with the highest summed rating (sum, not mean) over lines with >= 7 fields."""
    p = F.split(F.col("line"), "\t", -1)
    v = feed_lines(spark, data_dir, "videos").select(
        F.size(p).alias("n"), field(p, 1).alias("video_id"), F.trim(field(p, 7)).try_cast("double").alias("rating"))
    sums = (v.where((F.col("n") >= 7) & F.col("rating").isNotNull())
            .groupBy("video_id").agg(F.sum("rating").alias("rating_sum")))
    return top_k(sums, [F.desc("rating_sum"), F.asc("video_id")], k).select("rank", "video_id", "rating_sum")


TOP_RATED_VIDEOS_SQL = """
WITH v AS (SELECT s[1] AS video_id, TRY_CAST(trim(s[7]) AS DOUBLE) AS rating
           FROM (SELECT string_split(line, chr(9)) AS s FROM landing_lines WHERE feed = 'videos') WHERE len(s) >= 7),
c AS (SELECT video_id, SUM(rating) AS rating_sum FROM v WHERE rating IS NOT NULL GROUP BY 1)
SELECT rank::INTEGER AS rank, video_id, rating_sum FROM
  (SELECT *, ROW_NUMBER() OVER (ORDER BY rating_sum DESC, video_id) AS rank FROM c) WHERE rank <= 10
"""


# ---------------------------------------------------------------- passengers

def passenger_mean_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean whole-number age by sex of passengers whose survival flag is exactly '1'."""
    p = F.split(F.col("line"), ",", -1)
    rows = feed_lines(spark, data_dir, "passengers").select(
        F.size(p).alias("n"), field(p, 2).alias("survived"), field(p, 5).alias("sex"), field(p, 6).alias("age"))
    kept = rows.where((F.col("n") >= 6) & (F.col("survived") == "1") & F.col("age").rlike("^[0-9]+$"))
    return kept.groupBy("sex").agg(F.avg(F.col("age").cast("bigint")).alias("mean_age"))


PASSENGER_MEAN_AGE_SQL = """
SELECT s[5] AS sex, AVG(CAST(s[6] AS BIGINT)) AS mean_age
FROM (SELECT string_split(line, ',') AS s FROM landing_lines WHERE feed = 'passengers')
WHERE len(s) >= 6 AND s[2] = '1' AND regexp_full_match(s[6], '[0-9]+') GROUP BY 1
"""


def passenger_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger counts by survival flag, sex, sibling count and class, as written."""
    p = F.split(F.col("line"), ",", -1)
    rows = feed_lines(spark, data_dir, "passengers").where(F.size(p) >= 7)
    return rows.groupBy(field(p, 2).alias("survived"), field(p, 5).alias("sex"), field(p, 7).alias("sibsp"),
                        field(p, 3).alias("pclass")).agg(F.count(F.lit(1)).alias("passengers"))


PASSENGER_GROUP_COUNTS_SQL = """
SELECT s[2] AS survived, s[5] AS sex, s[7] AS sibsp, s[3] AS pclass, COUNT(*)::BIGINT AS passengers
FROM (SELECT string_split(line, ',') AS s FROM landing_lines WHERE feed = 'passengers')
WHERE len(s) >= 7 GROUP BY 1, 2, 3, 4
"""


# ---------------------------------------------------------------- emergency calls

def parse_calls(lines: DataFrame) -> DataFrame:
    """Call-log lines to nine text columns; the title is cut to its category."""
    body = drop_header_lines(lines, "line", CALLS_HEADER)
    parsed = parse_ragged_lines(body, "line", ",", CALLS_COLUMNS, min_fields=9,
                                drop_trailing_empty=True, keep=["line_id"])
    return parsed.withColumn("title", prefix_before("title", ":"))


def incident_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_calls(feed_lines(spark, data_dir, "calls"))


INCIDENT_CATEGORIES_SQL = """
WITH l AS (SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') AS s FROM landing_lines
           WHERE feed = 'calls' AND line <> 'lat,lng,desc,zip,title,timeStamp,twp,addr,e')
SELECT line_id, s[1] AS lat, s[2] AS lng, s[3] AS "desc", s[4] AS zip, split_part(s[5], ':', 1) AS title,
       s[6] AS "timeStamp", s[7] AS twp, s[8] AS addr, s[9] AS e
FROM l WHERE len(s) >= 9
"""


def call_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls by category, weekday name, hour and quarter label of their timestamp."""
    calls = incident_categories(spark, data_dir)
    ts = parse_timestamp(F.col("timeStamp"), "yyyy-MM-dd HH:mm:ss")
    t = calls.select("title", ts.alias("ts")).where(F.col("ts").isNotNull())
    return t.groupBy("title", weekday_long("ts").alias("weekday"), F.hour("ts").alias("hour"),
                     quarter_label("ts").alias("quarter")).agg(F.count(F.lit(1)).alias("calls"))


CALL_TIME_PARTS_SQL = """
WITH l AS (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS s FROM landing_lines
           WHERE feed = 'calls' AND line <> 'lat,lng,desc,zip,title,timeStamp,twp,addr,e'),
c AS (SELECT split_part(s[5], ':', 1) AS title, try_strptime(s[6], '%Y-%m-%d %H:%M:%S') AS ts FROM l WHERE len(s) >= 9)
SELECT title, dayname(ts) AS weekday, hour(ts)::INTEGER AS hour,
       CAST(year(ts) AS VARCHAR) || 'Q' || CAST(quarter(ts) AS VARCHAR) AS quarter, COUNT(*)::BIGINT AS calls
FROM c WHERE ts IS NOT NULL GROUP BY 1, 2, 3, 4
"""


# ---------------------------------------------------------------- publishing lines as records

def publish_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every raw line as a message-log record keyed by its 1-based line number.

    Records are written to a message-log folder (Parquet with the record
    layout ``topic, key, value``); with a Kafka connector on the classpath the
    same frame can be written with ``format('kafka')``.
    """
    lines = load(spark, data_dir, "landing_lines")
    records = lines.select(F.col("feed").alias("topic"), "file_name",
                           F.col("line_no").cast("string").alias("key"), F.col("line").alias("value"))
    out = output or scratch_path(spark, "published")
    records.write.mode("errorifexists").partitionBy("topic").parquet(out)
    return spark.read.parquet(out).select("topic", "file_name", "key", "value")


PUBLISH_LINES_SQL = """
SELECT feed AS topic, file_name, CAST(line_no AS VARCHAR) AS key, line AS value FROM landing_lines
"""


# ---------------------------------------------------------------- booking prices

PRODUCTS = {"1": "Air", "2": "Car", "3": "Air+Car", "4": "Hotel", "5": "Air+Hotel", "6": "Hotel+Car", "7": "Air+Hotel+Car"}


def booking_price_periods(spark: SparkSession, data_dir: str, first_day: str = "2023-06-01", last_day: str = "2023-08-31") -> DataFrame:
    """Bookings, destinations and prices by product, inside and outside a travel period (both days belong to it)."""
    p = F.split("line", "\t", -1)
    b = feed_lines(spark, data_dir, "bookings").select(
        F.nullif(field(p, 3), F.lit("")).alias("destination"), field(p, 4).alias("product"),
        in_date_range(parse_date(field(p, 10), "MM/dd/yyyy"), first_day, last_day).alias("in_period"),
        F.when(field(p, 14).rlike(r"^[0-9]+(\.[0-9]+)?$"), field(p, 14)).try_cast("double").alias("price"))
    return group_summary(map_values(b, "product", PRODUCTS), ["product", "in_period"], "price", "destination").toDF(
        "product", "in_period", "bookings", "destinations", "mean_price", "median_price", "price_deviation")


BOOKING_PRICE_PERIODS_SQL = """
WITH b AS (
  SELECT NULLIF(s[3], '') AS destination, CASE s[4] WHEN '1' THEN 'Air' WHEN '2' THEN 'Car' WHEN '3' THEN 'Air+Car' WHEN '4' THEN 'Hotel'
         WHEN '5' THEN 'Air+Hotel' WHEN '6' THEN 'Hotel+Car' WHEN '7' THEN 'Air+Hotel+Car' END AS product,
         try_strptime(s[10], '%m/%d/%Y')::DATE BETWEEN DATE '2023-06-01' AND DATE '2023-08-31' AS in_period,
         CASE WHEN regexp_full_match(s[14], '[0-9]+(\\.[0-9]+)?') THEN s[14]::DOUBLE END AS price
  FROM (SELECT string_split(line, chr(9)) AS s FROM landing_lines WHERE feed = 'bookings'))
SELECT product, in_period, COUNT(*)::BIGINT AS bookings, COUNT(DISTINCT destination)::BIGINT AS destinations, AVG(price) AS mean_price,
       MEDIAN(price) AS median_price, STDDEV_SAMP(price) AS price_deviation
FROM b GROUP BY 1, 2
"""


# ---------------------------------------------------------------- profile

HEADERS = {"calls": CALLS_HEADER, "dispatch": DISPATCH_HEADER}
TAB_FEEDS = ["bookings", "videos"]


def landing_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, gaps, range and most frequent value of every field of the raw feeds.

    Equal values are counted first, so a field that is the same on most lines is
    no burden for the task that sums it up.
    """
    lines = load(spark, data_dir, "landing_lines")
    for feed, header in HEADERS.items():
        lines = lines.where((F.col("feed") != feed) | (F.col("line") != header))
    fields = F.when(F.col("feed").isin(TAB_FEEDS), F.split("line", "\t", -1)).otherwise(F.split("line", ",", -1))
    values = lines.select("feed", F.posexplode(fields).alias("at", "value")).groupBy("feed", (F.col("at") + 1).alias("position"), F.trim("value").alias("value")).agg(
        F.count(F.lit(1)).alias("n"))
    filled = F.col("value") != ""
    whole, number = (F.bool_and(F.when(filled, F.col("value").rlike(p))) for p in ("^-?[0-9]+$", r"^-?[0-9]+(\.[0-9]+)?$"))
    size = F.when(filled & F.col("value").rlike(r"^-?[0-9]+(\.[0-9]+)?$"), F.col("value")).try_cast("double")
    profile = values.groupBy("feed", "position").agg(
        F.sum("n").alias("lines"), F.coalesce(F.sum(F.when(~filled, F.col("n"))), F.lit(0)).alias("missing"), F.count_if(filled).alias("distinct_values"),
        F.when(whole, "integer").when(number, "decimal").when(~number, "text").alias("kind"), F.min(size).alias("low"), F.max(size).alias("high"),
        F.min(F.when(filled, F.struct(-F.col("n"), "value")))["value"].alias("top_value"))
    return profile.select("feed", "position", "lines", "missing", "distinct_values", "kind", F.when(F.col("kind") != "text", F.col("low")).alias("min_value"),
                          F.when(F.col("kind") != "text", F.col("high")).alias("max_value"), "top_value")


LANDING_FEED_PROFILE_SQL = r"""
WITH l AS (SELECT feed, string_split(line, CASE WHEN feed IN ('bookings', 'videos') THEN chr(9) ELSE ',' END) AS s FROM landing_lines
           WHERE NOT (feed = 'calls' AND line = 'lat,lng,desc,zip,title,timeStamp,twp,addr,e')
             AND NOT (feed = 'dispatch' AND line = 'dispatching_base_number,date,active_vehicles,trips')),
f AS (SELECT feed, unnest(range(1, len(s) + 1)) AS position, trim(unnest(s), ' ') AS value FROM l),
v AS (SELECT feed, position, value, COUNT(*) AS n, regexp_full_match(value, '-?[0-9]+') AS whole, regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') AS number FROM f GROUP BY 1, 2, 3),
p AS (SELECT feed, position, SUM(n) AS lines, COALESCE(SUM(n) FILTER (WHERE value = ''), 0) AS missing, COUNT(*) FILTER (WHERE value <> '') AS distinct_values,
             CASE WHEN COUNT(*) FILTER (WHERE value <> '') = 0 THEN NULL WHEN bool_and(whole) FILTER (WHERE value <> '') THEN 'integer'
                  WHEN bool_and(number) FILTER (WHERE value <> '') THEN 'decimal' ELSE 'text' END AS kind,
             MIN(CASE WHEN number THEN value::DOUBLE END) AS lo, MAX(CASE WHEN number THEN value::DOUBLE END) AS hi,
             arg_min(value, (-n, value)) FILTER (WHERE value <> '') AS top_value
      FROM v GROUP BY 1, 2)
SELECT feed, position::INTEGER AS position, lines::BIGINT AS lines, missing::BIGINT AS missing, distinct_values::BIGINT AS distinct_values, kind,
       CASE WHEN kind <> 'text' THEN lo END AS min_value, CASE WHEN kind <> 'text' THEN hi END AS max_value, top_value FROM p
"""
