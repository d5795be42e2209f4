"""Vendor master-data audits.

The vendor sheet is dirty on purpose: any column may be NULL, the inactive
date uses 1990-01-01 for "none", names repeat under several ids and whole
rows repeat. All rules here are row filters or keyed counts, so they scale as
single scans plus one partial aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.functions.dates import quarter_label
from lumen.operators.clean import duplicate_rows, filter_by_slots, rows_with_nulls, status_as_of
from lumen.session import scratch_path
from lumen.sources.tables import load

NO_DATE = "1990-01-01"
VENDOR_COLUMNS = ["vendor_id", "vendor_name", "status", "created_date", "inactive_date", "tax_id"]
DEFAULT_SLOTS = {"vendor_name": "Ltd", "status": "^Active$"}


def vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "vendor_register")


def vendor_status_as_of(spark: SparkSession, data_dir: str, as_of: str = "2024-01-01") -> DataFrame:
    """Sentinel inactive dates become NULL; each row is Active or Completed on ``as_of``."""
    v = vendors(spark, data_dir)
    clean = F.nullif(F.col("inactive_date"), F.lit(NO_DATE).cast("date"))
    return v.select("vendor_id", "vendor_name", "status", "created_date", clean.alias("inactive_clean"), "tax_id",
                    status_as_of(clean, as_of).alias("status_as_of"))


VENDOR_STATUS_AS_OF_SQL = """
SELECT vendor_id, vendor_name, status, created_date, NULLIF(inactive_date, DATE '1990-01-01') AS inactive_clean, tax_id,
       CASE WHEN NULLIF(inactive_date, DATE '1990-01-01') >= DATE '2024-01-01' THEN 'Active'
            WHEN NULLIF(inactive_date, DATE '1990-01-01') < DATE '2024-01-01' THEN 'Completed' END AS status_as_of
FROM vendor_register
"""


def vendor_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_rows(vendors(spark, data_dir).select(*VENDOR_COLUMNS))


VENDOR_DUPLICATE_ROWS_SQL = """
SELECT vendor_id, vendor_name, status, created_date, inactive_date, tax_id FROM
  (SELECT *, ROW_NUMBER() OVER (PARTITION BY vendor_id, vendor_name, status, created_date, inactive_date, tax_id) AS rn
   FROM vendor_register) WHERE rn > 1
"""


def vendor_rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows_with_nulls(vendors(spark, data_dir).select(*VENDOR_COLUMNS), VENDOR_COLUMNS, "missing")


VENDOR_ROWS_WITH_NULLS_SQL = """
SELECT *, list_filter([CASE WHEN vendor_id IS NULL THEN 'vendor_id' END, CASE WHEN vendor_name IS NULL THEN 'vendor_name' END,
        CASE WHEN status IS NULL THEN 'status' END, CASE WHEN created_date IS NULL THEN 'created_date' END,
        CASE WHEN inactive_date IS NULL THEN 'inactive_date' END, CASE WHEN tax_id IS NULL THEN 'tax_id' END], lambda x: x IS NOT NULL) AS missing
FROM vendor_register
WHERE vendor_id IS NULL OR vendor_name IS NULL OR status IS NULL OR created_date IS NULL OR inactive_date IS NULL OR tax_id IS NULL
"""


def vendor_slot_filter(spark: SparkSession, data_dir: str, slots: Mapping[str, str | None] | None = None) -> DataFrame:
    """Rows where every non-NULL slot pattern is found in its column's text."""
    return filter_by_slots(vendors(spark, data_dir).select(*VENDOR_COLUMNS), slots or DEFAULT_SLOTS)


VENDOR_SLOT_FILTER_SQL = """
SELECT * FROM vendor_register
WHERE COALESCE(regexp_matches(CAST(vendor_name AS VARCHAR), 'Ltd'), false)
  AND COALESCE(regexp_matches(CAST(status AS VARCHAR), '^Active$'), false)
"""


def audit_rules(v: DataFrame) -> dict[str, DataFrame]:
    """The five vendor audit rules, each as a filtered frame."""
    sentinel = F.lit(NO_DATE).cast("date")
    inactive, active = F.col("status") == "In Active", F.col("status") == "Active"
    named = v.where(F.col("vendor_name").isNotNull())
    dup_names = (named.where(F.col("vendor_id").isNotNull()).groupBy("vendor_name")
                 .agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("vendor_name"))
    return {
        "closed_before_created": v.where(inactive & (F.col("inactive_date") < F.col("created_date"))
                                         & (F.col("inactive_date") != sentinel)),
        "inactive_without_date": v.where(inactive & (F.col("inactive_date") == sentinel)),
        "active_with_date": v.where(active & ~F.col("inactive_date").eqNullSafe(sentinel)),
        "missing_tax_id": v.where(F.col("tax_id").isNull() | (F.trim(F.col("tax_id")) == "")),
        "duplicate_names": named.join(dup_names, "vendor_name", "left_semi"),
    }


def vendor_audit_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Rows failing each audit rule, one output folder per rule, and their union labelled by rule."""
    out = output or scratch_path(spark, "vendor_audit")
    cols = ["vendor_id", "vendor_name", "created_date", "inactive_date"]
    for rule, rows in audit_rules(vendors(spark, data_dir)).items():
        rows.select(*cols).write.mode("errorifexists").parquet(f"{out}/{rule}")
    parts = [spark.read.parquet(f"{out}/{rule}").select(F.lit(rule).alias("audit"), *cols)
             for rule in audit_rules(vendors(spark, data_dir))]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


VENDOR_AUDIT_REPORT_SQL = """
SELECT 'closed_before_created' AS audit, vendor_id, vendor_name, created_date, inactive_date FROM vendor_register
  WHERE status = 'In Active' AND inactive_date < created_date AND inactive_date <> DATE '1990-01-01'
UNION ALL SELECT 'inactive_without_date', vendor_id, vendor_name, created_date, inactive_date FROM vendor_register
  WHERE status = 'In Active' AND inactive_date = DATE '1990-01-01'
UNION ALL SELECT 'active_with_date', vendor_id, vendor_name, created_date, inactive_date FROM vendor_register
  WHERE status = 'Active' AND inactive_date IS DISTINCT FROM DATE '1990-01-01'
UNION ALL SELECT 'missing_tax_id', vendor_id, vendor_name, created_date, inactive_date FROM vendor_register
  WHERE tax_id IS NULL OR trim(tax_id) = ''
UNION ALL SELECT 'duplicate_names', vendor_id, vendor_name, created_date, inactive_date FROM vendor_register
  WHERE vendor_name IN (SELECT vendor_name FROM vendor_register WHERE vendor_name IS NOT NULL AND vendor_id IS NOT NULL
                        GROUP BY 1 HAVING COUNT(*) > 1)
"""


def vendor_created_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendors created per ``yyyyQn`` quarter, in total and by status (zero-filled)."""
    v = vendors(spark, data_dir).where(F.col("created_date").isNotNull())
    has_id = F.col("vendor_id").isNotNull()
    return v.groupBy(quarter_label("created_date").alias("quarter")).agg(
        F.count_if(has_id).alias("vendors"),
        F.count_if(has_id & (F.col("status") == "Active")).alias("active"),
        F.count_if(has_id & (F.col("status") == "In Active")).alias("inactive"))


VENDOR_CREATED_PER_QUARTER_SQL = """
SELECT CAST(year(created_date) AS VARCHAR) || 'Q' || CAST(quarter(created_date) AS VARCHAR) AS quarter,
       COUNT(vendor_id)::BIGINT AS vendors,
       COUNT(vendor_id) FILTER (WHERE status = 'Active')::BIGINT AS active,
       COUNT(vendor_id) FILTER (WHERE status = 'In Active')::BIGINT AS inactive
FROM vendor_register WHERE created_date IS NOT NULL GROUP BY 1
"""
