"""Named Parquet tables in a data folder (``<data_dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumen.session import prepare


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one named table. Filters and projections applied later reach the scan."""
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))


def feed_lines(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Lines of one raw text feed from the landing table."""
    return load(spark, data_dir, "landing_lines").where(f"feed = '{feed}'")


def topic(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Message-log records, optionally of one topic, with redeliveries removed.

    A record is named by ``(topic, partition, offset)``; redelivered copies
    are exact, so any one of them stands for the record. The reduction is a
    partial (map-side) aggregate, so only distinct records are shuffled.
    """
    df = load(spark, data_dir, "topic_records")
    if name is not None:
        df = df.where(df.topic == name)
    return df.dropDuplicates(["topic", "partition", "offset"])
