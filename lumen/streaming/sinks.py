"""Exactly-once stream runners.

Every runner checkpoints under a folder in shared storage, so a restarted
query resumes from its saved offsets and state:

- ``run_append``: append-mode file sink. The sink's own log makes each batch
  visible exactly once, even when a batch is replayed after a failure.
- ``run_update``: update-mode aggregates through ``foreachBatch``. Each batch
  overwrites its own ``batch_id=N`` folder (a replay rewrites, never
  duplicates), and reading takes the latest version of every key.
- ``run_partials``: per-batch partial aggregates merged at read time, for
  results that are sums of per-batch contributions.

Runs use ``availableNow``: all data available at start is processed in
bounded batches and the query stops; the same code runs continuously with a
processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from lumen.session import scratch_path


class StreamRun:
    """Locations of one stream job: its checkpoint and its output."""

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.root = root or scratch_path(spark, name)
        self.checkpoint = f"{self.root}/checkpoint"
        self.output = f"{self.root}/output"


def _start(writer, trigger: dict | None):
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def run_append(df: DataFrame, run: StreamRun, fmt: str = "parquet", trigger: dict | None = None,
               partition_by: Sequence[str] | None = None, **options) -> DataFrame:
    """Append-mode file sink; returns a batch scan of everything written so far."""
    w = df.writeStream.outputMode("append").format(fmt).option("path", run.output) \
        .option("checkpointLocation", run.checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    for k, v in options.items():
        w = w.option(k, v)
    _start(w, trigger)
    spark = df.sparkSession
    return spark.read.format(fmt).options(**options).schema(df.schema).load(run.output)


def run_update(df: DataFrame, run: StreamRun, keys: Sequence[str], trigger: dict | None = None) -> DataFrame:
    """Update-mode aggregate sink; returns the latest row of every key."""
    out = run.output

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    w = df.writeStream.outputMode("update").option("checkpointLocation", run.checkpoint).foreachBatch(write_batch)
    _start(w, trigger)
    spark = df.sparkSession
    if not path_exists(spark, out):
        return spark.createDataFrame([], df.schema)
    return latest_by_key(spark, out, keys, [c for c in df.columns if c not in keys])


def settled_until(spark: SparkSession, run: StreamRun):
    """The watermark of the run's latest batch, as a column value: rows before it are final."""
    logged = spark.read.text(f"{run.checkpoint}/offsets")
    ms = logged.agg(F.max(F.get_json_object("value", "$.batchWatermarkMs").cast("bigint"))).first()[0]
    return F.timestamp_millis(F.lit(ms or 0))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def latest_by_key(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The row of the highest batch for every key.

    A batch has each key once. If the first key is a time, only rows of hours that
    several batches wrote to are compared; the others are the only ones of their key.
    """
    rows = spark.read.parquet(path)
    by_time = isinstance(rows.schema[keys[0]].dataType, TimestampType)
    shared = in_shared_hours(rows, keys[0]) if by_time else F.lit(True)
    latest = rows.where(shared).groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    latest = latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
    return rows.where(~shared).select(*keys, *values).unionByName(latest) if by_time else latest


def in_shared_hours(rows: DataFrame, time: str) -> Column:
    """Whether more than one batch has rows in the hour of ``time``; true for a NULL time."""
    hour = F.floor(F.unix_seconds(time) / 3600)
    hours = rows.groupBy(hour.alias("hour")).agg(F.min("batch_id").alias("first"), F.max("batch_id").alias("last"))
    shared = [r["hour"] for r in hours.where("hour IS NOT NULL AND first < last").collect()]
    return F.coalesce(hour.isin(shared), F.lit(True))


def run_foreach(df: DataFrame, run: StreamRun, handle: Callable[[DataFrame, int, str], None],
                trigger: dict | None = None, mode: str = "append") -> None:
    """Run ``handle(batch, batch_id, output_folder)`` on every micro-batch."""
    out = run.output
    w = df.writeStream.outputMode(mode).option("checkpointLocation", run.checkpoint) \
        .foreachBatch(lambda b, i: handle(b, i, out))
    _start(w, trigger)


def run_partials(df: DataFrame, run: StreamRun, keys: Sequence[str], partial: Callable[[DataFrame], DataFrame],
                 merge: Callable[[DataFrame], DataFrame], trigger: dict | None = None) -> DataFrame:
    """Aggregate each micro-batch with ``partial`` and merge all partials with ``merge``."""
    def handle(batch: DataFrame, batch_id: int, out: str) -> None:
        partial(batch).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    run_foreach(df, run, handle, trigger)
    spark = df.sparkSession
    if not path_exists(spark, run.output):
        return merge(partial(spark.createDataFrame([], df.schema)))
    return merge(spark.read.parquet(run.output))
