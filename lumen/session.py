"""Session helpers: settings the jobs rely on, and shared scratch storage.

Jobs in this package keep their intermediate state (stream checkpoints, staged
tables, cut lineage) under the folder named by ``spark.checkpoint.dir``. On a
cluster that setting points at shared storage; it is read from the session and
never replaced. Only when it is unset (a local run or a test) do we pick a
fresh local folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
BATCH_BYTES = str(4 << 20)
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app_name: str = "lumen",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs expect (UTC, AQE, Arrow, no UI)."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.forceDeleteTempCheckpointLocation", "true")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings that results and memory depend on.

    All stored times are UTC, so the session zone must be UTC for date parts,
    window boundaries and parsing to come out right. Batches for Python are
    limited by bytes, because ten thousand long texts would not fit a worker.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and staged output.

    Reads ``spark.checkpoint.dir`` from the session. When unset, a local run gets
    a new local folder. On a cluster that is an error: executors would write to
    their own disks, and nobody else could read it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or None
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="lumen-")
        spark.conf.set(CHECKPOINT_CONF, root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


_lock = threading.Lock()
#: Sessions that are inside ``short_lived_shuffles``: how often, and the setting to restore.
_inside: dict[SparkSession, tuple[int, str]] = {}
_stored: set[str] = set()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark removes a query's shuffle files as soon as the query ends.

    Threads may enter at the same time; the last one to leave restores the setting.
    """
    with _lock:
        count, before = _inside.get(spark, (0, spark.conf.get(CLEANUP_CONF)))
        _inside[spark] = count + 1, before
        spark.conf.set(CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _lock:
            count, before = _inside.pop(spark)
            if count > 1:
                _inside[spark] = count - 1, before
            else:
                spark.conf.set(CLEANUP_CONF, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into reliable shared storage and return the re-read plan.

    Used by iterative jobs so that plans stay short and a lost executor only
    recomputes from the last written step. Once the step is written nothing reads
    its shuffle files again, so Spark removes them at the end of the write.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    with short_lived_shuffles(spark):
        df.write.mode("errorifexists").parquet(path)
    _stored.add(path)
    return spark.read.schema(df.schema).parquet(path)


def discard(*frames: DataFrame) -> None:
    """Delete the copies that ``cut_lineage`` wrote for these frames. Nothing may read them any more.

    Other frames, and files that this process did not write, are left alone.
    """
    for df in frames:
        for file in df.inputFiles()[:1]:
            path = next((p for p in _stored if f"/{os.path.basename(p)}/" in file), None)
            if path:
                where = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
                where.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(where, True)
                _stored.discard(path)


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_dir(path: str) -> str:
    """Strip a ``file:`` scheme so that Python can see a local folder."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_dir(path: str) -> None:
    if is_local_path(path):
        os.makedirs(local_dir(path), exist_ok=True)
