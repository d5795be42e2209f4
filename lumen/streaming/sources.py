"""Streaming sources for the message log.

Records have the layout of a Kafka record: ``topic, partition, offset, key,
value, ts``. In production the stream comes from Kafka (``kafka_stream``);
records landed as Parquet files are read with the file source
(``log_stream``), which gives the same columns and the same replay and
checkpoint behaviour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lumen.session import prepare

LOG_SCHEMA = "topic string, partition int, offset bigint, key string, value string, ts timestamp"

# The payload schema of a tweet record, declared rather than inferred.
TWEET_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("created_at", StringType()),
    StructField("text", StringType()),
    StructField("lang", StringType()),
    StructField("user", StructType([StructField("screen_name", StringType()), StructField("followers_count", LongType())])),
    StructField("retweet_count", LongType()),
])


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def log_stream(spark: SparkSession, path: str, topics: Sequence[str] | None = None,
               max_bytes_per_trigger: int = 64 << 30) -> DataFrame:
    """Subscribe to a list of topics of a message log landed as Parquet.

    A backlog is taken in the order in which its files landed, at most
    ``max_bytes_per_trigger`` a batch (or one file, if that is larger), so the
    watermark moves on and state is freed while it is worked off.

    ``path`` is a folder of record files, or one record file (read through its
    folder with a file-name filter, since the file source watches folders).
    """
    prepare(spark)
    reader = spark.readStream.schema(LOG_SCHEMA).option("maxBytesPerTrigger", max_bytes_per_trigger)
    if not _is_dir(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", name)
        path = folder
    df = reader.parquet(path)
    if topics:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str],
                 starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to Kafka topics and decode key and value as text (needs the Kafka connector)."""
    prepare(spark)
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets).load())
    return raw.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"), F.col("timestamp").alias("ts"))


def dedupe_records(df: DataFrame, keys: Sequence[str] = ("topic", "partition", "offset"),
                   watermark: str = "3 hours") -> DataFrame:
    """Drop redelivered records. On a stream the dedupe state is bounded by a watermark on ``ts``."""
    if df.isStreaming:
        return df.withWatermark("ts", watermark).dropDuplicatesWithinWatermark(list(keys))
    return df.dropDuplicates(list(keys))


def parse_tweets(records: DataFrame) -> DataFrame:
    """Decode tweet payloads to author and text, keeping the record's position and time.

    Invalid or truncated JSON, or a missing or null field, gives NULL. JSON
    escapes (``\\u00e9``) and raw non-ASCII characters decode to the same text.
    """
    p = F.from_json(F.col("value"), TWEET_SCHEMA, {"mode": "PERMISSIVE"})
    return records.select("partition", "offset", F.col("ts").alias("event_time"),
                          p["user"]["screen_name"].alias("author"), p["text"].alias("text"),
                          p["lang"].alias("lang"), p["retweet_count"].alias("retweet_count"), "ts")
