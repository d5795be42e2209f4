"""Structured Streaming jobs over the message log.

Each job subscribes to topics of the log, removes redelivered records with
watermark-bounded state, applies event-time windows or keyed state, and
writes through a checkpointed, exactly-once sink (see ``lumen.streaming``).
The function returns a batch read of the sink's output. Given the ``run`` of an
earlier call, it goes on from that run's checkpoint and returns the output of
both. A watermark of three hours keeps every record: records arrive at most two
hours behind their neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.functions.text import letter_tokens, space_tokens
from lumen.operators.joins import small_side
from lumen.operators.ordering import top_k_per_group
from lumen.operators.text import clean_lexicon
from lumen.plans.tweets import sensor_readings
from lumen.sources.cells import CELL_COLUMNS
from lumen.sources.files import write_jdbc
from lumen.sources.tables import load, table_path, topic
from lumen.streaming import sinks
from lumen.streaming.sinks import StreamRun
from lumen.streaming.sources import dedupe_records, log_stream, parse_tweets
from lumen.streaming.state import count_runs, number_emissions, open_runs, running_counts

WATERMARK = "3 hours"
DEFAULT_KEYWORD = "NASA"
#: Neighbouring sliding windows that are summed in one task. They share most of their intervals,
#: so fewer copies travel; a larger number would put more of a busy minute into one task.
WINDOWS_TOGETHER = 4


def records(spark: SparkSession, data_dir: str, topics: Sequence[str] | None = None) -> DataFrame:
    """The message log as a stream, redeliveries removed."""
    return dedupe_records(log_stream(spark, table_path(data_dir, "topic_records"), topics), watermark=WATERMARK)


def tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_tweets(records(spark, data_dir, ["tweets"]))


def interval_start(ts: str | Column, seconds: int):
    """Start of the epoch-aligned half-open interval of ``seconds`` holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)) * seconds)


# ---------------------------------------------------------------- record projections

def tweet_stream_parse(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    out = tweets(spark, data_dir).select("partition", "offset", "event_time", "author", "text")
    return sinks.run_append(out, run or StreamRun(spark, "tweet_stream_parse"))


def stream_dedupe_records(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    out = records(spark, data_dir).select("topic", "partition", "offset", "key", "value", "ts")
    return sinks.run_append(out, run or StreamRun(spark, "stream_dedupe_records"))


def stream_format_records(spark: SparkSession, data_dir: str, topics: Sequence[str] = ("tweets", "lines", "sensor"),
                          preview: int = 5, run: StreamRun | None = None) -> DataFrame:
    """Every record with a display line ``topic,partition,offset,key,value``; each batch shows its first lines."""
    r = records(spark, data_dir, list(topics))
    line = F.concat_ws(",", "topic", F.col("partition").cast("string"), F.col("offset").cast("string"),
                       F.coalesce("key", F.lit("")), F.coalesce("value", F.lit("")))
    out = r.select("topic", "partition", "offset", "key", "value", line.alias("line"))
    run = run or StreamRun(spark, "stream_format_records")

    def handle(batch: DataFrame, batch_id: int, folder: str) -> None:
        written = f"{folder}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(written)
        spark.read.schema(batch.schema).parquet(written).select("line").show(preview, truncate=100)

    sinks.run_foreach(out, run, handle)
    if not sinks.path_exists(spark, run.output):
        return spark.createDataFrame([], out.schema)
    return spark.read.parquet(run.output).select(*out.columns)


def stream_offset_ranges(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """First offset, exclusive end offset and distinct records per topic and partition."""
    agg = records(spark, data_dir).groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("records"))
    return sinks.run_update(agg, run or StreamRun(spark, "stream_offset_ranges"), ["topic", "partition"])


# ---------------------------------------------------------------- windowed counts

def stream_window_record_counts(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Rolling record count of the tweet topic: 60-second windows sliding by 5 seconds.

    The stream keeps one count per 5-second interval; each window is the sum of its twelve
    intervals, which equals counting the window directly with a twelfth of the state.
    """
    r = records(spark, data_dir, ["tweets"])
    iv = interval_aggregate(r, 5, [], [F.count(F.lit(1)).alias("records")], run or StreamRun(spark, "stream_window_record_counts"))
    w = slide_from_intervals(iv, 5, 60, "records")
    return w.select("window_start", (F.col("window_start") + F.make_dt_interval(secs=F.lit(60))).alias("window_end"),
                    F.col("records").cast("bigint"))


def rank_authors(counts: DataFrame) -> DataFrame:
    """Rank = 1 + number of authors of the window with a higher count (ties share a rank).

    A window lies in one block; naming the block here ranks the rows where they were summed.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("block", "window_start").orderBy(F.desc("tweets"))
    return counts.withColumn("rank", F.rank().over(w).cast("int"))


def run_author_window_counts(stream: DataFrame, run: StreamRun) -> DataFrame:
    """Run (or resume) tweets per author in 60-second windows sliding by 5 seconds, ranked.

    The stream keeps per-author counts of 5-second intervals (bounded by the watermark);
    each window sums its twelve intervals when the result is read.
    """
    t = stream.where(F.col("author").isNotNull())
    iv = interval_aggregate(t, 5, ["author"], [F.count(F.lit(1)).alias("tweets")], run)
    w = slide_from_intervals(iv, 5, 60, "tweets", ["author"])
    w = w.select("block", "window_start", (F.col("window_start") + F.make_dt_interval(secs=F.lit(60))).alias("window_end"),
                 "author", F.col("tweets").cast("bigint"))
    return rank_authors(w).select("window_start", "window_end", "author", "tweets", "rank")


def tweet_author_window_counts(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    return run_author_window_counts(tweets(spark, data_dir), run or StreamRun(spark, "tweet_author_window_counts"))


def stream_top_authors(spark: SparkSession, data_dir: str, k: int = 5, run: StreamRun | None = None) -> DataFrame:
    """The k most active authors of every 5-second interval, ties by author."""
    t = tweets(spark, data_dir).where(F.col("author").isNotNull())
    agg = t.groupBy(F.window("ts", "5 seconds").start.alias("interval_start"), "author").agg(
        F.count(F.lit(1)).alias("tweets"))
    counts = sinks.run_update(agg, run or StreamRun(spark, "stream_top_authors"), ["interval_start", "author"])
    best = top_k_per_group(counts, ["interval_start"], [F.desc("tweets"), F.asc("author")], k)
    return best.select("interval_start", "rank", "author", "tweets")


def stream_filtered_author_counts(spark: SparkSession, data_dir: str, min_count: int = 2, prefix: str = "rm",
                                  run: StreamRun | None = None) -> DataFrame:
    """Per 5-second interval, authors seen at least ``min_count`` times or whose name starts with ``prefix``."""
    t = tweets(spark, data_dir).where(F.col("author").isNotNull())
    agg = t.groupBy(F.window("ts", "5 seconds").start.alias("interval_start"), "author").agg(
        F.count(F.lit(1)).alias("tweets"))
    counts = sinks.run_update(agg, run or StreamRun(spark, "stream_filtered_author_counts"), ["interval_start", "author"])
    keep = (F.col("tweets") >= min_count) | F.lower("author").startswith(prefix.lower())
    return counts.where(keep).select("interval_start", "author", "tweets")


def interval_aggregate(stream: DataFrame, seconds: int, keys: Sequence[str], aggs, run: StreamRun) -> DataFrame:
    """Aggregate a stream per epoch-aligned interval (and keys); returns the final per-interval rows.

    Grouping by ``window`` on the watermarked time lets the state store drop
    intervals once the watermark passes them.
    """
    agg = stream.groupBy(F.window("ts", f"{seconds} seconds").alias("w"), *keys).agg(*aggs)
    agg = agg.select(F.col("w.start").alias("interval_start"), *[c for c in agg.columns if c != "w"])
    return sinks.run_update(agg, run, ["interval_start", *keys])


def slide_from_intervals(intervals: DataFrame, interval_seconds: int, length_seconds: int,
                         value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Sums over sliding windows (slide = interval) from per-interval sums, with the ``block`` of each window.

    A window starting at s covers the intervals s, s + slide, ...; each interval
    row is sent to the blocks of neighbouring windows that hold it. A block has one
    row per key with a sum for each of its windows, NULL where none of them has the key.
    """
    def seconds(n: int):
        return F.make_dt_interval(secs=F.lit(n))

    length = interval_seconds * WINDOWS_TOGETHER
    latest = F.col("interval_start")
    earliest = latest - seconds(length_seconds - interval_seconds)
    blocks = F.sequence(interval_start(earliest, length), interval_start(latest, length), seconds(length))
    # a fixed number: rows multiply after this shuffle, so small partitions must not be merged by their size
    partitions = int(intervals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = intervals.select("interval_start", *keys, value, F.explode(blocks).alias("block")).repartition(partitions, "block")
    starts = [F.col("block") + seconds(interval_seconds * i) for i in range(WINDOWS_TOGETHER)]
    sums = [F.sum(F.when(start.between(earliest, latest), F.col(value))) for start in starts]
    summed = sent.groupBy("block", *keys).agg(F.array(*sums).alias("sums"))
    rows = summed.select("block", *keys, F.posexplode("sums").alias("at", value)).where(F.col(value).isNotNull())
    return rows.select("block", (F.col("block") + F.col("at") * seconds(interval_seconds)).alias("window_start"), *keys, value)


def stream_union_metrics(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """5-second interval counts and 60-second rolling counts (sliding by 5 seconds) as one labelled result.

    The stream keeps one state row per 5-second interval; each rolling count
    is the sum of the twelve intervals of its window.
    """
    r = records(spark, data_dir, ["tweets"])
    iv = interval_aggregate(r, 5, [], [F.count(F.lit(1)).alias("records")], run or StreamRun(spark, "stream_union_metrics"))
    rolling = slide_from_intervals(iv, 5, 60, "records")
    return (iv.select(F.lit("interval").alias("metric"), F.col("interval_start").alias("window_start"), "records")
            .unionByName(rolling.select(F.lit("rolling").alias("metric"), "window_start", "records")))


def stream_word_window_counts(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Word frequencies of the text-line topic per 5-second interval."""
    r = records(spark, data_dir, ["lines"])
    words = r.select("ts", F.explode(space_tokens("value")).alias("word"))
    return interval_aggregate(words, 5, ["word"], [F.count(F.lit(1)).alias("occurrences")],
                              run or StreamRun(spark, "stream_word_window_counts"))


def keyword_window_lines(spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD,
                         run: StreamRun | None = None) -> DataFrame:
    """Lines containing ``keyword``, once per 25-second window (sliding 10 s, offset 5 s) holding them."""
    r = records(spark, data_dir, ["lines"]).where(F.col("value").contains(keyword))
    out = r.select(F.window("ts", "25 seconds", "10 seconds", "5 seconds").start.alias("window_start"),
                   "partition", "offset", "value")
    return sinks.run_append(out, run or StreamRun(spark, "keyword_window_lines"))


def stream_interval_sums(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Pressure sums per 5-second interval inside each 10-second window sliding by 5 seconds.

    Each window holds two intervals and reports them separately, so the
    stream keeps per-interval sums and every interval is listed under the two
    windows that contain it.
    """
    s = sensor_readings(records(spark, data_dir, ["sensor"])).where(F.col("psi").isNotNull())
    iv = interval_aggregate(s, 5, [], [F.sum("psi").alias("psi_sum")], run or StreamRun(spark, "stream_interval_sums"))
    starts = F.array(F.col("interval_start"), F.col("interval_start") - F.make_dt_interval(secs=F.lit(5)))
    return iv.select(F.explode(starts).alias("window_start"), "interval_start", "psi_sum")


# ---------------------------------------------------------------- per-batch SQL and keyed state

def sensor_daily_stats(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Readings and mean pressure per sensor and date: each micro-batch is aggregated with SQL on
    its own session and merged into the running result."""
    s = sensor_readings(records(spark, data_dir, ["sensor"]))

    def partial(batch: DataFrame) -> DataFrame:
        batch.createOrReplaceTempView("sensor_batch")
        return batch.sparkSession.sql(
            "SELECT resid, date, COUNT(*) AS readings, SUM(psi) AS psi_sum, COUNT(psi) AS psi_n "
            "FROM sensor_batch GROUP BY resid, date")

    def merge(parts: DataFrame) -> DataFrame:
        g = parts.groupBy("resid", "date").agg(F.sum("readings").alias("readings"), F.sum("psi_sum").alias("s"),
                                               F.sum("psi_n").alias("n"))
        return g.select("resid", "date", F.col("readings").cast("bigint"), (F.col("s") / F.col("n")).alias("mean_psi"))

    return sinks.run_partials(s, run or StreamRun(spark, "sensor_daily_stats"), ["resid", "date"], partial, merge)


def stream_word_running_count(spark: SparkSession, data_dir: str, idle_seconds: int = 30,
                              run: StreamRun | None = None) -> DataFrame:
    """Running count per word, emitted per occurrence; a word idle for 30 seconds expires first."""
    def words(lines: DataFrame) -> DataFrame:
        return lines.select(F.explode(space_tokens("value")).alias("word"), "ts")

    run = run or StreamRun(spark, "stream_word_running_count")
    settled = sinks.run_append(running_counts(words(records(spark, data_dir, ["lines"])), idle_seconds), run)
    # the last hours of the log are behind no watermark yet: count them on from the open runs
    recent = topic(spark, data_dir, "lines").where(F.col("ts") >= sinks.settled_until(spark, run))
    return number_emissions(settled.unionByName(count_runs(words(recent), open_runs(settled), idle_seconds)))


# ---------------------------------------------------------------- sinks to other stores

def tweet_archive(spark: SparkSession, data_dir: str, keywords: Sequence[str] = (),
                  run: StreamRun | None = None) -> DataFrame:
    """Append tweets whose text contains any keyword (case-insensitive) to an archive folder."""
    t = tweets(spark, data_dir).where(F.col("text").isNotNull())
    if keywords:
        cond = F.lit(False)
        for k in keywords:
            cond = cond | F.lower("text").contains(k.lower())
        t = t.where(cond)
    out = t.select("partition", "offset", "event_time", "author", "text")
    return sinks.run_append(out, run or StreamRun(spark, "tweet_archive"))


def stream_to_cells(spark: SparkSession, data_dir: str, table_name: str = "tweets",
                    run: StreamRun | None = None) -> DataFrame:
    """Each tweet as author and text cells under row key '<partition>:<offset>', version = event time in ms."""
    t = tweets(spark, data_dir)
    key = F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string"))
    cells = t.select(key.alias("row_key"), F.unix_millis("event_time").alias("version"),
                     F.explode(F.array(F.struct(F.lit("author").alias("q"), F.col("author").alias("v")),
                                       F.struct(F.lit("text").alias("q"), F.col("text").alias("v")))).alias("c"))
    cells = cells.where(F.col("c.v").isNotNull()).select(
        F.lit(table_name).alias("table_name"), "row_key", F.lit("tweet").alias("family"),
        F.col("c.q").alias("qualifier"), F.col("c.v").alias("value"), "version")
    run = run or StreamRun(spark, "stream_to_cells")

    def handle(batch: DataFrame, batch_id: int, folder: str) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    sinks.run_foreach(cells, run, handle)
    if not sinks.path_exists(spark, run.output):
        return spark.createDataFrame([], "row_key string, family string, qualifier string, value string, version bigint")
    stored = spark.read.parquet(run.output).select(*CELL_COLUMNS)
    latest = stored.groupBy("table_name", "row_key", "family", "qualifier").agg(
        F.max_by("value", "version").alias("value"), F.max("version").alias("version"))
    return latest.select("row_key", "family", "qualifier", "value", "version")


def tweet_sentiment_stream(spark: SparkSession, data_dir: str, jdbc_url: str | None = None,
                           jdbc_table: str = "scored_tweets", text_output: str | None = None,
                           run: StreamRun | None = None) -> DataFrame:
    """Score tweets with the lexicon (a stream-static join) and keep a running mean per author.

    Every micro-batch of scored tweets is appended to a database table when
    ``jdbc_url`` is given and always written as delimited text.
    """
    t = tweets(spark, data_dir).where(F.col("author").isNotNull() & F.col("text").isNotNull())
    lex = small_side(clean_lexicon(load(spark, data_dir, "word_lexicon")))
    toks = t.select("partition", "offset", "author", "ts", F.explode(letter_tokens("text")).alias("token"))
    hits = toks.join(lex, "token")
    # the event time is part of the key, so the watermark bounds this per-tweet state
    scored = hits.groupBy("partition", "offset", "author", "ts").agg(F.avg("score").alias("score"))
    run = run or StreamRun(spark, "tweet_sentiment_stream")
    text_out = text_output or f"{run.root}/scored_text"

    def handle(batch: DataFrame, batch_id: int, folder: str) -> None:
        batch = batch.persist()
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
        batch.write.mode("overwrite").option("header", "true").csv(f"{text_out}/batch_id={batch_id}")
        if jdbc_url:
            write_jdbc(batch, jdbc_url, jdbc_table, mode="append")
        batch.unpersist()

    sinks.run_foreach(scored, run, handle, mode="update")
    if not sinks.path_exists(spark, run.output):
        return spark.createDataFrame([], "author string, tweets bigint, mean_score double")
    per_tweet = sinks.latest_by_key(spark, run.output, ["partition", "offset"], ["author", "score"])
    return per_tweet.groupBy("author").agg(F.count(F.lit(1)).alias("tweets"), F.avg("score").alias("mean_score"))



# ---------------------------------------------------------------- DuckDB statements of the same results

_REC_SQL = """
WITH rec AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_records),
tw AS (SELECT partition, "offset", ts,
              CASE WHEN json_valid(value) THEN json_extract_string(value, '$.user.screen_name') END AS author,
              CASE WHEN json_valid(value) THEN json_extract_string(value, '$.text') END AS text
       FROM rec WHERE topic = 'tweets')
"""

TWEET_STREAM_PARSE_SQL = _REC_SQL + """SELECT partition, "offset", ts AS event_time, author, text FROM tw"""

STREAM_DEDUPE_RECORDS_SQL = _REC_SQL + """SELECT topic, partition, "offset", key, value, ts FROM rec"""

STREAM_FORMAT_RECORDS_SQL = _REC_SQL + """
SELECT topic, partition, "offset", key, value,
       topic || ',' || CAST(partition AS VARCHAR) || ',' || CAST("offset" AS VARCHAR) || ',' || COALESCE(key, '') || ',' || value AS line
FROM rec
"""

STREAM_OFFSET_RANGES_SQL = _REC_SQL + """
SELECT topic, partition, MIN("offset") AS from_offset, MAX("offset") + 1 AS until_offset, COUNT(*)::BIGINT AS records
FROM rec GROUP BY 1, 2
"""

_SLIDE_SQL = """
w AS (SELECT to_timestamp(FLOOR(epoch_us(ts) / 5e6) * 5 - 5 * i) AS window_start, * FROM {src}, range(12) t(i))
"""

STREAM_WINDOW_RECORD_COUNTS_SQL = _REC_SQL + ", " + _SLIDE_SQL.format(src="(SELECT ts FROM rec WHERE topic = 'tweets')") + """
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, COUNT(*)::BIGINT AS records FROM w GROUP BY 1
"""

TWEET_AUTHOR_WINDOW_COUNTS_SQL = _REC_SQL + ", " + _SLIDE_SQL.format(src="(SELECT ts, author FROM tw WHERE author IS NOT NULL)") + """,
c AS (SELECT window_start, author, COUNT(*) AS tweets FROM w GROUP BY 1, 2)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, author, tweets::BIGINT AS tweets,
       (RANK() OVER (PARTITION BY window_start ORDER BY tweets DESC))::INTEGER AS rank FROM c
"""

STREAM_TOP_AUTHORS_SQL = _REC_SQL + """,
c AS (SELECT to_timestamp(FLOOR(epoch_us(ts) / 5e6) * 5) AS interval_start, author, COUNT(*) AS tweets FROM tw
      WHERE author IS NOT NULL GROUP BY 1, 2)
SELECT interval_start, rank::INTEGER AS rank, author, tweets::BIGINT AS tweets FROM
  (SELECT *, ROW_NUMBER() OVER (PARTITION BY interval_start ORDER BY tweets DESC, author) AS rank FROM c) WHERE rank <= 5
"""

STREAM_FILTERED_AUTHOR_COUNTS_SQL = _REC_SQL + """,
c AS (SELECT to_timestamp(FLOOR(epoch_us(ts) / 5e6) * 5) AS interval_start, author, COUNT(*) AS tweets FROM tw
      WHERE author IS NOT NULL GROUP BY 1, 2)
SELECT interval_start, author, tweets::BIGINT AS tweets FROM c WHERE tweets >= 2 OR starts_with(lower(author), 'rm')
"""

STREAM_UNION_METRICS_SQL = _REC_SQL + ", " + _SLIDE_SQL.format(src="(SELECT ts FROM rec WHERE topic = 'tweets')") + """
SELECT 'interval' AS metric, to_timestamp(FLOOR(epoch_us(ts) / 5e6) * 5) AS window_start, COUNT(*)::BIGINT AS records
FROM rec WHERE topic = 'tweets' GROUP BY 2
UNION ALL SELECT 'rolling', window_start, COUNT(*)::BIGINT FROM w GROUP BY 2
"""

STREAM_WORD_WINDOW_COUNTS_SQL = _REC_SQL + """,
t AS (SELECT to_timestamp(FLOOR(epoch_us(ts) / 5e6) * 5) AS interval_start, unnest(string_split(value, ' ')) AS word
      FROM rec WHERE topic = 'lines')
SELECT interval_start, word, COUNT(*)::BIGINT AS occurrences FROM t WHERE word <> '' GROUP BY 1, 2
"""

STREAM_INTERVAL_SUMS_SQL = _REC_SQL + """,
s AS (SELECT ts, TRY_CAST(string_split(value, ',')[3] AS DOUBLE) AS psi FROM rec WHERE topic = 'sensor' AND len(string_split(value, ',')) = 3),
i AS (SELECT to_timestamp(FLOOR(epoch_us(ts) / 5e6) * 5) AS interval_start, psi FROM s WHERE psi IS NOT NULL)
SELECT window_start, interval_start, SUM(psi) AS psi_sum FROM
  (SELECT interval_start AS window_start, interval_start, psi FROM i
   UNION ALL SELECT interval_start - INTERVAL 5 SECOND, interval_start, psi FROM i) GROUP BY 1, 2
"""

SENSOR_DAILY_STATS_SQL = _REC_SQL + """,
s AS (SELECT string_split(value, ',') AS f FROM rec WHERE topic = 'sensor')
SELECT f[1] AS resid, f[2] AS date, COUNT(*)::BIGINT AS readings, AVG(TRY_CAST(f[3] AS DOUBLE)) AS mean_psi
FROM s WHERE len(f) = 3 GROUP BY 1, 2
"""

TWEET_ARCHIVE_SQL = _REC_SQL + """SELECT partition, "offset", ts AS event_time, author, text FROM tw WHERE text IS NOT NULL"""

STREAM_TO_CELLS_SQL = _REC_SQL + """
SELECT CAST(partition AS VARCHAR) || ':' || CAST("offset" AS VARCHAR) AS row_key, 'tweet' AS family, 'author' AS qualifier,
       author AS value, CAST(FLOOR(epoch_us(ts) / 1000) AS BIGINT) AS version FROM tw WHERE author IS NOT NULL
UNION ALL
SELECT CAST(partition AS VARCHAR) || ':' || CAST("offset" AS VARCHAR), 'tweet', 'text', text, CAST(FLOOR(epoch_us(ts) / 1000) AS BIGINT) FROM tw WHERE text IS NOT NULL
"""

TWEET_SENTIMENT_STREAM_SQL = _REC_SQL + """,
lex AS (SELECT lower(trim(word)) AS token, AVG(sentiment) AS score FROM word_lexicon GROUP BY 1),
tok AS (SELECT partition, "offset", author, unnest(regexp_extract_all(lower(text), '\\p{L}+')) AS token FROM tw
        WHERE author IS NOT NULL AND text IS NOT NULL),
s AS (SELECT partition, "offset", author, AVG(score) AS score FROM tok JOIN lex USING (token) GROUP BY 1, 2, 3)
SELECT author, COUNT(*)::BIGINT AS tweets, AVG(score) AS mean_score FROM s GROUP BY author
"""

KEYWORD_WINDOW_LINES_SQL_TEMPLATE = _REC_SQL + """,
l AS (SELECT partition, "offset", value, ts FROM rec WHERE topic = 'lines' AND contains(value, '{keyword}')),
w AS (SELECT to_timestamp(FLOOR((epoch_us(ts) / 1e6 - 5) / 10) * 10 + 5 - 10 * i) AS window_start, * FROM l, range(3) t(i))
SELECT window_start, partition, "offset", value FROM w
WHERE window_start <= ts AND ts < window_start + INTERVAL 25 SECOND
"""

KEYWORD_WINDOW_LINES_SQL = KEYWORD_WINDOW_LINES_SQL_TEMPLATE.format(keyword=DEFAULT_KEYWORD)
