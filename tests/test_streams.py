import collections
import datetime as dt
import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lumen.plans import streams as st
from lumen.sources.tables import load, topic
from lumen.streaming import sinks
from lumen.streaming.sinks import StreamRun
from lumen.streaming.state import fold_occurrences, make_counter
from tests.helpers import assert_matches_sql, assert_same_rows, duck

CASES = [
    (st.tweet_stream_parse, st.TWEET_STREAM_PARSE_SQL),
    (st.stream_dedupe_records, st.STREAM_DEDUPE_RECORDS_SQL),
    (st.stream_format_records, st.STREAM_FORMAT_RECORDS_SQL),
    (st.stream_offset_ranges, st.STREAM_OFFSET_RANGES_SQL),
    (st.stream_window_record_counts, st.STREAM_WINDOW_RECORD_COUNTS_SQL),
    (st.tweet_author_window_counts, st.TWEET_AUTHOR_WINDOW_COUNTS_SQL),
    (st.stream_top_authors, st.STREAM_TOP_AUTHORS_SQL),
    (st.stream_filtered_author_counts, st.STREAM_FILTERED_AUTHOR_COUNTS_SQL),
    (st.stream_union_metrics, st.STREAM_UNION_METRICS_SQL),
    (st.stream_word_window_counts, st.STREAM_WORD_WINDOW_COUNTS_SQL),
    (st.stream_interval_sums, st.STREAM_INTERVAL_SUMS_SQL),
    (st.sensor_daily_stats, st.SENSOR_DAILY_STATS_SQL),
    (st.tweet_archive, st.TWEET_ARCHIVE_SQL),
    (st.stream_to_cells, st.STREAM_TO_CELLS_SQL),
    (st.tweet_sentiment_stream, st.TWEET_SENTIMENT_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_stream_jobs_match_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_matches_sql(job(spark, d), d, sql, digits=8)


def test_keyword_windows_with_a_word_that_occurs(spark, data_dir):
    word = duck(data_dir).sql("SELECT string_split(value, ' ')[1] FROM topic_records WHERE topic = 'lines' AND value <> '' LIMIT 1").fetchall()[0][0]
    out = st.keyword_window_lines(spark, data_dir, keyword=word)
    assert out.count() > 0
    assert_matches_sql(out, data_dir, st.KEYWORD_WINDOW_LINES_SQL_TEMPLATE.format(keyword=word))


def test_sliding_windows_are_summed_and_ranked_after_one_shuffle(spark):
    rng = random.Random(2)
    start = dt.datetime(1969, 12, 31, 23, 58, tzinfo=dt.timezone.utc)
    rows = {(start + dt.timedelta(seconds=5 * rng.choice([0, 1, 2, 30, rng.randint(0, 60)])), rng.choice("aAbcdé")): rng.randint(1, 4)
            for _ in range(150)}
    intervals = spark.createDataFrame([(*k, n) for k, n in rows.items()], "interval_start timestamp, author string, tweets long")
    ranked = st.rank_authors(st.slide_from_intervals(intervals, 5, 60, "tweets", ["author"]))
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    want = collections.defaultdict(collections.Counter)
    for (ts, author), n in rows.items():
        for i in range(12):
            want[ts - dt.timedelta(seconds=5 * i)][author] += n
    got = ranked.select(F.unix_seconds("window_start"), "author", "tweets", "rank").collect()
    assert_same_rows([tuple(r) for r in got], [
        (int(w.timestamp()), author, n, 1 + sum(m > n for m in counts.values()))
        for w, counts in want.items() for author, n in counts.items()])


def test_only_hours_of_several_batches_are_compared(spark, tmp_path):
    def at(hour, minute=0):
        return None if hour is None else dt.datetime(2024, 3, 1, hour, minute, tzinfo=dt.timezone.utc)

    batches = [[(at(1), "a", 1), (at(2), "a", 2), (at(2, 30), None, 3), (at(None), "a", 4)],
               [(at(2), "a", 5), (at(2, 59), "b", None), (at(3), "a", 6), (at(None), "a", None)], []]
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, "t timestamp, word string, n long").write.parquet(f"{tmp_path}/batch_id={i}")
    rows = spark.read.parquet(str(tmp_path))
    compared = rows.where(sinks.in_shared_hours(rows, "t")).select("n").collect()
    assert_same_rows([tuple(r) for r in compared], [(2,), (3,), (4,), (5,), (None,), (None,)])
    got = sinks.latest_by_key(spark, str(tmp_path), ["t", "word"], ["n"]).select(F.unix_seconds("t"), "word", "n").collect()
    want = [(at(1), "a", 1), (at(2), "a", 5), (at(2, 30), None, 3), (at(2, 59), "b", None), (at(3), "a", 6), (None, "a", None)]
    assert_same_rows([tuple(r) for r in got], [(t and int(t.timestamp()), word, n) for t, word, n in want])


def count_in_a_loop(occurrences, idle=dt.timedelta(seconds=30)):
    """(word, seq, time, total, expired) for pairs of word and time, one occurrence after the other."""
    out = []
    for word, group in itertools.groupby(sorted(occurrences), key=lambda o: o[0]):
        seq = total = 0
        last = None
        for _, ts in [*group, (word, dt.datetime.max)]:
            if last is not None and ts - last >= idle:
                seq, out = seq + 1, [*out, (word, seq + 1, last + idle, total, True)]
                total = 0
            if ts != dt.datetime.max:
                seq, total, last = seq + 1, total + 1, ts
                out.append((word, seq, ts, total, False))
    return out


def in_legs(spark, data_dir, folder, job):
    """Run ``job`` on a log that lands in three parts, stopping after each; half of the records land 100 minutes late."""
    log = load(spark, data_dir, "topic_records")
    landed = F.col("ts") + F.when(F.col("offset") % 2 == 0, F.expr("INTERVAL 100 MINUTES")).otherwise(F.expr("INTERVAL 0 MINUTES"))
    first, last = log.agg(F.min("ts"), F.max("ts")).first()
    cuts = [dt.datetime.min.replace(year=1900), first + (last - first) / 3, first + (last - first) * 2 / 3, dt.datetime(9000, 1, 1)]
    run = StreamRun(spark, "legs", root=f"{folder}/run")
    for start, end in itertools.pairwise(cuts):
        part = log.where((landed >= F.lit(start)) & (landed < F.lit(end)))
        part.coalesce(1).write.mode("append").parquet(f"{folder}/topic_records.parquet")
        out = job(spark, str(folder), run=run)
    return out


@pytest.mark.parametrize("job,sql", [
    (st.tweet_stream_parse, st.TWEET_STREAM_PARSE_SQL), (st.tweet_archive, st.TWEET_ARCHIVE_SQL),
    (st.stream_to_cells, st.STREAM_TO_CELLS_SQL), (st.sensor_daily_stats, st.SENSOR_DAILY_STATS_SQL),
    (st.stream_word_window_counts, st.STREAM_WORD_WINDOW_COUNTS_SQL)],
    ids=lambda x: getattr(x, "__name__", ""))
def test_restarted_jobs_neither_lose_nor_repeat_rows(spark, data_dir, tmp_path, job, sql):
    assert_matches_sql(in_legs(spark, data_dir, tmp_path, job), data_dir, sql, digits=8)


@pytest.mark.parametrize("legs", [False, True])
def test_running_count_equals_a_plain_loop(spark, data_dir, tmp_path, legs):
    job = st.stream_word_running_count
    got = in_legs(spark, data_dir, tmp_path, job) if legs else job(spark, data_dir)
    lines = topic(spark, data_dir, "lines").select("value", "ts").collect()
    want = count_in_a_loop((w, r.ts) for r in lines for w in (r.value or "").split(" ") if w)
    assert_same_rows([tuple(r) for r in got.collect()], want)


def test_fold_goes_on_from_the_open_run():
    rng = random.Random(1)
    for _ in range(500):
        times = np.array(sorted(rng.randint(0, 300) for _ in range(rng.randint(2, 12))), dtype=np.int64)
        cut = rng.randint(1, len(times) - 1)
        whole, end = fold_occurrences(times, 30, None, None, 0)
        a, run = fold_occurrences(times[:cut], 30, None, None, 0)
        b, same_end = fold_occurrences(times[cut:], 30, *run)
        assert end == same_end
        assert sorted(zip(*whole)) == sorted([*zip(*a), *zip(*b)])


def test_a_frequent_word_is_emitted_in_bounded_frames():
    class State:
        exists = hasTimedOut = False
        getCurrentWatermarkMs = staticmethod(lambda: 10 ** 12)

    times = pd.DataFrame({"ts_us": np.arange(250_000)})
    frames = list(make_counter(30_000_000)(("word",), iter([times]), State()))
    assert max(map(len, frames)) <= 100_000
    rows = pd.concat(frames)
    assert rows["total"].tolist() == [*range(1, 250_001), 250_000] and rows["expired"].sum() == 1
