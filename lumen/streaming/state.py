"""Keyed state for streams: running counts that expire after an idle gap.

Records arrive out of order, so an occurrence is counted only once the
watermark has passed it: from then on nothing older can come. Until then its
time waits in the key's state, eight bytes each. The state also holds the open
run (start, latest occurrence, total) and goes away when the run expires.

The stream therefore writes final rows only. ``count_runs`` counts what the
watermark has not reached yet, and ``number_emissions`` numbers the rows of a
key from the lengths of its runs, so no counter has to outlive a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT_SCHEMA = "word string, run_start timestamp, event_time timestamp, total bigint, expired boolean"
EMIT_ROWS = 100_000
STATE_SCHEMA = "waiting binary, run_start bigint, last bigint, total bigint"


def fold_occurrences(times: np.ndarray, idle_us: int, start: int | None, last: int | None, total: int):
    """Count sorted times (microseconds) on from the open run; ``total`` 0 means that none is open.

    Returns the arrays run start, time, total and expired of the emitted rows, and
    the run open after them. A time at least ``idle_us`` after the one before it
    ends that run, which emits its total at its last time + ``idle_us``.
    """
    if not total:
        start = last = times[0]
    at = np.arange(len(times))
    previous = np.concatenate([[last], times[:-1]])
    begins = times - previous >= idle_us
    first = np.maximum.accumulate(np.where(begins, at, -total))
    starts = np.where(first < 0, start, times[np.maximum(first, 0)])
    totals = at - first + 1
    ended_starts = np.concatenate([[start], starts[:-1]])[begins]
    ended_totals = np.concatenate([[total], totals[:-1]])[begins]
    rows = (np.concatenate([starts, ended_starts]), np.concatenate([times, previous[begins] + idle_us]),
            np.concatenate([totals, ended_totals]), np.repeat([False, True], [len(times), begins.sum()]))
    return rows, (int(starts[-1]), int(times[-1]), int(totals[-1]))


def make_counter(idle_us: int):
    """The state function: count what the watermark has passed, keep the rest waiting.

    A timeout fires when its time in milliseconds is below the watermark. It is set to
    the earliest moment at which a waiting time or the end of the open run is settled.
    """

    def rows(word, starts, times, totals, expired) -> pd.DataFrame:
        return pd.DataFrame({"word": word, "run_start": pd.to_datetime(starts, unit="us"),
                             "event_time": pd.to_datetime(times, unit="us"), "total": totals, "expired": expired})

    def count(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        settled = max(state.getCurrentWatermarkMs(), 0) * 1000
        waiting, start, last, total = state.get if state.exists else (b"", None, None, 0)
        # copies, as a view of one column would keep its whole batch in memory
        arrived = [] if state.hasTimedOut else [np.array(b["ts_us"], np.int64) for b in batches]
        times = np.concatenate([np.frombuffer(waiting, np.int64), *arrived])
        del arrived
        times.sort()
        ready, later = np.split(times, [np.searchsorted(times, settled)])
        for first in range(0, len(ready), EMIT_ROWS):
            emitted, (start, last, total) = fold_occurrences(ready[first:first + EMIT_ROWS], idle_us, start, last, total)
            yield rows(key[0], *emitted)
        if total and last + idle_us <= settled:
            yield rows(key[0], [start], [last + idle_us], [total], [True])
            start, last, total = None, None, 0
        deadlines = [int(later[0]) // 1000] if len(later) else []
        if total:
            deadlines.append(-(-(last + idle_us) // 1000) - 1)
        if deadlines:
            state.update((later.tobytes(), start, last, total))
            state.setTimeoutTimestamp(min(deadlines))
        elif state.exists:
            state.remove()

    return count


def running_counts(occurrences: DataFrame, idle_seconds: int = 30) -> DataFrame:
    """The settled emissions of a stream of ``word, ts`` that carries a watermark on ``ts``."""
    rows = occurrences.select("word", "ts", F.unix_micros("ts").alias("ts_us"))
    return rows.groupBy("word").applyInPandasWithState(
        make_counter(idle_seconds * 1_000_000), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def open_runs(emitted: DataFrame) -> DataFrame:
    """The runs among settled emissions that have not expired: ``word, run_start, ts, total``."""
    runs = emitted.groupBy("word", "run_start").agg(
        F.max("event_time").alias("ts"), F.max("total").alias("total"), F.bool_or("expired").alias("ended"))
    return runs.where(~F.col("ended")).drop("ended")


def count_runs(occurrences: DataFrame, runs: DataFrame | None = None, idle_seconds: int = 30) -> DataFrame:
    """All emissions of a bounded table of ``word, ts``, counting on from the open ``runs``; every run ends."""
    rows = occurrences.select("word", "ts", F.lit(1).cast("bigint").alias("n"), F.lit(None).cast("timestamp").alias("start"))
    if runs is not None:
        rows = rows.unionByName(runs.select("word", "ts", F.col("total").alias("n"), F.col("run_start").alias("start")))
    # an open run comes before an occurrence at the same time
    by_time = Window.partitionBy("word").orderBy("ts", F.col("start").isNull())
    gap = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(by_time))
    rows = rows.withColumn("new", F.coalesce(gap >= idle_seconds * 1_000_000, F.lit(False)).cast("int"))
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("run", F.sum("new").over(so_far))
    in_run = Window.partitionBy("word", "run").orderBy("ts", F.col("start").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("word", "run", "start", "ts", F.sum("n").over(in_run).alias("total"),
                       F.first(F.coalesce("start", "ts")).over(in_run).alias("run_start"))
    counted = rows.where(F.col("start").isNull()).select("word", "run_start", F.col("ts").alias("event_time"), "total",
                                                         F.lit(False).alias("expired"))
    ends = rows.groupBy("word", "run_start").agg(F.max("ts").alias("ts"), F.max("total").alias("total"))
    return counted.unionByName(ends.select(
        "word", "run_start", (F.col("ts") + F.make_dt_interval(secs=F.lit(idle_seconds))).alias("event_time"), "total",
        F.lit(True).alias("expired")))


def number_emissions(emitted: DataFrame) -> DataFrame:
    """``word, seq, event_time, total, expired``: a key's emissions numbered from 1.

    Only one row per run is put in order. Within a run the total is the number.
    """
    runs = emitted.groupBy("word", "run_start").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("word").orderBy("run_start").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("word", "run_start", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    seq = F.col("before") + F.col("total") + F.col("expired").cast("int")
    return emitted.join(runs, ["word", "run_start"]).select("word", seq.alias("seq"), "event_time", "total", "expired")
