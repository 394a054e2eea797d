"""Count concurrent sessions and users with a sweep-line algorithm.

Each session produces two deltas, regardless of its length. Running sums turn the deltas into
non-overlapping intervals of constant concurrency, and only those intervals are exploded across
the time windows they overlap.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.times import floor_div, to_micros, time_bucket_start
from tallyflow.operators.ordered import (
    MergeableAggregate,
    with_window_aggregates,
    with_previous,
)
from tallyflow.operators.rollups import FIVE_MINUTES
from tallyflow.operators.skew import SplitWindow
from tallyflow.sources.scratch import materialize, releases_scratch

_WINDOWS_PER_BLOCK = 4096


@releases_scratch
def session_peaks(sessions: DataFrame, width: timedelta = FIVE_MINUTES) -> DataFrame:
    """Return open and started session counts and peak sessions and users per non-empty window."""
    since = F.col("since")
    until = F.col("until")
    window = F.col("window")
    first_window, last_window = (
        floor_div(ts, to_micros(width)) for ts in (since, until - 1)
    )
    blocks = F.sequence(
        *(floor_div(bound, _WINDOWS_PER_BLOCK) for bound in (first_window, last_window))
    )
    block_start = F.col("block") * _WINDOWS_PER_BLOCK
    block_windows = F.sequence(
        F.greatest(first_window, block_start),
        F.least(last_window, block_start + _WINDOWS_PER_BLOCK - 1),
    )

    window_start = window * to_micros(width)
    started = F.when(since >= window_start, F.col("starts")).otherwise(0)
    carried_over = F.when(since <= window_start, F.col("sessions") - started).otherwise(
        0
    )
    peak = F.max(
        F.struct("sessions", (-F.greatest(since, window_start)).alias("earliness"))
    )
    return (
        _concurrency_intervals(sessions)
        .withColumn("block", F.explode(blocks))
        .withColumn("window", F.explode(block_windows))
        .groupBy(time_bucket_start(window, width).alias("window_start"))
        .agg(
            F.sum(carried_over + started).alias("open_sessions"),
            F.sum(started).alias("started_sessions"),
            peak["sessions"].alias("peak_sessions"),
            F.timestamp_micros(-peak["earliness"]).alias("peak_at"),
            F.max("users").alias("peak_users"),
        )
    )


def _concurrency_intervals(sessions: DataFrame) -> DataFrame:
    """Count open `sessions` and `users` per [`since`, `until`) interval, and `starts` at `since`."""
    start = F.unix_micros("started_at")
    end = F.unix_micros("ended_at")
    endpoints = F.stack(F.lit(2), start, F.lit(1), end + 1, F.lit(-1)).alias(
        "moment", "change"
    )
    user_deltas = materialize(
        sessions.where(start <= end)
        .select("user_id", endpoints)
        .groupBy("user_id", "moment")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
    )
    user_sessions = F.col("own")
    delta = F.col("change")
    user_window = SplitWindow.sampled(user_deltas, ["user_id"], ["moment"])
    global_deltas = materialize(
        with_window_aggregates(
            user_deltas, user_window, running={"own": MergeableAggregate(F.sum, delta)}
        )
        .groupBy("moment")
        .agg(
            F.sum(delta).alias("change"),
            F.sum(
                (user_sessions > 0).cast("long") - (user_sessions > delta).cast("long")
            ).alias("arrivals"),
            F.sum("starts").alias("starts"),
        )
    )
    global_window = SplitWindow.sampled(global_deltas, [], ["moment"])
    running_aggs = {
        "sessions": MergeableAggregate(F.sum, delta),
        "users": MergeableAggregate(F.sum, F.col("arrivals")),
    }
    running_totals = materialize(
        with_window_aggregates(global_deltas, global_window, running_aggs)
    )
    return (
        with_previous(running_totals, global_window, "sessions", "users", "starts")
        .select(F.col("moment").alias("until"), "previous.*")
        .withColumnRenamed("moment", "since")
        .where(F.col("sessions") > 0)
    )
