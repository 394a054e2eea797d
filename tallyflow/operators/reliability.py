"""Error analytics: recurring error signatures, spike detection and incident impact on sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.events import is_event_type, or_unknown
from tallyflow.functions.measures import CRITICAL_RATE, or_zero, row_count
from tallyflow.functions.text import signature
from tallyflow.functions.times import HOUR, floor_div, slot, time_bucket_start
from tallyflow.operators.ordered import MergeableAggregate, with_window_aggregates
from tallyflow.operators.rollups import FIVE_MINUTES
from tallyflow.operators.selection import errors, filter_user_activity, valid
from tallyflow.operators.skew import SplitWindow
from tallyflow.schemas import PURCHASE, SESSION_KEY, SYSTEM_ERROR
from tallyflow.sources.scratch import materialize

_WINDOWS_PER_CHUNK = 1024


def service_errors(events: DataFrame) -> DataFrame:
    """Return valid error events, defaulting a missing service to 'unknown'."""
    return errors(events).withColumn("service", or_unknown("service"))


def timeline_window() -> SplitWindow:
    """Return a global `SplitWindow` ordered by the time bucket index in the `window` column."""
    return SplitWindow.fixed(
        [], ["window"], floor_div(F.col("window"), _WINDOWS_PER_CHUNK)
    )


def group_errors_by_signature(events: DataFrame) -> DataFrame:
    """Aggregate errors by service and message signature."""
    return (
        service_errors(events)
        .groupBy("service", signature("message").alias("signature"))
        .agg(
            row_count().alias("error_count"),
            F.count_if(F.col("severity") == "critical").alias("critical_count"),
            F.count_distinct("error_code").alias("code_count"),
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
        )
    )


def detect_hourly_spikes(
    events: DataFrame,
    baseline_hours: int = 24,
    z_threshold: int = 3,
    min_errors: int = 5,
) -> DataFrame:
    """Flag each service's hourly error counts that spike above its rolling baseline.

    Hours without errors have no row. They add nothing to the sums, so they count as 0 without gap
    filling. Integer arithmetic prevents rounding errors for counts exactly on the threshold.
    """
    error_count = F.col("error_count").cast("decimal(18, 0)")
    baseline_window = (
        Window.partitionBy("service").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    total = F.col("total")
    sum_of_squares = F.col("squares")
    scaled_variance = sum_of_squares * baseline_hours - total * total
    scaled_deviation = error_count * baseline_hours - total
    is_spike = (
        (error_count >= min_errors)
        & (scaled_deviation > 0)
        & (scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2)
    )
    return (
        service_errors(events)
        .groupBy("service", slot("event_ts", HOUR).alias("hour"))
        .agg(row_count().alias("error_count"))
        .withColumn("total", or_zero(F.sum(error_count).over(baseline_window)))
        .withColumn(
            "squares", or_zero(F.sum(error_count * error_count).over(baseline_window))
        )
        .select(
            "service",
            time_bucket_start(F.col("hour"), HOUR).alias("hour_start"),
            "error_count",
            (total.cast("double") / baseline_hours).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / baseline_hours).alias("baseline_stddev"),
            is_spike.alias("is_spike"),
        )
    )


def incident_impact(
    events: DataFrame, window_duration: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Count the errors and overlapping sessions of each incident.

    An incident is a run of consecutive windows with a critical error rate. Its session count is
    the number started by its end minus the number ended before its start. Both are running totals
    over the windows, which avoids joining sessions to incidents.
    """
    window_index = F.col("window")
    traffic = (
        valid(events)
        .groupBy(slot("event_ts", window_duration).alias("window"))
        .agg(
            row_count().alias("events"),
            F.count_if(is_event_type(SYSTEM_ERROR)).alias("errors"),
        )
    )
    timeline = materialize(
        traffic.join(
            _count_session_boundaries(events, window_duration), "window", "full"
        ).fillna(0)
    )
    is_critical = (F.col("errors") > 0) & (
        F.col("errors") * 100 >= F.col("events") * CRITICAL_RATE
    )
    running_aggs = {
        name: MergeableAggregate(F.sum, F.col(name))
        for name in ("begun", "over", "buying_begun", "buying_over")
    }
    running_aggs["critical_so_far"] = MergeableAggregate(
        F.sum, is_critical.cast("long")
    )
    return (
        with_window_aggregates(timeline, timeline_window(), running_aggs)
        .where(is_critical)
        .groupBy((window_index - F.col("critical_so_far")).alias("incident"))
        .agg(
            time_bucket_start(F.min(window_index), window_duration).alias(
                "incident_start"
            ),
            time_bucket_start(F.max(window_index) + 1, window_duration).alias(
                "incident_end"
            ),
            F.sum("events").alias("event_count"),
            F.sum("errors").alias("error_count"),
            (F.max("begun") - F.min("over")).alias("touched_sessions"),
            (F.max("buying_begun") - F.min("buying_over")).alias("buying_sessions"),
        )
        .drop("incident")
    )


def _count_session_boundaries(
    events: DataFrame, window_duration: timedelta
) -> DataFrame:
    """Count the sessions that start in each window and those that ended in the previous one."""
    boundaries = F.array(
        slot(F.min("event_ts"), window_duration),
        slot(F.max("event_ts"), window_duration) + 1,
    )
    is_start = F.col("edge") == 0
    has_purchase = F.col("bought")
    return (
        filter_user_activity(events, "session_id")
        .groupBy(*SESSION_KEY)
        .agg(
            boundaries.alias("edges"),
            F.bool_or(is_event_type(PURCHASE)).alias("bought"),
        )
        .select(has_purchase, F.posexplode("edges").alias("edge", "window"))
        .groupBy("window")
        .agg(
            F.count_if(is_start).alias("begun"),
            F.count_if(~is_start).alias("over"),
            F.count_if(is_start & has_purchase).alias("buying_begun"),
            F.count_if(~is_start & has_purchase).alias("buying_over"),
        )
    )
