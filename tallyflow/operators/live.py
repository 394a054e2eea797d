"""Live dashboard metrics: current snapshots, per-window error rates and snapshot history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.events import is_event_type, when_event_type
from tallyflow.functions.measures import (
    error_rate,
    gauge,
    health_band,
    or_zero,
    row_count,
    sum_or_zero,
)
from tallyflow.functions.times import (
    DAY,
    EPOCH,
    MICROSECOND,
    MINUTE,
    as_utc,
    floor_div,
    format_time,
    timestamp_literal,
    add_interval,
    slot,
    time_bucket_start,
)
from tallyflow.operators.ranking import first_per_group, top_per_group
from tallyflow.operators.requests import get_valid_requests
from tallyflow.operators.series import filter_window_range
from tallyflow.operators.versions import newest_version_first, with_series_key
from tallyflow.schemas import EVENT_TYPES, MEASURES, METRIC_KEY, PURCHASE, SYSTEM_ERROR
from tallyflow.sources.scratch import materialize

# Lookback period and row limits for the dashboard's current stats.
LOOKBACK = timedelta(minutes=10)
LATEST_ROWS_PER_TYPE = 5
MAX_EVENT_TYPES = 10

_COUNT_COLUMNS = (*EVENT_TYPES, "total")
_STATS_COLUMNS = (
    "event_type",
    "position",
    "total_count",
    "region",
    "window_start",
    *MEASURES,
)


def filter_recent_metrics(
    metrics: DataFrame, now: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return rows whose window starts at or after `now - lookback`, including future windows."""
    return filter_window_range(metrics, as_utc(now) - lookback, None)


def type_totals(recent_metrics: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the events (`total_count`) and metric rows (`metric_rows`) per event type."""
    return recent_metrics.groupBy(*group_cols, "event_type").agg(
        F.sum("event_count").alias("total_count"), row_count().alias("metric_rows")
    )


def latest_per_type(
    recent_metrics: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the latest rows per event type with their `position`, breaking ties by region."""
    return top_per_group(
        recent_metrics,
        [*group_cols, "event_type"],
        _newest_first(),
        LATEST_ROWS_PER_TYPE,
    )


def current_stats(metrics: DataFrame, now: datetime) -> DataFrame:
    """Return the latest rows and recent totals of the event types with the most metric rows."""
    recent_metrics = filter_recent_metrics(metrics, now)
    top_types = (
        type_totals(recent_metrics).orderBy(*_busiest_first()).limit(MAX_EVENT_TYPES)
    )
    return (
        latest_per_type(recent_metrics)
        .join(F.broadcast(top_types), "event_type")
        .select(*_STATS_COLUMNS)
    )


def serve_snapshots(requests: DataFrame, version_log: DataFrame) -> DataFrame:
    """Compute `current_stats` for each snapshot request from the log as of its request time."""
    valid_requests = get_valid_requests(requests, "snapshot").select(
        "request_id", "requested_at"
    )
    as_of_key = ["requested_at"]
    visible_versions = materialize(
        _versions_visible_at(valid_requests.select(*as_of_key).distinct(), version_log)
    )
    totals = type_totals(visible_versions, as_of_key)
    top_types = top_per_group(
        totals, as_of_key, _busiest_first(), MAX_EVENT_TYPES, "rank"
    )
    return (
        latest_per_type(visible_versions, as_of_key)
        .join(top_types, [*as_of_key, "event_type"])
        .join(valid_requests, as_of_key)
        .select("request_id", *_STATS_COLUMNS)
    )


def nested_stats(metrics: DataFrame, now: datetime) -> DataFrame:
    """Return `current_stats` as one row per event type, with its rows in the `latest` array."""
    row_struct = F.struct("position", "region", "window_start", *MEASURES)
    return (
        current_stats(metrics, now)
        .groupBy("event_type", "total_count")
        .agg(F.sort_array(F.collect_list(row_struct)).alias("latest"))
    )


def snapshot(
    metrics: DataFrame,
    now: datetime,
    max_purchase_rows: int | None = LATEST_ROWS_PER_TYPE,
) -> DataFrame:
    """Return one row of live metrics (0 without recent data) and the `event_type_counts` map.

    Revenue covers only the latest `max_purchase_rows` purchase rows, or the full lookback if None.
    """
    recent_metrics = filter_recent_metrics(metrics, now)
    purchases = recent_metrics.where(is_event_type(PURCHASE))
    if max_purchase_rows is not None:
        purchases = purchases.orderBy(*_newest_first()).limit(max_purchase_rows)
    revenue = purchases.agg(F.sum("purchase_total_usd")).scalar()
    counts_by_type = F.sort_array(F.collect_list(F.struct("event_type", "total_count")))
    return (
        type_totals(recent_metrics)
        .agg(
            *_event_count_aggregates("total_count"),
            F.map_from_entries(counts_by_type).alias("event_type_counts"),
        )
        .select(
            *_snapshot_columns(timestamp_literal(now), revenue), "event_type_counts"
        )
    )


def snapshot_payload(snapshots: DataFrame) -> DataFrame:
    """Project snapshots to the schema of the dashboard's JSON payload."""
    return snapshots.select(
        format_time("ts").alias("ts"),
        "event_type_counts",
        F.col("purchase_usd").alias("purchase_total_usd"),
        "error_rate",
    )


def window_error_rates(metrics: DataFrame) -> DataFrame:
    """Compute event and error counts, error rate, gauge and band per window across all series."""
    rate = F.col("error_rate")
    return (
        metrics.groupBy("window_start")
        .agg(
            F.sum("event_count").alias("total_count"),
            sum_or_zero(when_event_type(SYSTEM_ERROR, "event_count")).alias(
                "error_count"
            ),
        )
        .withColumn(
            "error_rate", error_rate(F.col("error_count"), F.col("total_count"))
        )
        .withColumns({"gauge": gauge(rate), "band": health_band(rate)})
    )


def build_snapshot_history(version_log: DataFrame) -> DataFrame:
    """Build a point-in-time snapshot as of the end of each minute that has a write.

    Each version is visible for an interval of minutes. Versions with the same interval are
    aggregated before exploding to minutes, so the work doesn't multiply with the number of series.
    """
    intervals = materialize(_visibility_intervals(version_log))
    interval_cols = ["first_minute", "last_minute"]

    def explode_minutes(df: DataFrame) -> DataFrame:
        return df.withColumn("minute", F.explode(F.sequence(*interval_cols))).drop(
            *interval_cols
        )

    def get_latest_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return top_per_group(df, keys, _newest_first(), LATEST_ROWS_PER_TYPE)

    counts = explode_minutes(
        intervals.groupBy(*interval_cols).agg(*_event_count_aggregates("event_count"))
    )
    purchases = get_latest_rows(
        explode_minutes(
            get_latest_rows(intervals.where(is_event_type(PURCHASE)), interval_cols)
        ),
        ["minute"],
    )
    writes = version_log.select(
        _first_visible_minute().alias("minute"), F.lit(True).alias("has_write")
    )
    return (
        writes.unionByName(counts, allowMissingColumns=True)
        .unionByName(
            purchases.select("minute", "purchase_total_usd"), allowMissingColumns=True
        )
        .groupBy("minute")
        .agg(
            F.bool_or("has_write").alias("has_write"),
            *(
                sum_or_zero(name).alias(name)
                for name in (*_COUNT_COLUMNS, "purchase_total_usd")
            ),
        )
        .where("has_write")
        .select(
            *_snapshot_columns(
                time_bucket_start(F.col("minute"), MINUTE), F.col("purchase_total_usd")
            )
        )
    )


def _versions_visible_at(request_times: DataFrame, version_log: DataFrame) -> DataFrame:
    """Return the latest version of each recent metric row as of each `requested_at`.

    A version is recent from `updated_at` until `window_start + LOOKBACK`. The range join to the
    request times is implemented as an equi-join on the few time buckets that this interval covers.
    """
    request_times = request_times.withColumn("slot", slot("requested_at", LOOKBACK))
    min_slot, max_slot = request_times.agg(
        or_zero(F.min("slot")), or_zero(F.max("slot"))
    ).first()
    updated_at = F.col("updated_at")
    expires_at = add_interval("window_start", LOOKBACK)
    first_slot = F.greatest(slot(updated_at, LOOKBACK), F.lit(min_slot))
    last_slot = F.least(slot(expires_at, LOOKBACK), F.lit(max_slot))
    versions = (
        filter_recent_metrics(with_series_key(version_log), EPOCH + min_slot * LOOKBACK)
        .withColumn(
            "slot",
            F.explode(
                F.when(first_slot <= last_slot, F.sequence(first_slot, last_slot))
            ),
        )
        .join(request_times, "slot")
        .where(F.col("requested_at").between(updated_at, expires_at))
    )
    return first_per_group(
        versions, ["requested_at", *METRIC_KEY], newest_version_first()
    )


def _visibility_intervals(version_log: DataFrame) -> DataFrame:
    """Return the minute intervals in which a version is recent and its key's latest, split by day.

    A window dated years in the future stays recent for years. Multi-day intervals are therefore
    limited to days with writes, whose count is bounded by the number of log segments.
    """
    first_minute = F.col("first_minute")
    last_minute = F.col("last_minute")
    day = F.col("day")
    minutes_per_day = DAY // MINUTE
    candidates = (
        with_series_key(version_log)
        .withColumn("first_minute", _first_visible_minute())
        .withColumn("last_minute", slot(add_interval("window_start", LOOKBACK), MINUTE))
        .where(first_minute <= last_minute)
    )
    versions = first_per_group(
        candidates, [*METRIC_KEY, "first_minute"], newest_version_first()
    )
    superseded_at = F.lead(first_minute).over(
        Window.partitionBy(*METRIC_KEY).orderBy(first_minute)
    )
    first_day = floor_div(first_minute, minutes_per_day)
    last_day = floor_div(last_minute, minutes_per_day)
    write_days = F.lit(
        version_log.agg(
            F.collect_set(floor_div(_first_visible_minute(), minutes_per_day))
        ).first()[0]
    )
    write_days_in_interval = F.filter(
        write_days.cast("array<long>"),
        lambda write_day: write_day.between(first_day, last_day),
    )
    days = F.when(first_day == last_day, F.array(first_day)).otherwise(
        write_days_in_interval
    )
    return (
        versions.withColumn("last_minute", F.least(last_minute, superseded_at - 1))
        .withColumn("day", F.explode(days))
        .select(
            *METRIC_KEY,
            "event_count",
            "purchase_total_usd",
            F.greatest(first_minute, day * minutes_per_day).alias("first_minute"),
            F.least(last_minute, (day + 1) * minutes_per_day - 1).alias("last_minute"),
        )
    )


def _first_visible_minute() -> Column:
    return slot(add_interval("updated_at", MINUTE - MICROSECOND), MINUTE)


def _busiest_first() -> list[Column]:
    return [F.desc("metric_rows"), F.asc("event_type")]


def _newest_first() -> list[Column]:
    return [F.desc("window_start"), F.asc("region")]


def _event_count_aggregates(count_col: str) -> list[Column]:
    counts_by_type = [
        sum_or_zero(when_event_type(event_type, count_col)).alias(event_type)
        for event_type in EVENT_TYPES
    ]
    return [*counts_by_type, sum_or_zero(count_col).alias("total")]


def _snapshot_columns(timestamp: Column, revenue: Column) -> list[Column | str]:
    return [
        timestamp.alias("ts"),
        *_COUNT_COLUMNS,
        F.bround(or_zero(revenue), 2).alias("purchase_usd"),
        error_rate(F.col(SYSTEM_ERROR), F.col("total")).alias("error_rate"),
    ]
