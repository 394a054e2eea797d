"""Tumbling-window metrics per event type and region.

All event types share one aggregation, so any window width needs one scan and one shuffle, and a
streaming query has one stateful operator. Map-side aggregation mitigates skew from hot keys.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.events import is_event_type, when_event_type, region_key
from tallyflow.functions.measures import row_count
from tallyflow.functions.times import MINUTE, timestamp_literal, format_interval
from tallyflow.schemas import (
    EVENT_TYPES,
    METRIC_KEY,
    PAGEVIEW,
    PURCHASE,
    SERIES_KEY,
    SEVERITIES,
    SEVERITY_COLUMNS,
    SYSTEM_ERROR,
    WINDOW_METRICS,
)

FIVE_MINUTES = timedelta(minutes=5)
FIFTEEN_MINUTES = timedelta(minutes=15)

# The event columns that metrics are computed from.
METRIC_INPUTS = (
    *SERIES_KEY,
    "event_ts",
    "service",
    "duration_ms",
    "amount_usd",
    "severity",
)

_WINDOW_COLUMNS = (*METRIC_KEY, "window_end")


def aggregate_windows(
    events: DataFrame, width: timedelta, **measures: Column
) -> DataFrame:
    """Aggregate `measures` by event type, region and non-empty epoch-aligned `event_ts` window."""
    window = F.window("event_ts", format_interval(width))
    return _aggregate(events, window, region_key(), measures)


def window_totals(
    events: DataFrame, width: timedelta, **extra_measures: Column
) -> DataFrame:
    """Compute per-window sums and counts of valid `events`. Unlike means, these are additive."""
    duration = when_event_type(PAGEVIEW, "duration_ms")
    amount = when_event_type(PURCHASE, "amount_usd")
    severity = when_event_type(SYSTEM_ERROR, "severity")
    return aggregate_windows(
        events,
        width,
        event_count=row_count(),
        duration_sum=F.sum(duration),
        duration_weight=F.count(duration),
        purchase_total_usd=F.sum(amount),
        amount_sum=F.sum(amount),
        amount_weight=F.count(amount),
        **{f"severity_{level}": F.count_if(severity == level) for level in SEVERITIES},
        **extra_measures,
    )


def metrics_to_totals(metrics: DataFrame) -> DataFrame:
    """Reconstruct totals from stored metric rows, weighting each mean by its `event_count`."""
    count = F.col("event_count")
    duration = F.col("avg_duration_ms")
    amount = F.col("avg_amount_usd")
    return metrics.select(
        *_WINDOW_COLUMNS,
        "event_count",
        (duration * count).alias("duration_sum"),
        F.when(duration.isNotNull(), count).alias("duration_weight"),
        "purchase_total_usd",
        (amount * count).alias("amount_sum"),
        F.when(amount.isNotNull(), count).alias("amount_weight"),
        *SEVERITY_COLUMNS,
    )


def roll_up_totals(totals: DataFrame, width: timedelta) -> DataFrame:
    """Sum `totals` into wider windows. Each row is assigned in full by its `window_start`."""
    sums = {name: F.sum(name) for name in totals.columns if name not in _WINDOW_COLUMNS}
    return _aggregate(
        totals, F.window("window_start", format_interval(width)), F.col("region"), sums
    )


def with_means(totals: DataFrame) -> DataFrame:
    """Add the mean duration and amount to `totals`; a zero or null weight yields null."""
    return totals.withColumns(
        {
            "avg_duration_ms": F.try_divide("duration_sum", "duration_weight"),
            "avg_amount_usd": F.try_divide("amount_sum", "amount_weight"),
        }
    )


def totals_to_metrics(totals: DataFrame) -> DataFrame:
    """Convert totals to metric rows."""
    return with_means(totals).select(*WINDOW_METRICS.names)


def window_metrics(events: DataFrame, width: timedelta = FIVE_MINUTES) -> DataFrame:
    """Compute window metrics from a batch or streaming DataFrame of valid `events`."""
    return totals_to_metrics(window_totals(events, width))


def window_metrics_for_type(
    events: DataFrame, event_type: str, width: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Compute metrics for one event type. The union of all three types equals `window_metrics`."""
    if event_type not in EVENT_TYPES:
        raise ValueError(
            f"event_type must be one of {', '.join(EVENT_TYPES)}, got {event_type!r}"
        )
    return window_metrics(events.where(is_event_type(event_type)), width)


def with_write_timestamp(
    df: DataFrame, timestamp: datetime | None = None, name: str = "updated_at"
) -> DataFrame:
    """Add a write time column set to `timestamp`, defaulting to the current time.

    A replayed micro-batch gets its original timestamp.
    """
    return df.withColumn(
        name, timestamp_literal(timestamp) if timestamp else F.current_timestamp()
    )


def with_width_minutes(metrics: DataFrame, width: timedelta) -> DataFrame:
    """Prepend a `width_minutes` column so that different window widths can share a table."""
    return metrics.select(
        F.lit(width // MINUTE).alias("width_minutes"), *WINDOW_METRICS.names
    )


def _aggregate(
    df: DataFrame, window: Column, region: Column, measures: dict[str, Column]
) -> DataFrame:
    return (
        df.groupBy(window, "event_type", region.alias("region"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select(
            *SERIES_KEY,
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *measures,
        )
    )
