"""Time series and rankings over metric rows already deduplicated to one version per key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.measures import row_count, sum_or_zero
from tallyflow.functions.times import (
    DAY,
    HOUR,
    as_utc,
    floor_div,
    floor_time,
    timestamp_literal,
    to_micros,
    slot,
    time_bucket_start,
    utc_date,
)
from tallyflow.operators import parameters
from tallyflow.operators.parameters import is_mean
from tallyflow.operators.ranking import top_overall, top_per_group
from tallyflow.schemas import CHART_METRICS, PAGEVIEW, SERIES_KEY


def filter_window_range(
    metrics: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter to rows with `window_start` from `start` to `end` inclusive; None means unbounded.

    If the table is partitioned by `window_date`, partitions outside the range are pruned.
    """
    is_partitioned = "window_date" in metrics.columns
    if start:
        metrics = metrics.where(F.col("window_start") >= timestamp_literal(start))
        if is_partitioned:
            metrics = metrics.where(
                F.col("window_date") >= utc_date(timestamp_literal(start))
            )
    if end:
        metrics = metrics.where(F.col("window_start") <= timestamp_literal(end))
        if is_partitioned:
            metrics = metrics.where(
                F.col("window_date") <= utc_date(timestamp_literal(end))
            )
    return metrics


def filter_series(
    df: DataFrame, event_type: str | None, region: str | None
) -> DataFrame:
    """Filter by exact event type and region. None or an empty string matches all values."""
    for column, filter_value in zip(SERIES_KEY, (event_type, region)):
        if filter_value:
            df = df.where(F.col(column) == filter_value)
    return df


def range_scan(
    metrics: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    event_type: str | None = None,
    region: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Filter metrics by series and time range, defaulting to the 24 hours up to `now`."""
    now = as_utc(now or datetime.now(timezone.utc))
    metrics_in_range = filter_window_range(
        metrics, start or now - parameters.DEFAULT_RANGE, end or now
    )
    return filter_series(metrics_in_range, event_type, region)


def aggregate_metric(metric: str, weighted: bool = False) -> Column:
    """Return the aggregate for `metric`: a sum (0 if no values) or a mean (null if no values).

    Means weight all windows equally, or by event count if `weighted` is set.
    """
    value = F.col(metric)
    if not is_mean(metric):
        return sum_or_zero(value).cast("double")
    return _weighted_mean(value) if weighted else F.avg(value)


def ranking_order() -> list[Column]:
    """Order by `metric_value` descending, rounded so that floating-point error can't break ties."""
    return [F.round("metric_value", 4).desc_nulls_last(), F.asc("group_key")]


def fill_gaps(
    buckets: DataFrame,
    keys: Sequence[str],
    width_micros: Column,
    value_columns: Sequence[str],
) -> DataFrame:
    """Zero-fill missing buckets between each key's first and last bucket."""
    start = F.unix_micros("bucket_start")
    next_start = F.lead(start).over(Window.partitionBy(*keys).orderBy("bucket_start"))
    fill_end = F.coalesce(F.col("_following") - width_micros, start)
    return (
        buckets.withColumn("_following", next_start)
        .withColumn(
            "_start", F.explode(F.sequence(start, fill_end, width_micros.cast("long")))
        )
        .select(
            *keys,
            F.timestamp_micros("_start").alias("bucket_start"),
            *(
                F.when(start == F.col("_start"), F.col(c)).otherwise(0).alias(c)
                for c in value_columns
            ),
        )
    )


def timeseries(
    metrics: DataFrame,
    metric: str | None = None,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
    granularity: str | None = None,
    event_type: str | None = None,
    region: str | None = None,
    weighted: bool = False,
    now: datetime | None = None,
) -> DataFrame:
    """Return `bucket_start` and `metric_value` in time order, defaulting to hourly event counts.

    Interior gaps are zero-filled for sums and omitted for means. An unknown metric or granularity
    raises `InvalidParameter`.
    """
    metric = parameters.METRIC.resolve(metric)
    width = parameters.GRANULARITIES[parameters.GRANULARITY.resolve(granularity)]
    buckets = (
        range_scan(metrics, start, end, event_type, region, now)
        .groupBy(floor_time("window_start", width).alias("bucket_start"))
        .agg(aggregate_metric(metric, weighted).alias("metric_value"))
    )
    if is_mean(metric):
        return buckets.dropna().orderBy("bucket_start")
    return fill_gaps(buckets, [], F.lit(to_micros(width)), ["metric_value"]).orderBy(
        "bucket_start"
    )


def top_n(
    metrics: DataFrame,
    metric: str | None = None,
    *,
    dimension: str | None = None,
    limit: int | None = None,
    lookback: str | None = None,
    weighted: bool = False,
    now: datetime | None = None,
) -> DataFrame:
    """Rank groups by `metric`, returning `position`, `group_key` and `metric_value`.

    Defaults to the top ten regions of the last hour. Groups with a null metric are ranked last.
    Unsupported parameter values raise `InvalidParameter`.
    """
    metric = parameters.METRIC.resolve(metric)
    dimension = parameters.DIMENSION.resolve(dimension)
    limit = parameters.ROW_LIMIT.resolve(limit)
    lookback_duration = parameters.LOOKBACKS[parameters.LOOKBACK.resolve(lookback)]
    now = as_utc(now or datetime.now(timezone.utc))
    groups = (
        filter_window_range(metrics, now - lookback_duration, now)
        .groupBy(F.col(dimension).alias("group_key"))
        .agg(aggregate_metric(metric, weighted).alias("metric_value"))
    )
    return top_overall(groups, ranking_order(), limit).select(
        "position", *groups.columns
    )


def default_panels(metrics: DataFrame, now: datetime) -> DataFrame:
    """Build the default 24-hour dashboard panels: hourly events, hourly page views, top regions."""
    event_count = F.col("metric_value").cast("long").alias("event_count")
    position = F.row_number().over(Window.orderBy("bucket_start"))

    def build_chart(panel: str, event_type: str | None = None) -> DataFrame:
        hourly_counts = timeseries(metrics, event_type=event_type, now=now)
        return hourly_counts.withColumns({"panel": F.lit(panel), "position": position})

    charts = build_chart("events").union(build_chart("pageviews", PAGEVIEW))
    regions = top_n(metrics, lookback="24h", now=now).withColumn(
        "panel", F.lit("regions")
    )
    return charts.unionByName(regions, allowMissingColumns=True).select(
        "panel",
        "position",
        "bucket_start",
        F.col("group_key").alias("region"),
        event_count,
    )


def summed_series(metrics: DataFrame, width: timedelta = HOUR) -> DataFrame:
    """Sum event counts and revenue per series and bucket, zero-filling interior gaps."""
    value_columns = ["event_count", "purchase_total_usd"]
    buckets = metrics.groupBy(
        *SERIES_KEY, floor_time("window_start", width).alias("bucket_start")
    ).agg(*(sum_or_zero(name).alias(name) for name in value_columns))
    return fill_gaps(buckets, SERIES_KEY, F.lit(to_micros(width)), value_columns)


def averaged_series(metrics: DataFrame, width: timedelta = DAY) -> DataFrame:
    """Average both mean metrics per series and bucket, unweighted and weighted by event count."""
    mean_columns = [name for name in CHART_METRICS if is_mean(name)]
    return (
        metrics.withColumn("bucket_start", floor_time("window_start", width))
        .unpivot(
            [*SERIES_KEY, "bucket_start", "event_count"],
            mean_columns,
            "metric",
            "value",
        )
        .dropna(subset="value")
        .groupBy("metric", *SERIES_KEY, "bucket_start")
        .agg(
            row_count().alias("window_count"),
            F.avg("value").alias("mean_value"),
            _weighted_mean(F.col("value")).alias("weighted_value"),
        )
    )


def unpivot_dimensions(metrics: DataFrame) -> DataFrame:
    """Explode each row into one row per `dimension`, with that dimension's value as `group_key`."""
    dimensions = [
        F.struct(F.lit(name).alias("dimension"), F.col(name).alias("group_key"))
        for name in parameters.DIMENSION.allowed
    ]
    return metrics.select("*", F.inline(F.array(*dimensions)))


def leaderboards(metrics: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top regions and event types per day for each of the four metrics."""
    leaderboard_keys = ["window_date", "dimension"]
    daily_metrics = (
        unpivot_dimensions(metrics.withColumn("window_date", utc_date("window_start")))
        .groupBy(*leaderboard_keys, "group_key")
        .agg(*(aggregate_metric(metric).alias(metric) for metric in CHART_METRICS))
        .unpivot(
            [*leaderboard_keys, "group_key"],
            list(CHART_METRICS),
            "metric",
            "metric_value",
        )
    )
    ranked = top_per_group(
        daily_metrics, [*leaderboard_keys, "metric"], ranking_order(), limit
    )
    return ranked.select(
        *leaderboard_keys, "metric", "position", "group_key", "metric_value"
    )


def trends(metrics: DataFrame) -> DataFrame:
    """Compute hourly, trailing 24-hour, day-to-date and day-over-day event metrics per series."""
    hour = F.col("hour")
    count = F.col("event_count")
    previous_count = F.col("previous_day_count")
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(hour)
    day_window = Window.partitionBy(*SERIES_KEY, floor_div(hour, 24)).orderBy(hour)
    return (
        metrics.groupBy(*SERIES_KEY, slot("window_start", HOUR).alias("hour"))
        .agg(F.sum("event_count").alias("hourly"))
        .select(
            *SERIES_KEY,
            time_bucket_start(hour, HOUR).alias("hour_start"),
            F.col("hourly").alias("event_count"),
            F.sum("hourly")
            .over(series_window.rangeBetween(-23, 0))
            .alias("trailing_day_count"),
            F.sum("hourly").over(day_window).alias("day_to_date_count"),
            F.sum("hourly")
            .over(series_window.rangeBetween(-24, -24))
            .alias("previous_day_count"),
        )
        .withColumn(
            "change_pct", F.try_divide((count - previous_count) * 100.0, previous_count)
        )
    )


def _weighted_mean(value: Column) -> Column:
    weight = F.when(value.isNotNull(), F.col("event_count"))
    return F.try_divide(F.sum(value * weight), F.sum(weight))
