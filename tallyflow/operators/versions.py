"""Latest-version queries and version audits for the append-only metrics log.

Every batch logs the running total of each key it changed. Summing the raw log counts an event
once per version, so queries start from `get_latest_versions`.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.events import or_unknown
from tallyflow.functions.measures import row_count, sum_or_zero
from tallyflow.functions.times import (
    floor_div,
    to_micros,
    millis_between,
    add_interval,
    utc_date,
)
from tallyflow.operators.ordered import with_previous
from tallyflow.operators.percentiles import exact_percentiles
from tallyflow.operators.ranking import first_per_group
from tallyflow.operators.rollups import FIVE_MINUTES
from tallyflow.operators.skew import SplitWindow
from tallyflow.schemas import MEASURES, METRIC_KEY, METRICS_LOG, SERIES_KEY, UNKNOWN

# How soon after its end a window should have its final totals.
SETTLING_THRESHOLD = timedelta(minutes=10)

_VERSION_ORDER = ("updated_at", "doc_id")


def with_series_key(log_df: DataFrame) -> DataFrame:
    """Replace null regions in the log with 'unknown' to match the keyed table."""
    return log_df.withColumn("region", or_unknown("region"))


def newest_version_first() -> list[Column]:
    """Return the sort order for a key's versions: `updated_at`, then `doc_id`, both descending."""
    return [F.desc(name) for name in _VERSION_ORDER]


def get_latest_versions(log_df: DataFrame, region: str | None = None) -> DataFrame:
    """Return the latest version of each key, optionally filtered to one region.

    Downstream projections, and filters on event type and window, are still pushed down to the scan.
    """
    if region:
        matches_region = F.col("region") == region
        log_df = log_df.where(
            matches_region | F.isnull("region") if region == UNKNOWN else matches_region
        )
    return first_per_group(with_series_key(log_df), METRIC_KEY, newest_version_first())


def compact_versions(log_df: DataFrame) -> DataFrame:
    """Return the latest version of each key along with the key's `version_count`."""
    value_cols = [
        name for name in METRICS_LOG.names if name not in (*METRIC_KEY, *_VERSION_ORDER)
    ]
    return (
        with_series_key(log_df)
        .groupBy(*METRIC_KEY)
        .agg(
            F.max(F.struct(*_VERSION_ORDER, *value_cols)).alias("row"),
            row_count().alias("version_count"),
        )
        .select(*METRIC_KEY, "row.*", "version_count")
        .select(*METRICS_LOG.names, "version_count")
    )


def measure_overcount(log_df: DataFrame) -> DataFrame:
    """Report the overcount from summing all versions, and keys whose total fell, by day and type."""
    key_stats = (
        with_series_key(log_df)
        .groupBy(*METRIC_KEY)
        .agg(
            row_count().alias("versions"),
            F.sum("event_count").alias("logged"),
            F.max("event_count").alias("highest"),
            F.max_by("event_count", F.struct(*_VERSION_ORDER)).alias("current"),
        )
    )
    return key_stats.groupBy(
        utc_date("window_start").alias("window_date"), "event_type"
    ).agg(
        F.sum("versions").alias("log_rows"),
        row_count().alias("key_count"),
        F.sum("logged").alias("all_versions_count"),
        F.sum("current").alias("current_count"),
        F.try_divide(F.sum("logged"), F.sum("current")).alias("overcount_factor"),
        F.count_if(F.col("current") < F.col("highest")).alias("shrunk_keys"),
    )


def settling_times(
    log_df: DataFrame, threshold: timedelta = SETTLING_THRESHOLD
) -> DataFrame:
    """Summarize the delay from each window's end to its last write, by day and event type.

    A window whose last write precedes its end counts as a delay of 0.
    """
    delay = F.col("delay_ms")
    threshold_ms = threshold // timedelta(milliseconds=1)
    last_write_delay = F.greatest(
        F.max(millis_between("window_end", "updated_at")), F.lit(0)
    )
    window_delays = (
        with_series_key(log_df)
        .groupBy(*METRIC_KEY)
        .agg(last_write_delay.alias("delay_ms"))
        .withColumn("window_date", utc_date("window_start"))
    )
    delay_stats = exact_percentiles(
        window_delays,
        ["window_date", "event_type"],
        "delay_ms",
        percents={"p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100},
        counts={"slow_count": delay > threshold_ms},
    )
    return delay_stats.withColumnRenamed("value_count", "window_count").withColumn(
        "within_limit", F.col("p99_ms") <= threshold_ms
    )


def reconcile(store_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Find and classify the keys that differ between the keyed table and the latest log versions."""

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            *METRIC_KEY,
            F.col("event_count").alias(f"{prefix}_count"),
            F.col("updated_at").alias(f"{prefix}_updated_at"),
            F.struct(*MEASURES).alias(f"{prefix}_measures"),
        )

    stored_at = F.col("store_updated_at")
    logged_at = F.col("log_updated_at")
    status = (
        F.when(F.col("log_measures").isNull(), "store_only")
        .when(F.col("store_measures").isNull(), "log_only")
        .when(stored_at > logged_at, "store_newer")
        .when(stored_at < logged_at, "log_newer")
        .when(~F.col("store_measures").eqNullSafe(F.col("log_measures")), "different")
    )
    return (
        prefix_columns(store_df, "store")
        .join(
            prefix_columns(get_latest_versions(log_df), "log"), list(METRIC_KEY), "full"
        )
        .withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select(
            *METRIC_KEY,
            "status",
            "store_count",
            "log_count",
            "store_updated_at",
            "log_updated_at",
        )
    )


def summarize_load(
    before_df: DataFrame, incoming_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Count loaded and skipped rows per segment by comparing the log before and after a load."""
    stages = {"before": before_df, "offered": incoming_df, "after": after_df}
    labelled_dfs = (
        df.select("updated_at", "event_count", F.lit(name).alias("stage"))
        for name, df in stages.items()
    )
    existing_count, incoming_count, total_count = (
        F.count_if(F.col("stage") == name) for name in stages
    )
    final_event_count = F.when(F.col("stage") == "after", F.col("event_count"))
    return (
        reduce(DataFrame.union, labelled_dfs)
        .groupBy(utc_date("updated_at").alias("segment_date"))
        .agg(
            existing_count.alias("existing_rows"),
            (total_count - existing_count).alias("loaded_rows"),
            (incoming_count - (total_count - existing_count)).alias("skipped_rows"),
            total_count.alias("total_rows"),
            sum_or_zero(final_event_count).alias("total_event_count"),
        )
    )


def find_series_gaps(
    log_df: DataFrame, window_duration: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Find gaps where consecutive windows of a series start more than `window_duration` apart."""
    keys_df = with_series_key(log_df).select(*METRIC_KEY)
    series_window = SplitWindow.sampled(keys_df, SERIES_KEY, ["window_start"])
    gap_micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return (
        with_previous(series_window.distinct(keys_df), series_window)
        .select(
            *SERIES_KEY,
            add_interval("previous.window_start", window_duration).alias("gap_start"),
            F.col("window_start").alias("gap_end"),
        )
        .where(gap_micros > 0)
        .withColumn(
            "missing_windows", floor_div(gap_micros, to_micros(window_duration))
        )
    )
