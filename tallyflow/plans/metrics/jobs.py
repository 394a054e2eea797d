"""Jobs that compute metrics, sync them between the keyed table and the log, and audit both."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow import schemas
from tallyflow.functions.times import DAY, HOUR, MINUTE, utc_date
from tallyflow.operators import rollups, series, upkeep, versions
from tallyflow.operators.rollups import FIFTEEN_MINUTES, FIVE_MINUTES
from tallyflow.operators.selection import (
    time_slice_predicates,
    valid,
    normalize_invalid_events,
)
from tallyflow.plans.common import (
    AS_OF,
    initialize_working_copy,
    output_folder,
    write_run_report,
)
from tallyflow.sources import stores
from tallyflow.sources.parquet import read_events, read_table, write_partitioned
from tallyflow.sources.scratch import materialize, releases_scratch
from tallyflow.sources.storage import Folder


def metrics_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-minute metrics directly from events, without using a stored metrics table.

    Returns one row per event type, region and window with valid `stored_events`: event count, mean
    view duration, revenue, mean amount, and error counts by severity. Events are not deduplicated.
    """
    return rollups.window_metrics(valid(read_events(spark, data_dir)), FIVE_MINUTES)


def metrics_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the `metrics_5min` measures per 15 minutes, averaging over events, not windows."""
    return rollups.window_metrics(valid(read_events(spark, data_dir)), FIFTEEN_MINUTES)


def pageview_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `metrics_5min` for page views only: count and mean duration."""
    return rollups.window_metrics_for_type(
        valid(read_events(spark, data_dir)), schemas.PAGEVIEW
    )


def purchase_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `metrics_5min` for purchases only: count, revenue and mean amount."""
    return rollups.window_metrics_for_type(
        valid(read_events(spark, data_dir)), schemas.PURCHASE
    )


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `metrics_5min` for errors only, by service and severity."""
    return rollups.window_metrics_for_type(
        valid(read_events(spark, data_dir)), schemas.SYSTEM_ERROR
    )


@releases_scratch
def metrics_minute_and_hour(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build a 1-minute metrics table for drill-down and an hourly one for long time ranges.

    Reads `stored_events` once and rolls the minute totals up to hours. Writes `metrics_1min/` and
    `metrics_60min/`, and returns their union, with `width_minutes` identifying the granularity.
    """
    folder = output_folder(spark, output_dir, "metrics_minute_and_hour")
    minute_totals = materialize(
        rollups.window_totals(valid(read_events(spark, data_dir)), MINUTE)
    )
    return _write_metrics_by_width(
        folder,
        {MINUTE: minute_totals, HOUR: rollups.roll_up_totals(minute_totals, HOUR)},
    )


def metrics_downsample(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Downsample the 5-minute metrics, for periods whose raw events are no longer retained.

    Sums the counts and revenue in `metrics_store` and weights means by event count. Writes
    15-minute, hourly and daily tables, and returns their union.
    """
    folder = output_folder(spark, output_dir, "metrics_downsample")
    totals = rollups.metrics_to_totals(read_table(spark, data_dir, "metrics_store"))
    widths = (FIFTEEN_MINUTES, HOUR, DAY)
    return _write_metrics_by_width(
        folder, {width: rollups.roll_up_totals(totals, width) for width in widths}
    )


@releases_scratch
def metrics_backfill(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Backfill the keyed table after an outage or bug by recomputing windows from events.

    Copies `metrics_store` to `metrics_5min/` and overwrites every window with valid
    `stored_events`, regardless of its write timestamp. `origin` distinguishes existing rows from
    backfilled ones. Reports counts of rejected events, loaded rows and total rows.
    """
    folder = output_folder(spark, output_dir, "metrics_backfill")
    schema = schemas.struct_of(schemas.METRICS, origin=schemas.STRING)
    table = stores.metrics_table(spark, folder.path_of("metrics_5min"), schema).create()
    store = read_table(spark, data_dir, "metrics_store")
    initialize_working_copy(table, store.withColumn("origin", F.lit("store")))

    events = normalize_invalid_events(read_events(spark, data_dir))
    window_metrics = materialize(rollups.window_metrics(events))
    recomputed = rollups.with_write_timestamp(
        window_metrics.dropna(subset="event_type")
    )
    loaded_count = table.upsert(recomputed.withColumn("origin", F.lit("backfill")))
    table.compact()

    metrics = table.read()
    rejected_count = (
        window_metrics.where(F.isnull("event_type"))
        .agg(F.sum("event_count"))
        .first()[0]
        or 0
    )
    write_run_report(
        folder,
        rejected_events=rejected_count,
        loaded_rows=loaded_count,
        total_rows=metrics.count(),
    )
    return metrics.select(*schemas.WINDOW_METRICS.names, "origin")


def metrics_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Upsert logged updates into the keyed table in batches.

    Copies `metrics_store` to `metrics_5min/` and merges in `metrics_log`, split into `batches` time
    slices. For each key, the most recently updated row is kept in full, and ties go to the log. To
    resume after an interruption, rerun on the same directory.
    """
    folder = output_folder(spark, output_dir, "metrics_upsert")
    table = stores.versioned_metrics_table(
        spark, folder.path_of("metrics_5min")
    ).create()
    store = read_table(spark, data_dir, "metrics_store")
    initialize_working_copy(table, store.withColumn("doc_id", F.lit(None).cast("long")))

    log = read_table(spark, data_dir, "metrics_log")
    for batch_predicate in time_slice_predicates(log, "updated_at", batches):
        table.upsert(versions.get_latest_versions(log.where(batch_predicate)))
    table.compact()
    return table.read().select(*schemas.METRICS.names)


def metrics_log_bulk_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Backfill the log from the keyed table to restore rows lost by best-effort writes.

    Copies the log to `metrics_log/` and appends each `metrics_store` row whose key and write
    timestamp are missing from it, with a new `doc_id`. Returns existing, loaded and skipped row
    counts per daily partition.
    """
    store = read_table(spark, data_dir, "metrics_store", exact=True)
    folder = output_folder(spark, output_dir, "metrics_log_bulk_load")
    log = stores.metrics_log(spark, folder.path_of("metrics_log")).create()
    initialize_working_copy(log, read_table(spark, data_dir, "metrics_log"))
    log_before_load = log.read()
    write_run_report(folder, loaded_rows=upkeep.load_into_log(log, store))
    return versions.summarize_load(log_before_load, store, log.read())


def metrics_log_compaction(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compact the log to one row per metric key by dropping superseded running totals.

    Writes each key's latest version in `metrics_log` and its version count to `compacted/`,
    partitioned by window date. Returns the written rows.
    """
    folder = output_folder(spark, output_dir, "metrics_log_compaction")
    compacted = versions.compact_versions(read_table(spark, data_dir, "metrics_log"))
    with_date = compacted.withColumn("window_date", utc_date("window_start"))
    path = folder.path_of("compacted")
    return write_partitioned(with_date, path, "window_date", schemas.METRIC_KEY).drop(
        "window_date"
    )


def metrics_range_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = AS_OF,
    start: datetime | None = None,
    end: datetime | None = None,
    event_type: str | None = schemas.PURCHASE,
    region: str | None = "us-east",
) -> DataFrame:
    """Export a chart's underlying rows for one series, by default for the 24 hours up to `now`.

    An empty `event_type` or `region` matches all values. Writes the log to `metrics_log/` in daily
    partitions. A window may be revised on any later day, so all partitions are scanned; they are
    sorted by series and window to keep the scan cheap.
    """
    folder = output_folder(spark, output_dir, "metrics_range_scan")
    log = stores.metrics_log(spark, folder.path_of("metrics_log")).create()
    initialize_working_copy(log, read_table(spark, data_dir, "metrics_log"))
    latest = versions.get_latest_versions(log.read(), region)
    metrics = series.range_scan(latest, start, end, event_type, region, now)
    return metrics.select(*schemas.METRICS.names)


def store_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stream's two sinks, the keyed table and the log.

    Returns one row per key where `metrics_store` and the latest version in `metrics_log` differ:
    one side is missing, is stale, or has different values for the same write.
    """
    store = read_table(spark, data_dir, "metrics_store")
    return versions.reconcile(store, read_table(spark, data_dir, "metrics_log"))


def log_overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overcount from summing the log without deduplicating to the latest versions.

    Returns one row per window date and event type in `metrics_log`. `shrunk_keys` counts the totals
    that decreased, a sign that the stream lost its state.
    """
    return versions.measure_overcount(read_table(spark, data_dir, "metrics_log"))


def metrics_settling_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long windows keep receiving updates, to determine when a chart is stable.

    Returns one row per window date and event type in `metrics_log` with exact percentiles of the
    time from window end to last write, and whether p99 is within ten minutes.
    """
    return versions.settling_times(read_table(spark, data_dir, "metrics_log"))


def metric_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each series that need backfilling.

    Returns one row per pair of consecutive windows of a series in `metrics_log` that start more
    than 5 minutes apart.
    """
    return versions.find_series_gaps(read_table(spark, data_dir, "metrics_log"))


def _write_metrics_by_width(
    folder: Folder, totals_by_width: dict[timedelta, DataFrame]
) -> DataFrame:
    """Write one month-partitioned, time-sorted table per window width and return their union."""
    month = F.trunc(utc_date("window_start"), "month")
    tables = []
    for width, totals in totals_by_width.items():
        metrics = rollups.with_write_timestamp(
            rollups.totals_to_metrics(totals)
        ).withColumn("window_month", month)
        path = folder.path_of(f"metrics_{width // MINUTE}min")
        written = write_partitioned(metrics, path, "window_month", ["window_start"])
        tables.append(rollups.with_width_minutes(written, width))
    return reduce(DataFrame.unionByName, tables)
