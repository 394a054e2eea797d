"""Streaming window aggregations. Each job upserts the windows updated by a micro-batch."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.events import is_within_clock_skew, is_event_type
from tallyflow.functions.measures import error_rate, health_band, row_count
from tallyflow.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    from_micros,
    format_interval,
    add_interval,
)
from tallyflow.operators.codec import (
    accepted_events,
    decode_messages,
    rejected_messages,
)
from tallyflow.operators.live import snapshot
from tallyflow.operators.ranking import top_per_group
from tallyflow.operators.rollups import (
    FIVE_MINUTES,
    METRIC_INPUTS,
    aggregate_windows,
    with_write_timestamp,
    roll_up_totals,
    window_totals,
    with_means,
)
from tallyflow.operators.selection import pageviews, normalize_invalid_events
from tallyflow.schemas import (
    INT,
    LONG,
    METRIC_KEY,
    PAGEVIEW,
    SNAPSHOTS,
    SYSTEM_ERROR,
    WINDOW_METRICS,
    struct_of,
)
from tallyflow.sources import stores
from tallyflow.sources.scratch import materialize
from tallyflow.sources.tables import Batch, KeyedTable, Table, partition_by_date
from tallyflow.streaming.runtime import (
    LARGE_STATE_CONFIG,
    Output,
    Sink,
    StreamJob,
    table_sink,
    build_upsert_job,
)

# The relative rank error of `percentile_approx` is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def filter_on_time_events(events: DataFrame, tolerance: timedelta) -> DataFrame:
    """Keep events within `tolerance` of their broker time, and set a watermark that drops none.

    In broker order, such an event can lag the maximum event time by twice the tolerance.
    """
    watermark_delay = format_interval(2 * tolerance + SECOND)
    return events.where(is_within_clock_skew(tolerance)).withWatermark(
        "event_ts", watermark_delay
    )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Use with update mode.

    `dropDuplicates` would shuffle every duplicate of a row to one task. Partial aggregation merges
    them before the shuffle, and the batch timestamp, which is stable on replay, identifies new rows.
    """
    return (
        with_write_timestamp(df, name="seen_at")
        .groupBy(*df.columns)
        .agg(F.min("seen_at").alias("first_seen_at"))
        .where(F.col("first_seen_at") == F.current_timestamp())
        .drop("first_seen_at")
    )


def late_revisions(messages: DataFrame, output_dir: str) -> StreamJob:
    """Count on-time and late events per 5-minute window, with no limit on lateness."""
    window_end = add_interval(floor_time("event_ts", FIVE_MINUTES), FIVE_MINUTES)
    is_on_time = F.col("ingest_ts") < window_end
    counts = aggregate_windows(
        accepted_events(messages),
        FIVE_MINUTES,
        on_time_count=F.count_if(is_on_time),
        late_count=F.count_if(~is_on_time),
        event_count=row_count(),
        last_ingest_ts=F.max("ingest_ts"),
    )
    return build_upsert_job(
        "late_revisions", counts.drop("window_end"), output_dir, METRIC_KEY
    )


def bounded_lateness_counts(
    messages: DataFrame,
    output_dir: str,
    lateness: timedelta = 10 * MINUTE,
    max_lead: timedelta = 5 * MINUTE,
) -> StreamJob:
    """Count events per 5-minute window, bounding state with a watermark delay of `lateness`.

    One fast client clock would advance the watermark past all other events, so events dated more
    than `max_lead` after their broker time are quarantined before the watermark is applied.
    """
    events = accepted_events(messages)
    is_future_dated = F.col("event_ts") > add_interval("ingest_ts", max_lead)
    valid_events = events.where(~is_future_dated).withWatermark(
        "event_ts", format_interval(lateness)
    )
    counts = aggregate_windows(valid_events, FIVE_MINUTES, event_count=row_count())
    counts_job = build_upsert_job(
        "window_counts", counts.drop("window_end"), output_dir, METRIC_KEY
    )

    quarantine_table = stores.dead_letter_table(
        messages.sparkSession, f"{output_dir}/future_dated"
    )
    future_events = events.where(is_future_dated).withColumn(
        "reject_reason", F.lit("future_timestamp")
    )
    sinks = [table_sink("future_dated", quarantine_table.create())]
    quarantine_output = Output(
        "future_dated", rejected_messages(future_events), "append", sinks
    )
    return StreamJob([*counts_job.outputs, quarantine_output], counts_job.result)


def deduplicated_metrics(
    messages: DataFrame, output_dir: str, tolerance: timedelta = DAY
) -> StreamJob:
    """Compute 5-minute metrics, deduplicating messages with byte-identical payloads.

    The state holds each message's digest for as long as a duplicate could still arrive on time.
    Each batch adds its previously unseen events to the stored totals of their windows.
    """
    digest = F.unhex(F.sha2("msg_value", 256))
    events = filter_on_time_events(accepted_events(messages), tolerance).withColumn(
        "digest", digest
    )
    unique_events = deduplicate_stream(events.select("digest", *METRIC_INPUTS))
    path = f"{output_dir}/deduplicated_metrics"
    schema = with_write_timestamp(
        with_means(window_totals(events, FIVE_MINUTES))
    ).schema
    table = stores.metrics_table(messages.sparkSession, path, schema).create()

    def upsert_totals(batch_df: DataFrame, batch_id: Batch) -> int:
        batch_totals = materialize(window_totals(batch_df, FIVE_MINUTES))
        stored_totals = table.read(table.partitions_of(batch_totals)).join(
            batch_totals, list(METRIC_KEY), "left_semi"
        )
        totals = roll_up_totals(
            batch_totals.unionByName(stored_totals.select(*batch_totals.columns)),
            FIVE_MINUTES,
        )
        return table.upsert(with_write_timestamp(with_means(totals)), batch_id)

    sinks = [Sink("metrics", upsert_totals, single_pass=True)]
    output = Output(
        "deduplicated_metrics", unique_events, "update", sinks, LARGE_STATE_CONFIG
    )
    return StreamJob([output], lambda: table.read().select(*WINDOW_METRICS.names))


def sliding_error_rate(
    messages: DataFrame,
    output_dir: str,
    length: timedelta = 10 * MINUTE,
    step: timedelta = MINUTE,
) -> StreamJob:
    """Compute the error rate and health band over windows of `length` that slide by `step`."""
    rate = error_rate(F.col("error_count"), F.col("total_count"))
    rates = (
        accepted_events(messages)
        .groupBy(F.window("event_ts", format_interval(length), format_interval(step)))
        .agg(
            row_count().alias("total_count"),
            F.count_if(is_event_type(SYSTEM_ERROR)).alias("error_count"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "total_count",
            "error_count",
            rate.alias("error_rate"),
        )
        .withColumn("band", health_band(F.col("error_rate")))
    )
    return build_upsert_job("sliding_error_rate", rates, output_dir, ["window_start"])


def duration_percentiles(messages: DataFrame, output_dir: str) -> StreamJob:
    """Estimate hourly p50, p95 and p99 pageview duration with a bounded-size quantile sketch."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    percentiles = F.percentile_approx(
        "duration_ms", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    hourly_stats = (
        pageviews(accepted_events(messages, mentioning=[PAGEVIEW]), "duration_ms")
        .groupBy(floor_time("event_ts", HOUR).alias("hour_start"))
        .agg(row_count().alias("view_count"), percentiles.alias("values"))
        .withColumns(
            {name: F.get("values", index) for index, name in enumerate(quantiles)}
        )
        .drop("values")
    )
    return build_upsert_job(
        "duration_percentiles", hourly_stats, output_dir, ["hour_start"], "hour_start"
    )


def top_pages(messages: DataFrame, output_dir: str, limit: int = 10) -> StreamJob:
    """Rank the `limit` most viewed pages per hour.

    The state holds a count for every page, and counts only increase. An hour's new ranking thus
    depends only on its previous ranking and the pages updated by the batch; no others are read.
    """
    counts = (
        pageviews(accepted_events(messages, mentioning=[PAGEVIEW]), "page")
        .groupBy(floor_time("event_ts", HOUR).alias("hour_start"), "page")
        .agg(
            row_count().alias("view_count"),
            F.avg("duration_ms").alias("avg_duration_ms"),
        )
    )
    key_cols = ["hour_start", "position"]
    schema = struct_of(counts.schema, position=INT)
    partitioning = partition_by_date("window_date", "hour_start")
    path = f"{output_dir}/top_pages"
    table = KeyedTable(
        counts.sparkSession, path, schema, partitioning, key_cols
    ).create()

    def upsert_rankings(batch_df: DataFrame, batch_id: Batch) -> int:
        unchanged_top_pages = (
            table.read(table.partitions_of(batch_df))
            .join(batch_df.select("hour_start").distinct(), "hour_start", "left_semi")
            .join(batch_df, ["hour_start", "page"], "left_anti")
        )
        candidates = batch_df.unionByName(unchanged_top_pages.select(*batch_df.columns))
        order_by = [F.desc("view_count"), "page"]
        return table.upsert(
            top_per_group(candidates, ["hour_start"], order_by, limit), batch_id
        )

    output = Output(
        "top_pages",
        counts,
        "update",
        [Sink("top_pages", upsert_rankings)],
        LARGE_STATE_CONFIG,
    )
    return StreamJob(
        [output], lambda: table.read().select(*key_cols, *counts.columns[1:])
    )


def live_snapshots(messages: DataFrame, output_dir: str) -> StreamJob:
    """Maintain the 5-minute metrics, and append a snapshot of them after every batch.

    Each snapshot is taken as of the latest broker time seen. Rejected messages also advance that
    time, so they are aggregated under a null event type that is never written to the metrics table.
    """
    spark = messages.sparkSession
    events = normalize_invalid_events(decode_messages(messages))
    totals = window_totals(
        events, FIVE_MINUTES, clock=F.max(F.unix_micros("ingest_ts"))
    )

    metrics_table = stores.metrics_table(spark, f"{output_dir}/metrics_5min").create()
    schema = struct_of(SNAPSHOTS, snapshot_number=LONG)
    path = f"{output_dir}/snapshots"
    snapshot_table = Table(
        spark, path, schema, partition_by_date("snapshot_date", "ts")
    ).create()

    def read_latest_partition() -> DataFrame:
        return snapshot_table.read(snapshot_table.partitions()[-1:])

    def upsert_metrics(batch_df: DataFrame, batch_id: Batch) -> int:
        return metrics_table.upsert(batch_df.dropna(subset="event_type"), batch_id)

    def publish_snapshot(batch_df: DataFrame, batch_id: Batch) -> int:
        broker_times = batch_df.select("clock").union(
            read_latest_partition().select(F.unix_micros("ts"))
        )
        as_of = from_micros(broker_times.agg(F.max("clock")).first()[0])
        snapshot_number = F.lit(snapshot_table.version()).cast("long")
        dates = [
            day
            for day in metrics_table.partitions()
            if day >= (as_of - DAY).date().isoformat()
        ]
        snapshot_df = snapshot(metrics_table.read(dates), as_of).withColumn(
            "snapshot_number", snapshot_number
        )
        return snapshot_table.append(snapshot_df, batch_id)

    def read_latest_snapshot() -> DataFrame:
        return (
            read_latest_partition()
            .orderBy(F.desc("snapshot_number"))
            .limit(1)
            .select(*SNAPSHOTS.names)
        )

    sinks = [Sink("metrics_5min", upsert_metrics), Sink("snapshots", publish_snapshot)]
    output = Output(
        "live_snapshots", with_write_timestamp(with_means(totals)), "update", sinks
    )
    return StreamJob([output], read_latest_snapshot)
