"""Streaming jobs replayed over `topic_messages`. Rerun with the same `output_dir` to resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.measures import row_count
from tallyflow.functions.times import utc_date
from tallyflow.plans.streams.replay import TopicReplay
from tallyflow.streaming import aggregator, journeys, windows
from tallyflow.streaming.progress import ProgressTable


def streaming_aggregator(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run the complete ingest job, from the topic to the metrics and dead-letter tables.

    Three outputs, each with its own checkpoint, maintain `metrics_5min/` (with `metrics_log/`),
    `metrics_15min/` and `dead_letters/`. Returns the contents of the two keyed tables. For a live
    source, use `aggregator.run_aggregator`.
    """
    return TopicReplay(spark, data_dir, output_dir).run(aggregator.ingest)


def stream_progress_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report the duration and the rows read, written and rejected for each ingest micro-batch.

    Writes `batches/`, one row per output and batch, with the sinks that failed and whether the
    batch finished within the trigger interval. A batch that fails the job is also recorded.
    """
    replay = TopicReplay(spark, data_dir, output_dir)
    progress_table = ProgressTable(spark, replay.folder.path_of("batches"))
    replay.feed(
        aggregator.ingest(replay.messages, replay.folder.path).outputs,
        progress_table.record,
    )
    return progress_table.read()


def stream_metrics_5min(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert 5-minute totals into the keyed table, then append them to the log.

    A failed table write stops the job; a failed log write is only recorded. Returns the latest row
    per window from each `sink`. The two sinks normally match.
    """
    return TopicReplay(spark, data_dir, output_dir, min_batches=3).run(
        aggregator.metrics_5min
    )


def stream_metrics_15min(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain the 15-minute table across a restart, restoring the totals from the checkpoint.

    Returns the contents of `metrics_15min/`.
    """
    replay = TopicReplay(spark, data_dir, output_dir, min_batches=2)
    return replay.run(aggregator.metrics_15min, interrupt=True)


def stream_dead_letters(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write every invalid message to the dead-letter table with its raw bytes and reject reason.

    Returns the contents of `dead_letters/`.
    """
    dead_letters = TopicReplay(spark, data_dir, output_dir).run(aggregator.dead_letters)
    return dead_letters.select("message_id", "reject_reason", "raw", "ingest_ts")


def stream_event_archive(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Archive every valid event with all of its fields, for search and analysis.

    Appends to `event_archive/`, partitioned by event date. Returns archive statistics per date and
    event type.
    """
    archive = TopicReplay(spark, data_dir, output_dir).run(aggregator.event_archive)
    return archive.groupBy("event_date", "event_type").agg(
        row_count().alias("event_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.count_if(utc_date("ingest_ts") != F.col("event_date")).alias(
            "other_day_count"
        ),
    )


def stream_live_snapshots(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish a KPI snapshot for live dashboards after every micro-batch.

    Maintains `metrics_5min/` and appends to `snapshots/`, as of the latest broker timestamp.
    Returns the latest snapshot.
    """
    return TopicReplay(spark, data_dir, output_dir).run(windows.live_snapshots)


def stream_late_revisions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report how many of each window's events arrived after the window ended.

    Late events are never dropped. Returns `late_revisions/`, one row per series and 5-minute window.
    """
    replay = TopicReplay(spark, data_dir, output_dir, min_batches=3, in_order=True)
    return replay.run(windows.late_revisions)


def stream_bounded_lateness_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count events per window with bounded state, dropping events more than ten minutes late.

    Events timestamped more than five minutes after their ingest time go to `future_dated/`. Returns
    `window_counts/`, one row per series and 5-minute window.
    """
    return TopicReplay(spark, data_dir, output_dir, in_order=True).run(
        windows.bounded_lateness_counts
    )


def stream_deduplicated_metrics(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain 5-minute metrics, deduplicating producer retries.

    Byte-identical messages count as one event. Events timestamped more than a day from their ingest
    time are dropped, which bounds the deduplication state. Returns `deduplicated_metrics/`.
    """
    return TopicReplay(spark, data_dir, output_dir, in_order=True).run(
        windows.deduplicated_metrics
    )


def stream_sliding_error_rate(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute the error rate for alerting over a 10-minute window that slides every minute.

    Returns `sliding_error_rate/`, one row per window, with its health band.
    """
    return TopicReplay(spark, data_dir, output_dir).run(windows.sliding_error_rate)


def stream_approx_duration_percentiles(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Approximate the hourly p50, p95 and p99 of pageview duration with a bounded-size sketch.

    Returns `duration_percentiles/`, one row per hour of event time.
    """
    return TopicReplay(spark, data_dir, output_dir).run(windows.duration_percentiles)


def stream_top_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain a ranking of the ten most viewed pages per hour.

    Late pageviews are counted and may change the ranking of a past hour. Returns `top_pages/`.
    """
    return TopicReplay(spark, data_dir, output_dir).run(windows.top_pages)


def stream_user_sessions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update the session table incrementally, so that drill-downs show sessions in progress.

    Returns `sessions/`, which matches the output of `user_sessions` for the same events.
    """
    return (
        TopicReplay(spark, data_dir, output_dir)
        .run(journeys.user_sessions)
        .drop("written_at")
    )


def stream_inactivity_sessions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Sessionize the stream into visits, using a 30-minute inactivity gap.

    Events timestamped more than an hour from their ingest time are dropped. Returns the closed
    visits from `visits/` together with those still open.
    """
    return TopicReplay(spark, data_dir, output_dir, in_order=True).run(
        journeys.inactivity_sessions
    )


def stream_checkout_outcomes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Detect abandoned checkouts: those with no purchase in the same session within 30 minutes.

    The checkout and the purchase may arrive in either order, provided each arrives within a day of
    its event time. Returns `checkout_outcomes/`, one row per checkout pageview, with the purchases
    that followed it.
    """
    return TopicReplay(spark, data_dir, output_dir, in_order=True).run(
        journeys.checkout_outcomes
    )


def stream_funnel_progress(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Track each user's progress through the purchase funnel.

    A late event may move a user's steps earlier or complete them. Returns `funnel_progress/`, one
    row per user who has viewed the product list.
    """
    return TopicReplay(spark, data_dir, output_dir).run(journeys.funnel_progress)
