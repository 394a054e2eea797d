"""Jobs that remove expired or duplicate rows. Each works on its own copy of the input table."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.measures import or_zero, row_count
from tallyflow.functions.times import add_interval, utc_date
from tallyflow.operators import upkeep
from tallyflow.plans.common import (
    AS_OF,
    initialize_working_copy,
    output_folder,
    write_run_report,
)
from tallyflow.schemas import METRICS, TIME_TO_LIVE
from tallyflow.sources import stores
from tallyflow.sources.parquet import read_events, read_table, write_partitioned


def metrics_row_expiry(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = AS_OF,
    time_to_live: timedelta = TIME_TO_LIVE,
) -> DataFrame:
    """Enforce the metrics table's TTL, which defaults to 90 days.

    Age is measured from a row's last write, not from its window. Writes `metrics_5min/`, a copy of
    `metrics_store` without the expired rows. Reports the expired and retained row counts, and
    returns the retained rows.
    """
    folder = output_folder(spark, output_dir, "metrics_row_expiry")
    table = stores.metrics_table(spark, folder.path_of("metrics_5min")).create()
    initialize_working_copy(table, read_table(spark, data_dir, "metrics_store"))
    write_run_report(
        folder, **upkeep.expire_rows(table, "updated_at", now, time_to_live)._asdict()
    )
    return table.read().select(*METRICS.names)


def session_row_expiry(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = AS_OF,
    time_to_live: timedelta = TIME_TO_LIVE,
) -> DataFrame:
    """Enforce the session table's TTL, and summarize the data retained for each user.

    Writes `sessions/`, a copy of `session_store` without the expired rows. Returns one row per
    user, with the retained and expired session counts and the next expiry time.
    """
    folder = output_folder(spark, output_dir, "session_row_expiry")
    sessions = read_table(spark, data_dir, "session_store")
    table = stores.session_table(spark, folder.path_of("sessions")).create()
    initialize_working_copy(table, sessions)
    write_run_report(
        folder, **upkeep.expire_rows(table, "written_at", now, time_to_live)._asdict()
    )

    stats_before = sessions.groupBy("user_id").agg(row_count().alias("stored"))
    next_expiry = add_interval(F.min("written_at"), time_to_live).alias("next_expiry")
    stats_after = (
        table.read().groupBy("user_id").agg(row_count().alias("kept"), next_expiry)
    )
    return stats_before.join(stats_after, "user_id", "left").select(
        "user_id",
        or_zero("kept").alias("kept_sessions"),
        (F.col("stored") - or_zero("kept")).alias("expired_sessions"),
        "next_expiry",
    )


def log_segment_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime = AS_OF,
    time_to_live: timedelta = TIME_TO_LIVE,
) -> DataFrame:
    """Drop expired daily partitions of the metrics log, without rewriting any files.

    Writes `metrics_log/` with one segment per write date, and drops the segments that closed at
    least `time_to_live` ago. Returns each segment's row count before and after.
    """
    folder = output_folder(spark, output_dir, "log_segment_retention")
    metrics = read_table(spark, data_dir, "metrics_log")
    log = stores.metrics_log(spark, folder.path_of("metrics_log")).create()
    initialize_working_copy(log, metrics)
    last_expired = upkeep.last_expired_segment(now, time_to_live)
    write_run_report(
        folder, dropped_segments=upkeep.drop_partitions_through(log, last_expired)
    )

    stats_before = metrics.groupBy(utc_date("updated_at").alias("segment_date")).agg(
        row_count().alias("rows_before"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
    )
    stats_after = (
        log.read().groupBy("segment_date").agg(row_count().alias("rows_after"))
    )
    return (
        stats_before.withColumn(
            "dropped", F.col("segment_date") <= F.lit(last_expired.isoformat())
        )
        .join(stats_after, "segment_date", "left")
        .fillna({"rows_after": 0})
    )


def archive_compaction(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the event archive and compact each daily partition into a few files.

    A row of `stored_events` is a duplicate if it repeats a record (a replay), or differs from an
    earlier one only in ID and broker timestamp (a resend). Writes the deduplicated rows to
    `archive/`, partitioned by ingest date, and returns the replays and resends removed per day.
    """
    folder = output_folder(spark, output_dir, "archive_compaction")
    events = read_events(spark, data_dir)
    ingest_date = utc_date("ingest_ts").alias("ingest_date")
    deduplicated = upkeep.deduplicate_events(events).select("*", ingest_date)
    archive = write_partitioned(
        deduplicated, folder.path_of("archive"), "ingest_date", ["ingest_ts"]
    )

    stats_before = events.groupBy(ingest_date).agg(
        row_count().alias("rows_before"), F.count_distinct("record_id").alias("records")
    )
    stats_after = archive.groupBy("ingest_date").agg(row_count().alias("kept"))
    return stats_before.join(stats_after, "ingest_date", "left").select(
        "ingest_date",
        "rows_before",
        (F.col("rows_before") - F.col("records")).alias("replayed_rows"),
        (F.col("records") - or_zero("kept")).alias("resent_records"),
        or_zero("kept").alias("rows_after"),
    )
