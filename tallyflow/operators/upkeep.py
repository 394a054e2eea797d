"""Loading and retention for stored tables. Every operation is safe to retry after a failure."""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.measures import bitmap_mask, bitmap_bucket, row_count
from tallyflow.functions.times import DAY, as_utc, timestamp_literal
from tallyflow.operators.codec import accepted_events
from tallyflow.operators.ranking import first_per_group
from tallyflow.operators.rollups import with_write_timestamp
from tallyflow.operators.sessions import merge_with_stored_sessions, summarize_sessions
from tallyflow.operators.versions import with_series_key
from tallyflow.schemas import METRIC_KEY, METRICS, TIME_TO_LIVE, require_schema
from tallyflow.sources.tables import Batch, KeyedTable, Table

log = logging.getLogger(__name__)

_ID_BUCKETS = 4096
_SESSION_LOADER = "session-loader"


class ExpiryResult(NamedTuple):
    """Counts of the rows deleted and retained by an expiry run."""

    expired_rows: int
    kept_rows: int


def expire_rows(
    table: Table,
    timestamp_col: str,
    now: datetime,
    time_to_live: timedelta = TIME_TO_LIVE,
) -> ExpiryResult:
    """Delete the rows whose `timestamp_col` is at least `time_to_live` before `now`.

    Only partitions that contain expired rows are rewritten.
    """
    is_expired = F.col(timestamp_col) <= timestamp_literal(as_utc(now) - time_to_live)
    partition_stats = (
        table.read()
        .groupBy(F.col(table.partitioning.name).cast("string").alias("partition"))
        .agg(F.count_if(is_expired).alias("expired"), row_count().alias("rows"))
        .collect()
    )
    affected_partitions = [row.partition for row in partition_stats if row.expired]
    if affected_partitions:
        table.replace(
            affected_partitions, table.read(affected_partitions).where(~is_expired)
        )
        vacuum_table(table)
    expired_count = sum(row.expired for row in partition_stats)
    return ExpiryResult(
        expired_count, sum(row.rows for row in partition_stats) - expired_count
    )


def last_expired_segment(now: datetime, time_to_live: timedelta = TIME_TO_LIVE) -> date:
    """Return the latest expired segment date, counting `time_to_live` from the following midnight."""
    return (as_utc(now) - time_to_live - DAY).date()


def drop_partitions_through(table: Table, cutoff_date: date) -> list[str]:
    """Drop the daily partitions up to and including `cutoff_date`, and return their dates."""
    dropped = [
        value
        for value in table.partitions()
        if date.fromisoformat(value) <= cutoff_date
    ]
    if dropped:
        table.drop(dropped)
        vacuum_table(table)
    return dropped


def vacuum_table(table: Table) -> None:
    """Delete the table's unreferenced files from this run, and log any left by earlier runs."""
    orphaned_paths = table.vacuum()
    if orphaned_paths:
        log.info(
            "%d unused paths of earlier runs can be removed, such as %s",
            len(orphaned_paths),
            orphaned_paths[0],
        )


def with_doc_ids(metrics: DataFrame, first_id: int) -> DataFrame:
    """Assign each metric row a unique `doc_id` of at least `first_id`, stable across retries."""
    bucket = F.col("_lane")
    row_number = F.row_number().over(
        Window.partitionBy(bucket).orderBy(*METRIC_KEY, "updated_at")
    )
    return (
        metrics.withColumn("_lane", F.pmod(F.xxhash64(*METRIC_KEY), F.lit(_ID_BUCKETS)))
        .withColumn(
            "doc_id", (row_number.cast("long") - 1) * _ID_BUCKETS + bucket + first_id
        )
        .drop("_lane")
    )


def load_into_log(metrics_log: Table, metrics: DataFrame) -> int:
    """Append the `metrics` whose key and `updated_at` are not yet logged; return the row count."""
    version_key = [*METRIC_KEY, "updated_at"]
    incoming_df = require_schema(metrics, METRICS)
    existing_df = with_series_key(metrics_log.read())
    new_df = incoming_df.join(
        existing_df.select(*version_key).distinct(), version_key, "left_anti"
    )
    return metrics_log.append(with_doc_ids(new_df, _first_free_id(existing_df)))


def load_sessions(
    sessions: KeyedTable,
    ledger: Table,
    messages: DataFrame,
    now: datetime | None = None,
) -> int:
    """Merge the unprocessed `messages` into `sessions`; return the number of rows changed.

    Totals are additive, so no message may be loaded twice. The `ledger` records each batch's message
    ids. It is written first and takes effect only once the session table commits that batch, so a
    failure between the two writes causes neither data loss nor double counting.
    """
    batch_number = sessions.last_batch(_SESSION_LOADER) + 1
    block = bitmap_bucket(F.col("message_id"))
    mask = bitmap_mask(F.col("message_id"))
    is_loaded = (F.col("block") == block) & (F.col("bits").bitwiseAND(mask) != 0)
    new_messages = messages.join(
        ledger.read([str(n) for n in range(batch_number)]), is_loaded, "left_anti"
    )
    ledger_entries = new_messages.groupBy(block.alias("block")).agg(
        F.bit_or(mask).alias("bits")
    )
    ledger.replace(
        [str(batch_number)],
        ledger_entries.withColumn("load_number", F.lit(batch_number)),
    )
    updates_df = merge_with_stored_sessions(
        sessions.read(), summarize_sessions(accepted_events(new_messages))
    )
    return sessions.upsert(
        with_write_timestamp(updates_df, now, "written_at"),
        Batch(_SESSION_LOADER, batch_number),
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate on all columns except `record_id` and `ingest_ts`, keeping the first arrival."""
    arrival_order = ["ingest_ts", "record_id"]
    # Put the timestamp first so that the sort rarely has to compare long strings.
    dedup_keys = [
        "event_ts",
        *(name for name in events.columns if name not in (*arrival_order, "event_ts")),
    ]
    return first_per_group(events, dedup_keys, arrival_order)


def _first_free_id(log_df: DataFrame) -> int:
    """Return the start of the largest unused id gap, estimated from at most 4,096 id ranges."""
    id_ranges = log_df.groupBy(F.shiftright("doc_id", 52)).agg(
        F.min("doc_id"), F.max("doc_id")
    )
    used_ranges = sorted((min_id, max_id) for _, min_id, max_id in id_ranges.collect())
    gaps = (
        (next_min_id - max_id, max_id + 1)
        for (_, max_id), (next_min_id, _) in pairwise([*used_ranges, (2**63, None)])
    )
    return max(gaps, default=(0, 1))[1]
