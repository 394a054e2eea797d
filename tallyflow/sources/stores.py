"""Definitions of the persistent tables shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyflow import schemas
from tallyflow.sources.storage import Folder
from tallyflow.sources.tables import (
    KeyedTable,
    Partitioning,
    Table,
    partition_by_date,
    partition_by_hash,
)

# Bucket count for new user-keyed tables. It doesn't limit parallelism: large buckets have many files.
USER_BUCKETS = "spark.tallyflow.userBuckets"
_DEFAULT_BUCKETS = "16"


def partition_by_user(spark: SparkSession, path: str) -> Partitioning:
    """Hash-partition the table at `path` by `user_id`, persisting the bucket count on first use."""
    folder = Folder(spark, path)
    if not folder.exists("_buckets"):
        is_new = not folder.exists("_versions")
        num_buckets = (
            spark.conf.get(USER_BUCKETS, _DEFAULT_BUCKETS)
            if is_new
            else _DEFAULT_BUCKETS
        )
        folder.publish_text("_buckets", num_buckets)
    return partition_by_hash("user_id", int(folder.read_text("_buckets")))


def metrics_table(
    spark: SparkSession, path: str, schema: StructType = schemas.METRICS
) -> KeyedTable:
    """Return a last-write-wins table keyed by series and window, partitioned by window date."""
    partitioning = partition_by_date("window_date", "window_start")
    return KeyedTable(spark, path, schema, partitioning, schemas.METRIC_KEY)


def versioned_metrics_table(spark: SparkSession, path: str) -> KeyedTable:
    """Like `metrics_table`, but keep the row with the latest `updated_at`, then highest `doc_id`.

    Upserts are therefore idempotent and can be applied in any order.
    """
    partitioning = partition_by_date("window_date", "window_start")
    return KeyedTable(
        spark,
        path,
        schemas.METRICS_LOG,
        partitioning,
        schemas.METRIC_KEY,
        ("updated_at", "doc_id"),
    )


def metrics_log(spark: SparkSession, path: str) -> Table:
    """Return the log of all metric row versions, partitioned into one segment per write date."""
    partitioning = partition_by_date("segment_date", "updated_at")
    return Table(
        spark, path, schemas.METRICS_LOG, partitioning, sort_by=schemas.METRIC_KEY
    )


def session_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table keyed by user and session, sorted to co-locate each user's sessions."""
    return KeyedTable(
        spark,
        path,
        schemas.SESSION_STORE,
        partition_by_user(spark, path),
        schemas.SESSION_KEY,
    )


def message_ledger(spark: SparkSession, path: str) -> Table:
    """Return the ledger of message IDs each load merged into a session table, as 64-bit bitmaps."""
    schema = schemas.struct_of(
        block=schemas.LONG, bits=schemas.LONG, load_number=schemas.INT
    )
    partitioning = Partitioning("load", schemas.INT, F.col("load_number"))
    return Table(spark, path, schema, partitioning, sort_by=["block"])


def dead_letter_table(spark: SparkSession, path: str) -> Table:
    """Return the table of raw rejected messages and reject reasons, partitioned by ingest date."""
    return Table(
        spark,
        path,
        schemas.REJECTED_MESSAGES,
        partition_by_date("ingest_date", "ingest_ts"),
    )


def event_archive_table(spark: SparkSession, path: str) -> Table:
    """Return the archive of valid historical and streamed events, partitioned by event date."""
    partitioning = partition_by_date("event_date", "event_ts")
    return Table(
        spark, path, schemas.ARCHIVED_EVENTS, partitioning, sort_by=["event_ts"]
    )
