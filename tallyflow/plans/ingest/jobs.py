"""Jobs that process raw messages and dead letters.

When `letters_dir` is set, a job reads the streaming output there instead of `dead_letters`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow import schemas
from tallyflow.functions.events import is_valid, region_key
from tallyflow.functions.measures import row_count
from tallyflow.functions.times import format_time
from tallyflow.operators import codec, dead_letters, topic_audit
from tallyflow.operators.field_rules import count_violations
from tallyflow.operators.ranking import first_per_group
from tallyflow.operators.selection import valid
from tallyflow.plans.common import output_folder, write_run_report
from tallyflow.sources.parquet import (
    read_events,
    read_repartitioned,
    read_table,
    write_folder,
)
from tallyflow.sources.scratch import materialize, releases_scratch
from tallyflow.sources.streamed import read_dead_letters
from tallyflow.sources.tables import Partitioning, Table, partition_by_date
from tallyflow.sources.topic import TOPIC_PARTITIONS, assign_partition, publish

REPLAYED_MESSAGES = schemas.struct_of(
    letter_id=schemas.LONG,
    payload_digest=schemas.STRING,
    time_source=schemas.STRING,
    msg_key=schemas.BINARY,
    msg_value=schemas.BINARY,
)


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw messages into typed columns so that downstream jobs need not parse JSON.

    Returns one row per message in `topic_messages`. Malformed payloads never fail the job: a type
    mismatch nulls only that field, and a value that is not a single JSON object yields a row of
    nulls.
    """
    return codec.decode_messages(
        read_repartitioned(spark, data_dir, "topic_messages")
    ).select(
        "message_id",
        "event_type",
        "timestamp_text",
        *schemas.EVENT_DETAILS.names,
        "ingest_ts",
        "event_ts",
    )


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why messages fail validation, to help identify faulty producers.

    Returns one row per invalid message in `topic_messages` with the first applicable reject reason
    and the payload's event type and timestamp.
    """
    return (
        codec.decode_messages(read_repartitioned(spark, data_dir, "topic_messages"))
        .where(F.col("reject_reason").isNotNull())
        .select(
            "message_id", "reject_reason", "event_type", "timestamp_text", "ingest_ts"
        )
    )


def valid_events(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a batch's valid events partitioned by type and quarantine its invalid messages.

    One pass over `topic_messages` writes `messages/outcome=valid/`, partitioned by event type, and
    `messages/outcome=quarantined/`, with the raw bytes partitioned by reject reason. Reports the
    counts and returns the valid events read from the output.
    """
    folder = output_folder(spark, output_dir, "valid_events")
    classified = codec.decode_with_raw_rejects(
        read_repartitioned(spark, data_dir, "topic_messages")
    ).withColumns(
        {
            "region_key": region_key(),
            "outcome": F.when(is_valid(), "valid").otherwise("quarantined"),
            "kind": F.coalesce("reject_reason", "event_type"),
        }
    )
    written = write_folder(classified, folder.path_of("messages"), ["outcome", "kind"])
    counts = dict(written.groupBy("kind").agg(row_count()).collect())
    valid_count = sum(counts.get(event_type, 0) for event_type in schemas.EVENT_TYPES)
    write_run_report(
        folder,
        valid=valid_count,
        rejected=sum(counts.values()) - valid_count,
        by_kind=counts,
    )
    detail_cols = [
        n
        for n in schemas.EVENT_DETAILS.names
        if n not in ("region", "service", "message")
    ]
    events = written.where(F.col("outcome") == "valid")
    return events.select(
        "message_id", "event_type", "event_ts", "region_key", *detail_cols
    )


def publish_events(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    partitions: int = TOPIC_PARTITIONS,
) -> DataFrame:
    """Re-encode stored events as messages to replay history to a topic's consumers.

    Every valid row of `stored_events`, including duplicates, is keyed by user, or by service for
    errors. Writes `topic/` with one directory per partition and each key's messages in event-time
    order, and returns the written messages.
    """
    folder = output_folder(spark, output_dir, "publish_events")
    events = valid(read_events(spark, data_dir))
    return publish(events, folder.path_of("topic"), partitions).select(
        "record_id",
        F.col("msg_key").cast("string"),
        format_time("event_ts").alias("timestamp_text"),
        F.col("msg_value").cast("string"),
        "topic_partition",
    )


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit fields against their documented formats and ranges, which ingest doesn't enforce.

    Returns one row per event type and field with counts of the valid `stored_events` checked,
    missing values and rule violations.
    """
    return count_violations(valid(read_events(spark, data_dir)))


def dead_letter_triage(
    spark: SparkSession, data_dir: str, *, letters_dir: str | None = None
) -> DataFrame:
    """Summarise the dead-letter backlog to show the most common failures and when they began.

    `dead_letters` stores no failure reason, so it is inferred from the payload. Returns one row per
    day, cause and payload event type, with a sample dead letter.
    """
    return dead_letters.triage(read_dead_letters(spark, data_dir, letters_dir))


@releases_scratch
def dead_letter_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    letters_dir: str | None = None,
) -> DataFrame:
    """Repair and replay dead letters with a wrongly cased event type or unparseable timestamp.

    Appends keyed messages to the `replayed/` table, deduplicated by payload, and unrepairable dead
    letters to `beyond_repair/`. Both writes are idempotent, so the job can be rerun as the backlog
    grows. Returns the replayed messages as decoded by ingest.
    """
    folder = output_folder(spark, output_dir, "dead_letter_replay")
    key_partitioning = Partitioning(
        "topic_partition", schemas.INT, assign_partition("msg_key", "letter_id")
    )
    replayed_table = Table(
        spark, folder.path_of("replayed"), REPLAYED_MESSAGES, key_partitioning
    ).create()
    date_partitioning = partition_by_date("queued_date", "queued_at")
    unrepairable_table = Table(
        spark, folder.path_of("beyond_repair"), schemas.DEAD_LETTERS, date_partitioning
    ).create()

    dead_letters_df = materialize(
        dead_letters.repair_dead_letters(
            read_dead_letters(spark, data_dir, letters_dir)
        )
    )
    repaired = dead_letters_df.where("is_repaired").withColumn(
        "payload_digest", F.sha2("payload", 256)
    )
    unpublished = first_per_group(repaired, ["payload_digest"], ["letter_id"]).join(
        replayed_table.read(), "payload_digest", "left_anti"
    )
    new_unrepairable = dead_letters_df.where(~F.col("is_repaired")).join(
        unrepairable_table.read(), "letter_id", "left_anti"
    )
    write_run_report(
        folder,
        published=replayed_table.append(
            codec.encode_events(unpublished, F.col("timestamp_text"))
        ),
        beyond_repair=unrepairable_table.append(new_unrepairable),
    )
    return codec.accepted_events(replayed_table.read()).select(
        "letter_id",
        "event_type",
        "event_ts",
        "time_source",
        F.col("msg_key").cast("string"),
        "page",
        "item_id",
        "amount_usd",
    )


def ingest_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure topic throughput in messages and kilobytes per second.

    Returns one row per non-empty 10-second window of broker time in `topic_messages`. Invalid
    messages are included.
    """
    return topic_audit.compute_throughput(read_table(spark, data_dir, "topic_messages"))


def event_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the delay between event time and broker time to help choose a watermark.

    Returns one row per arrival hour and event type of the valid `topic_messages`, with exact delay
    percentiles and counts of future-dated events and events over ten minutes late.
    """
    messages = read_repartitioned(spark, data_dir, "topic_messages")
    return topic_audit.profile_lateness(codec.accepted_events(messages))


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect silent data loss and skew across topic partitions.

    Returns one row per partition of `topic_messages` with the offsets missing between its first and
    last offset, and its most frequent key.
    """
    return topic_audit.partition_report(read_table(spark, data_dir, "topic_messages"))


def message_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit message keys, partition assignment and ordering for each user or service.

    Returns one row per user or service in the valid `topic_messages`: key mismatches, partitions
    used, out-of-order messages and the largest timestamp regression. A message is out of order if
    its event time precedes that of a message at a lower offset in the same partition.
    """
    messages = read_repartitioned(spark, data_dir, "topic_messages")
    return topic_audit.audit_message_order(codec.accepted_events(messages))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's hot message keys using bounded memory.

    Returns every key with at least 1% of a day's keyed `topic_messages`, and none below 0.5%, with
    an estimated message count.
    """
    return topic_audit.find_hot_keys(read_table(spark, data_dir, "topic_messages"))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload fields that producers send to detect schema drift.

    Returns one row per top-level field name and JSON type in `topic_messages`, with how often and
    when it was seen, and whether the name is in the event schema.
    """
    return topic_audit.profile_json_fields(
        read_repartitioned(spark, data_dir, "topic_messages")
    )
