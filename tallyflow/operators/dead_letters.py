"""Triage and repair a backlog of dead letters that have no recorded rejection reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.events import is_valid
from tallyflow.functions.measures import row_count
from tallyflow.functions.payloads import evaluate_once, parse_json_fields, decode_utf8
from tallyflow.functions.times import format_time, parse_time, utc_date
from tallyflow.operators.codec import decode_payloads
from tallyflow.schemas import EVENT_TYPES

NO_TYPE = "(none)"


def triage(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters by day, rejection cause and the event type declared in the payload."""
    payloads = dead_letters.groupBy(
        utc_date("queued_at").alias("queued_date"), "payload"
    ).agg(row_count().alias("copies"), F.min("letter_id").alias("letter_id"))
    claimed_type = F.get(
        F.filter("fields", lambda field: field.key == "event_type"), 0
    )["value"]
    has_content = F.exists(
        "fields", lambda field: (field.key != "ingest_ts") & field.value.isNotNull()
    )
    cause = (
        F.when(F.col("fields").isNull(), "unreadable")
        .when(~has_content, "nothing_parsed")
        .when(claimed_type.isNull(), "missing_event_type")
        .when(~claimed_type.isin(*EVENT_TYPES), "unknown_event_type")
        .otherwise("bad_timestamp")
    )
    return (
        evaluate_once(payloads, "fields", parse_json_fields(F.col("payload")))
        .withColumns(
            {"cause": cause, "claimed_type": F.coalesce(claimed_type, F.lit(NO_TYPE))}
        )
        .groupBy("queued_date", "cause", "claimed_type")
        .agg(
            F.sum("copies").alias("letter_count"),
            F.count("payload").alias("distinct_payloads"),
            F.min("letter_id").alias("example_letter_id"),
        )
    )


def repair_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Decode dead letters and repair them where possible; `is_repaired` flags the valid results.

    The event type is trimmed and lowercased. An unparseable timestamp falls back to the broker's
    ingest time, and `time_source` names the field that was used.
    """
    decoded = decode_payloads(
        dead_letters, F.col("payload"), extra_fields=["ingest_ts"]
    )
    return _apply_repairs(decoded, F.col("ingest_ts")).drop("ingest_ts")


def repair_raw_dead_letters(rejected: DataFrame) -> DataFrame:
    """Like `repair_dead_letters`, but for streaming dead letters with `raw` and `ingest_ts`."""
    return _apply_repairs(
        decode_payloads(rejected, decode_utf8("raw")), format_time("ingest_ts")
    )


def _apply_repairs(decoded: DataFrame, broker_time: Column) -> DataFrame:
    has_event_ts = F.col("event_ts").isNotNull()
    repaired_columns = {
        "event_type": F.lower(F.trim("event_type")),
        "timestamp_text": F.when(has_event_ts, F.col("timestamp_text")).otherwise(
            broker_time
        ),
        "time_source": F.when(has_event_ts, "timestamp").otherwise("ingest_ts"),
        "event_ts": F.coalesce("event_ts", parse_time(broker_time)),
    }
    return (
        decoded.withColumns(repaired_columns)
        .withColumn("is_repaired", is_valid())
        .drop("is_object")
    )
