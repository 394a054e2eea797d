"""Decode messages into validated events and encode them back, for both batch and streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.events import is_event_type, is_valid, message_key
from tallyflow.functions.payloads import (
    evaluate_once,
    parse_json_object,
    might_contain,
    decode_utf8,
)
from tallyflow.functions.times import format_time, parse_time
from tallyflow.schemas import (
    BINARY,
    EVENT,
    EVENT_DETAILS,
    EVENT_TYPES,
    STRING,
    struct_of,
)


def decode_payloads(
    df: DataFrame, payload: Column, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Parse the JSON `payload` and add `is_object`, the event fields and the event time `event_ts`.

    The 'timestamp' field becomes `timestamp_text`. A missing or mistyped field is null without
    affecting the others; all fields are null if the payload isn't a single complete JSON object.
    `extra_fields` are parsed as strings.
    """
    schema = struct_of(EVENT, **dict.fromkeys(extra_fields, STRING))
    timestamp_text = F.col("_event.timestamp")
    parsed = evaluate_once(df, "_event", parse_json_object(payload, schema))
    return evaluate_once(parsed, "event_ts", parse_time(timestamp_text)).select(
        *df.columns,
        F.isnotnull("_event").alias("is_object"),
        "_event.event_type",
        timestamp_text.alias("timestamp_text"),
        *(f"_event.{name}" for name in (*EVENT_DETAILS.names, *extra_fields)),
        "event_ts",
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode the binary `msg_value` and add `reject_reason`, which is null for a valid event."""
    reason = (
        F.when(~F.col("is_object"), "malformed_json")
        .when(F.col("event_type").isNull(), "missing_event_type")
        .when(~is_event_type(*EVENT_TYPES), "unknown_event_type")
        .when(F.col("event_ts").isNull(), "bad_timestamp")
    )
    decoded = decode_payloads(messages, decode_utf8("msg_value"))
    return decoded.withColumn("reject_reason", reason).drop("is_object")


def decode_with_raw_rejects(messages: DataFrame) -> DataFrame:
    """Decode valid and rejected messages into one table, keeping `raw` bytes only for rejects."""
    raw = F.when(F.col("reject_reason").isNotNull(), F.col("msg_value"))
    decoded = decode_messages(messages.select("message_id", "msg_value", "ingest_ts"))
    return decoded.withColumn("raw", raw).drop("msg_value")


def accepted_events(messages: DataFrame, mentioning: Sequence[str] = ()) -> DataFrame:
    """Decode messages and keep those with a known event type and a parseable timestamp.

    `mentioning` is an optional prefilter for callers that only keep events with one of these
    values in some field. Messages that cannot contain any of them are skipped before parsing.
    """
    if mentioning:
        messages = messages.where(
            might_contain(F.col("msg_value").cast("string"), mentioning)
        )
    return decode_messages(messages).where(is_valid())


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Convert decoded messages that have a `reject_reason` to dead letters.

    Each keeps its raw bytes, and gets a null key and a JSON value of the fields that parsed.
    """
    parsed_fields = _event_json(
        F.col("timestamp_text"),
        format_time("ingest_ts").alias("ingest_ts"),
        format_time("event_ts").alias("event_ts"),
    )
    return decoded.where(F.col("reject_reason").isNotNull()).select(
        "message_id",
        "reject_reason",
        F.col("msg_value").alias("raw"),
        "ingest_ts",
        F.lit(None).cast(BINARY).alias("msg_key"),
        parsed_fields.alias("msg_value"),
    )


def encode_events(events: DataFrame, timestamp_text: Column | None = None) -> DataFrame:
    """Add UTF-8 encoded `msg_key` and `msg_value` (a JSON object of the non-null event fields).

    The 'timestamp' field is `timestamp_text`, which defaults to `event_ts` in UTC, truncated to
    milliseconds.
    """
    value = _event_json(
        format_time("event_ts") if timestamp_text is None else timestamp_text
    )
    return events.withColumns(
        {"msg_key": message_key().cast(BINARY), "msg_value": value}
    )


def _event_json(timestamp_text: Column, *extra_fields: Column) -> Column:
    fields = F.struct(
        "event_type",
        timestamp_text.alias("timestamp"),
        *EVENT_DETAILS.names,
        *extra_fields,
    )
    return F.to_json(fields, {"ignoreNullFields": "true"}).cast(BINARY)
