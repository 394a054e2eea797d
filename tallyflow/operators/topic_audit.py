"""Audits of the raw topic: throughput, latency, missing offsets, hot keys and schema drift."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.events import is_event_type, message_key
from tallyflow.functions.measures import (
    bitmap_mask,
    bitmap_bucket,
    or_zero,
    row_count,
    sum_or_zero,
)
from tallyflow.functions.payloads import explode_field_types, decode_utf8
from tallyflow.functions.times import (
    HOUR,
    floor_div,
    floor_time,
    millis_between,
    utc_date,
)
from tallyflow.operators.ordered import (
    MergeableAggregate,
    with_window_aggregates,
    with_previous,
)
from tallyflow.operators.percentiles import exact_percentiles
from tallyflow.operators.ranking import first_per_group
from tallyflow.operators.skew import SplitWindow
from tallyflow.schemas import EVENT, SYSTEM_ERROR
from tallyflow.sources.scratch import materialize

METER_INTERVAL = timedelta(seconds=10)
LATE_AFTER_MS = 600_000

_BLOCKS_PER_CHUNK = 16_384


def compute_throughput(
    messages: DataFrame, interval: timedelta = METER_INTERVAL
) -> DataFrame:
    """Compute messages and kilobytes per second for each non-empty `interval`."""
    seconds = interval.total_seconds()
    return messages.groupBy(
        floor_time("ingest_ts", interval).alias("interval_start")
    ).agg(
        row_count().alias("message_count"),
        (row_count() / seconds).alias("events_per_sec"),
        (sum_or_zero(F.octet_length("msg_value")) / 1024 / seconds).alias("kb_per_sec"),
    )


def profile_lateness(
    events: DataFrame, late_after_ms: int = LATE_AFTER_MS
) -> DataFrame:
    """Summarize the event-to-broker delay of valid `events` by ingest hour and event type."""
    keys = ["ingest_hour", "event_type"]
    delay = F.col("delay_ms")
    delays = events.select(
        floor_time("ingest_ts", HOUR).alias("ingest_hour"),
        "event_type",
        millis_between("event_ts", "ingest_ts").alias("delay_ms"),
    )
    return exact_percentiles(
        delays,
        keys,
        "delay_ms",
        percents={
            "p50_delay_ms": 50,
            "p95_delay_ms": 95,
            "p99_delay_ms": 99,
            "max_delay_ms": 100,
        },
        counts={"early_count": delay < 0, "late_count": delay > late_after_ms},
    ).withColumnRenamed("value_count", "message_count")


def partition_report(messages: DataFrame) -> DataFrame:
    """Report the missing offsets and the most frequent key of each topic partition."""
    partition_cols = ["topic_partition"]
    key_counts = (
        messages.where(F.col("msg_key").isNotNull())
        .groupBy(*partition_cols, F.col("msg_key").alias("top_key"))
        .agg(row_count().alias("top_key_count"))
    )
    top_keys = first_per_group(
        key_counts, partition_cols, [F.desc("top_key_count"), "top_key"]
    )
    return (
        offset_coverage(messages)
        .join(top_keys, partition_cols, "left")
        .fillna({"top_key_count": 0})
    )


def offset_coverage(messages: DataFrame) -> DataFrame:
    """Compute the message count, offset range and offset gaps of each topic partition.

    Offsets are packed into one bitmap per block of 64 before the shuffle. A gap is either a run of
    zeros within a block, or the range between one block's last offset and the next block's first.
    """
    offset = F.col("topic_offset")
    blocks = messages.groupBy(
        "topic_partition", bitmap_bucket(offset).alias("block")
    ).agg(
        row_count().alias("messages"),
        F.count_if(F.col("msg_key").isNull()).alias("keyless"),
        F.min(offset).alias("first"),
        F.max(offset).alias("last"),
        F.bit_or(bitmap_mask(offset)).alias("present"),
    )
    chunk = floor_div(F.col("block"), _BLOCKS_PER_CHUNK)
    block_window = SplitWindow.fixed(["topic_partition"], ["block"], chunk)
    zero_runs = F.regexp_extract_all(F.bin("present"), F.lit("(0+)1"))
    inner_gaps = F.transform(zero_runs, lambda run: F.length(run).cast("long"))
    gap_before = F.col("first") - F.col("previous.last") - 1
    gaps = F.filter(F.array_append(inner_gaps, gap_before), lambda gap: gap > 0)
    missing_count = F.aggregate(
        "gaps", F.lit(0).cast("long"), lambda acc, gap: acc + gap
    )
    return (
        with_previous(materialize(blocks), block_window, "last")
        .withColumn("gaps", gaps)
        .groupBy("topic_partition")
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            F.sum(missing_count).alias("missing_offsets"),
            F.sum(F.size("gaps")).alias("gap_count"),
            or_zero(F.max(F.array_max("gaps"))).alias("longest_gap"),
            F.sum("keyless").alias("keyless_count"),
        )
    )


def audit_message_order(events: DataFrame) -> DataFrame:
    """Audit decoded messages per user or service for wrong keys, partition spread and ordering."""
    owner_keys = ["owner_kind", "owner_id"]
    window_keys = ["owner_kind", "owner_id", "topic_partition"]
    owner_events = materialize(
        events.select(
            F.when(is_event_type(SYSTEM_ERROR), "service")
            .otherwise("user")
            .alias("owner_kind"),
            message_key().alias("owner_id"),
            (~F.col("msg_key").eqNullSafe(message_key().cast("binary"))).alias(
                "is_miskeyed"
            ),
            "topic_partition",
            "topic_offset",
            "event_ts",
        ).dropna(subset="owner_id")
    )
    # Break offset ties by event time, so tied messages never flag each other as out of order.
    offset_window = SplitWindow.sampled(
        owner_events, window_keys, ["topic_offset", "event_ts"]
    )
    return (
        with_window_aggregates(
            owner_events,
            offset_window,
            running={"newest": MergeableAggregate(F.max, F.col("event_ts"))},
        )
        .groupBy(*owner_keys)
        .agg(
            row_count().alias("message_count"),
            F.count_if("is_miskeyed").alias("miskeyed_count"),
            F.count_distinct("topic_partition").alias("partition_count"),
            F.count_if(F.col("newest") > F.col("event_ts")).alias("out_of_order_count"),
            F.max(millis_between("event_ts", "newest")).alias("max_setback_ms"),
        )
    )


def find_hot_keys(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find every key with at least `min_share` of a day's keyed messages, and none below half that.

    Each task keeps one fixed-size frequent-items sketch per day. The count error is at most
    3.5 / `max_tracked` of the day's messages, which here is less than a tenth of `min_share`.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(40 / min_share)
    top_keys = F.call_function(
        "approx_top_k", F.hex("msg_key"), F.lit(top_k), F.lit(max_tracked)
    )
    return (
        messages.where(F.col("msg_key").isNotNull())
        .groupBy(utc_date("ingest_ts").alias("ingest_date"))
        .agg(top_keys.alias("leaders"), row_count().alias("day_count"))
        .select(
            "ingest_date", "day_count", F.inline("leaders").alias("key", "approx_count")
        )
        .where(F.col("approx_count") >= F.col("day_count") * min_share * 0.75)
        .select(
            "ingest_date", F.unhex("key").alias("msg_key"), "approx_count", "day_count"
        )
    )


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """List each top-level field and JSON type that producers send, with first and last seen times."""
    return (
        explode_field_types(messages, decode_utf8("msg_value"))
        .groupBy("field_name", "json_type")
        .agg(
            row_count().alias("message_count"),
            F.min("ingest_ts").alias("first_seen"),
            F.max("ingest_ts").alias("last_seen"),
        )
        .withColumn("documented", F.col("field_name").isin(*EVENT.names))
    )
