"""Aggregations for sessions (grouped by session ID) and visits (split by inactivity gaps)."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.events import is_event_type, when_event_type
from tallyflow.functions.measures import or_zero, row_count, sum_or_zero
from tallyflow.functions.times import as_utc, timestamp_literal, add_interval, slot
from tallyflow.operators.ordered import with_row_number
from tallyflow.operators.requests import get_valid_requests
from tallyflow.operators.selection import deduplicate_records, filter_user_activity
from tallyflow.operators.skew import SplitWindow, repartition_unless_skewed
from tallyflow.schemas import PAGEVIEW, PURCHASE, SESSION_KEY, SESSIONS, TIME_TO_LIVE
from tallyflow.sources.scratch import materialize

VISIT_GAP = timedelta(minutes=30)

_ADDITIVE = ("page_count", "purchase_count", "total_duration_ms", "total_spent_usd")


def span_and_counts() -> list[Column]:
    """Return aggregates for the first and last event time and the page view and purchase counts."""
    return [
        F.min("event_ts").alias("started_at"),
        F.max("event_ts").alias("ended_at"),
        F.count_if(is_event_type(PAGEVIEW)).alias("page_count"),
        F.count_if(is_event_type(PURCHASE)).alias("purchase_count"),
    ]


def total_spent() -> Column:
    """Sum a group's purchase amounts, returning 0 if there are none."""
    return sum_or_zero(when_event_type(PURCHASE, "amount_usd")).alias("total_spent_usd")


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Aggregate events by user and session ID, including `last_viewed_at`.

    Inactivity gaps never split a session.
    """
    return (
        filter_user_activity(events, "session_id")
        .groupBy(*SESSION_KEY)
        .agg(
            *span_and_counts(),
            sum_or_zero(when_event_type(PAGEVIEW, "duration_ms")).alias(
                "total_duration_ms"
            ),
            total_spent(),
            *_last_view(F.col("event_ts"), when_event_type(PAGEVIEW, "page")),
        )
    )


def merge_session_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial session summaries. Equivalent to summarizing all their events at once."""
    return summaries.groupBy(*SESSION_KEY).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(name).alias(name) for name in _ADDITIVE),
        *_last_view(F.col("last_viewed_at"), F.col("last_page")),
    )


def merge_with_stored_sessions(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge each session summary in `updates` with its `stored` row, if one exists.

    Stored rows lack `last_viewed_at`, so `last_page` prefers the side with the later `ended_at`.
    """
    value_columns = [name for name in SESSIONS.names if name not in SESSION_KEY]
    existing = F.col("old")
    newer_stored_page = F.when(
        existing["ended_at"] > F.col("ended_at"), existing["last_page"]
    )
    return updates.join(
        stored.select(*SESSION_KEY, F.struct(*value_columns).alias("old")),
        list(SESSION_KEY),
        "left",
    ).select(
        *SESSION_KEY,
        F.least("started_at", existing["started_at"]).alias("started_at"),
        F.greatest("ended_at", existing["ended_at"]).alias("ended_at"),
        *((F.col(name) + or_zero(existing[name])).alias(name) for name in _ADDITIVE),
        F.coalesce(newer_stored_page, "last_page", existing["last_page"]).alias(
            "last_page"
        ),
    )


def get_user_sessions(
    sessions: DataFrame,
    user_id: str,
    now: datetime,
    time_to_live: timedelta = TIME_TO_LIVE,
) -> DataFrame:
    """Return a user's unexpired sessions, ordered by session ID."""
    is_unexpired = F.col("written_at") > timestamp_literal(as_utc(now) - time_to_live)
    return sessions.where((F.col("user_id") == user_id) & is_unexpired).orderBy(
        "session_id"
    )


def serve_drilldowns(
    requests: DataFrame, sessions: DataFrame, time_to_live: timedelta = TIME_TO_LIVE
) -> DataFrame:
    """Return the `get_user_sessions` results for each drill-down request, numbered from 1."""
    valid_requests = get_valid_requests(requests, "sessions").select(
        "request_id", "requested_at", "user_id"
    )
    matches = materialize(
        sessions.join(valid_requests, "user_id")
        .where(F.col("written_at") > add_interval("requested_at", -time_to_live))
        .select("request_id", *SESSIONS.names)
    )
    numbered = with_row_number(
        matches, SplitWindow.sampled(matches, ["request_id"], ["session_id"])
    )
    return numbered.select("request_id", "position", *SESSIONS.names)


def visits(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Split each user's events into visits at inactivity longer than `gap`, numbered in time order.

    Events in the same time bucket of width `gap` always belong to one visit. They are
    pre-aggregated, so the per-user window processes one row per bucket regardless of event volume.
    """
    interval_keys = ["user_id", "interval"]
    visit_keys = ["user_id", "visit_number"]
    partial_aggregates = materialize(
        filter_user_activity(events)
        .groupBy("user_id", slot("event_ts", gap).alias("interval"), "session_id")
        .agg(*span_and_counts())
    )
    user_window = Window.partitionBy("user_id").orderBy("interval")
    is_same_visit = F.col("first_ts") <= add_interval(
        F.lag("last_ts").over(user_window), gap
    )
    visit_numbers = (
        partial_aggregates.groupBy(*interval_keys)
        .agg(F.min("started_at").alias("first_ts"), F.max("ended_at").alias("last_ts"))
        .withColumn("opens", F.when(is_same_visit, 0).otherwise(1))
        .select(*interval_keys, F.sum("opens").over(user_window).alias("visit_number"))
    )
    return (
        partial_aggregates.join(visit_numbers, interval_keys)
        .groupBy(*visit_keys)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("page_count").alias("page_count"),
            F.sum("purchase_count").alias("purchase_count"),
            F.count_distinct("session_id").alias("session_id_count"),
        )
    )


def landing_pages(events: DataFrame) -> DataFrame:
    """Compute session, bounce, conversion and revenue metrics per landing page."""
    records = deduplicate_records(
        repartition_unless_skewed(
            filter_user_activity(events, "session_id"), SESSION_KEY
        ),
        *SESSION_KEY,
        "event_type",
        "event_ts",
        "page",
        "amount_usd",
    )
    page = when_event_type(PAGEVIEW, "page")
    first_view = F.min(
        F.when(page.isNotNull(), F.struct("event_ts", "record_id", "page"))
    )
    sessions = records.groupBy(*SESSION_KEY).agg(
        first_view["page"].alias("landing_page"),
        (row_count() == 1).alias("bounced"),
        F.bool_or(is_event_type(PURCHASE)).alias("converted"),
        total_spent(),
    )
    return (
        sessions.dropna(subset="landing_page")
        .groupBy("landing_page")
        .agg(
            row_count().alias("session_count"),
            F.count_if("bounced").alias("bounce_count"),
            F.count_if("converted").alias("converted_count"),
            (F.count_if("converted") / row_count()).alias("conversion_rate"),
            F.sum("total_spent_usd").alias("revenue_usd"),
        )
    )


def _last_view(timestamp: Column, page: Column) -> list[Column]:
    latest = F.max(
        F.when(page.isNotNull(), F.struct(timestamp.alias("time"), page.alias("page")))
    )
    return [latest["page"].alias("last_page"), latest["time"].alias("last_viewed_at")]
