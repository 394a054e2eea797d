"""Predicates and key expressions for event columns."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyflow.functions.times import add_interval
from tallyflow.schemas import EVENT_TYPES, SYSTEM_ERROR, UNKNOWN


def is_event_type(*event_types: str) -> Column:
    """Check whether the event type exactly matches one of `event_types`; null for a null type."""
    return F.col("event_type").isin(*event_types)


def when_event_type(event_type: str, column: str) -> Column:
    """Return `column` for rows of `event_type` and null for all others, even if it is populated."""
    return F.when(is_event_type(event_type), F.col(column))


def is_valid() -> Column:
    """Check whether the event has a known type and a parsed timestamp. Never returns null."""
    return (
        F.col("event_type").isNotNull()
        & is_event_type(*EVENT_TYPES)
        & F.col("event_ts").isNotNull()
    )


def is_within_clock_skew(tolerance: timedelta) -> Column:
    """Check whether the event time is within +/- `tolerance` of the broker time, inclusive."""
    return F.col("event_ts").between(
        add_interval("ingest_ts", -tolerance), add_interval("ingest_ts", tolerance)
    )


def or_unknown(value: Column | str) -> Column:
    """Replace null with 'unknown'. Empty and nonstandard strings are left unchanged."""
    return F.coalesce(value, F.lit(UNKNOWN))


def region_key() -> Column:
    """Return the region grouping key: the service for errors, otherwise the event's region."""
    return or_unknown(
        F.when(is_event_type(SYSTEM_ERROR), F.col("service")).otherwise(F.col("region"))
    )


def message_key() -> Column:
    """Return the message key for publishing: the service for errors, otherwise the user id."""
    return F.when(is_event_type(SYSTEM_ERROR), F.col("service")).otherwise(
        F.col("user_id")
    )
