"""The data model: documented values, keys and the fixed schema of every table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

# The documented values of the event fields. Only the event type is enforced.
PAGEVIEW = "pageview"
PURCHASE = "purchase"
SYSTEM_ERROR = "system_error"
EVENT_TYPES = (PAGEVIEW, PURCHASE, SYSTEM_ERROR)
REGIONS = ("us-east", "us-west", "eu-west", "ap-south")
SERVICES = ("api-gateway", "payment-svc", "auth-svc", "search-svc")
SEVERITIES = ("info", "warning", "error", "critical")
DURATION_RANGE_MS = (0, 300_000)
AMOUNT_RANGE_USD = (0.01, 9999.99)
ERROR_CODE_RANGE = (400, 599)

# Placeholder for a missing region, service or item wherever that value is part of a key.
UNKNOWN = "unknown"

# How long the stores retain a row after its last write.
TIME_TO_LIVE = timedelta(days=90)

SERIES_KEY = ("event_type", "region")
METRIC_KEY = (*SERIES_KEY, "window_start")
SESSION_KEY = ("user_id", "session_id")
EVENT_ORDER = ("event_ts", "record_id")
SEVERITY_COLUMNS = tuple(f"severity_{level}" for level in SEVERITIES)
CHART_METRICS = (
    "event_count",
    "avg_duration_ms",
    "purchase_total_usd",
    "avg_amount_usd",
)
MEASURES = (*CHART_METRICS, *SEVERITY_COLUMNS)


def struct_of(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by the nullable `columns`."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def require_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Return `df` in the column order of `schema`; raise if the column names or types differ."""
    actual = dict(df.dtypes)
    expected = {field.name: field.dataType.simpleString() for field in schema}
    mismatches = [
        f"{name}: expected {expected.get(name, 'no such column')}, found {actual.get(name, 'nothing')}"
        for name in {**expected, **actual}
        if expected.get(name) != actual.get(name)
    ]
    if mismatches:
        raise ValueError("rows do not fit the schema: " + "; ".join(mismatches))
    return df.select(*schema.names)


# Event fields other than the type and timestamp. Each event type populates only a subset.
EVENT_DETAILS = struct_of(
    user_id=STRING,
    session_id=STRING,
    page=STRING,
    duration_ms=INT,
    item_id=STRING,
    amount_usd=DOUBLE,
    region=STRING,
    service=STRING,
    error_code=INT,
    message=STRING,
    severity=STRING,
)

# The thirteen fields of an event as producers send it.
EVENT = struct_of(struct_of(event_type=STRING, timestamp=STRING), EVENT_DETAILS)

STORED_EVENTS = struct_of(
    struct_of(record_id=LONG, event_type=STRING, event_ts=TIMESTAMP),
    EVENT_DETAILS,
    ingest_ts=TIMESTAMP,
)

# In the combined archive, `source_id` is the record ID (history) or the message ID (stream).
HISTORY = "history"
STREAM = "stream"
ARCHIVED_EVENTS = struct_of(struct_of(origin=STRING, source_id=LONG), STORED_EVENTS[1:])

TOPIC_MESSAGES = struct_of(
    message_id=LONG,
    topic_partition=LONG,
    topic_offset=LONG,
    msg_key=BINARY,
    msg_value=BINARY,
    ingest_ts=TIMESTAMP,
)

# A message that failed validation. `msg_key` and `msg_value` form the dead-letter topic record.
REJECTED_MESSAGES = struct_of(
    message_id=LONG,
    reject_reason=STRING,
    raw=BINARY,
    ingest_ts=TIMESTAMP,
    msg_key=BINARY,
    msg_value=BINARY,
)

DEAD_LETTERS = struct_of(letter_id=LONG, payload=STRING, queued_at=TIMESTAMP)

WINDOW_METRICS = struct_of(
    event_type=STRING,
    region=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    event_count=LONG,
    avg_duration_ms=DOUBLE,
    purchase_total_usd=DOUBLE,
    avg_amount_usd=DOUBLE,
    **dict.fromkeys(SEVERITY_COLUMNS, LONG),
)

METRICS = struct_of(WINDOW_METRICS, updated_at=TIMESTAMP)

METRICS_LOG = struct_of(METRICS, doc_id=LONG)

SESSIONS = struct_of(
    user_id=STRING,
    session_id=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    page_count=LONG,
    purchase_count=LONG,
    total_duration_ms=LONG,
    total_spent_usd=DOUBLE,
    last_page=STRING,
)

SESSION_STORE = struct_of(SESSIONS, written_at=TIMESTAMP)

SNAPSHOTS = struct_of(
    ts=TIMESTAMP,
    **dict.fromkeys(EVENT_TYPES, LONG),
    total=LONG,
    purchase_usd=DOUBLE,
    error_rate=DOUBLE,
)

LIVE_FRAMES = struct_of(
    frame_id=LONG, connection_id=LONG, received_at=TIMESTAMP, payload=STRING
)

DASHBOARD_REQUESTS = struct_of(
    request_id=LONG,
    requested_at=TIMESTAMP,
    endpoint=STRING,
    metric=STRING,
    range_start=TIMESTAMP,
    range_end=TIMESTAMP,
    granularity=STRING,
    event_type=STRING,
    region=STRING,
    dimension=STRING,
    row_limit=INT,
    lookback=STRING,
    user_id=STRING,
    search_text=STRING,
)
