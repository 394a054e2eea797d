"""Row and DataFrame builders for tests. All users, messages and amounts are synthetic."""

from __future__ import annotations

import json
from collections.abc import Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from io import StringIO
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyflow import schemas
from tallyflow.session import session_settings
from tallyflow.sources.parquet import INPUT_TABLES, table_path
from tests.comparison import as_tuples, sort_key

NOW = datetime(2026, 9, 30, tzinfo=timezone.utc)

# Keep the partition count low: each state store partition writes files in every micro-batch.
SMALL_STATE_CONFIG = {"spark.sql.shuffle.partitions": "2"}

Time = datetime | str


def create_streaming_session(spark: SparkSession) -> SparkSession:
    """Create a separate SparkSession configured for a small streaming query."""
    session = spark.newSession()
    for name, value in SMALL_STATE_CONFIG.items():
        session.conf.set(name, value)
    return session


def at(time: Time, days: int = 0) -> datetime:
    """Return `time` plus `days`. A string like '12:05:30' is a UTC time on the day before `NOW`."""
    if isinstance(time, str):
        time = datetime.fromisoformat(f"2026-09-29T{time}+00:00")
    return time + timedelta(days=days)


def view(time: Time = "12:00", page: str | None = "/", **fields) -> dict:
    defaults = {
        "user_id": "u-1",
        "session_id": "s-1",
        "page": page,
        "duration_ms": 1000,
    }
    return {"event_type": "pageview", "event_ts": at(time), **defaults, **fields}


def purchase(time: Time = "12:00", amount_usd: float | None = 10.0, **fields) -> dict:
    defaults = {
        "user_id": "u-1",
        "session_id": "s-1",
        "item_id": "item-1",
        "region": "us-east",
    }
    return {
        "event_type": "purchase",
        "event_ts": at(time),
        "amount_usd": amount_usd,
        **defaults,
        **fields,
    }


def error(time: Time = "12:00", service: str | None = "api-gateway", **fields) -> dict:
    defaults = {
        "service": service,
        "error_code": 500,
        "message": "failed",
        "severity": "error",
    }
    return {"event_type": "system_error", "event_ts": at(time), **defaults, **fields}


def metric(time: Time = "12:00", event_count: int = 1, **fields) -> dict:
    window_start = at(time)
    return {
        "event_type": "pageview",
        "region": "us-east",
        "window_start": window_start,
        "window_end": window_start + timedelta(minutes=5),
        "event_count": event_count,
        **dict.fromkeys(schemas.SEVERITY_COLUMNS, 0),
        "updated_at": window_start,
        **fields,
    }


def message(event: dict | bytes | None, arrival: Time | None = None) -> dict:
    """Build a topic message with `event` as JSON or raw bytes, with no ingest delay by default."""
    if not isinstance(event, dict):
        return {"msg_value": event, "ingest_ts": at(arrival or "12:00")}
    fields = {name: value for name, value in event.items() if name != "event_ts"}
    value = json.dumps({"timestamp": event["event_ts"].isoformat(), **fields}).encode()
    return {"msg_value": value, "ingest_ts": at(arrival or event["event_ts"])}


def add_sequence_numbers(
    rows: Sequence[dict], *columns: str, first: int = 1
) -> list[dict]:
    """Return `rows` with sequence numbers in `columns`, preserving any values already set."""
    return [
        {**dict.fromkeys(columns, number), **row}
        for number, row in enumerate(rows, first)
    ]


def stored(events: Sequence[dict]) -> list[dict]:
    return add_sequence_numbers(
        [{"ingest_ts": row["event_ts"] or NOW, **row} for row in events], "record_id"
    )


def add_topic_metadata(messages: Sequence[dict], first: int = 1) -> list[dict]:
    with_partition = [{"topic_partition": 0, **row} for row in messages]
    return add_sequence_numbers(
        with_partition, "message_id", "topic_offset", first=first
    )


def make_arrow_table(schema: StructType, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(schema))


def make_df(schema: StructType, rows: Sequence[dict]) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows), schema)


def make_df_from_ddl(ddl: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from a DDL schema like 'key string, value int' and row tuples."""
    schema = StructType.fromDDL(ddl)
    return make_df(schema, [dict(zip(schema.names, row)) for row in rows])


def make_events_df(*events: dict) -> DataFrame:
    return make_df(schemas.STORED_EVENTS, stored(events))


def make_messages_df(*messages: dict) -> DataFrame:
    return make_df(schemas.TOPIC_MESSAGES, add_topic_metadata(messages))


def make_metrics_df(*rows: dict) -> DataFrame:
    return make_df(schemas.METRICS, rows)


def make_metrics_log_df(*rows: dict) -> DataFrame:
    return make_df(schemas.METRICS_LOG, add_sequence_numbers(rows, "doc_id"))


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())),
            table_path(str(folder), name),
        )
    return str(folder)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples without sorting, optionally selecting only `columns`."""
    return as_tuples((df.select(*columns) if columns else df).toArrow())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only `columns`."""
    return sorted(collect_rows(df, *columns), key=sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by `explain`, without metadata truncation."""
    explain_config = {"spark.sql.maxMetadataStringLength": "10000"}
    with session_settings(df.sparkSession, explain_config), redirect_stdout(
        StringIO()
    ) as output:
        df.explain()
    return output.getvalue()


def count_rows_per_operator(df: DataFrame) -> list[tuple[str, int]]:
    """Execute `df` and return the output row count of each plan operator that reports one."""
    df.collect()
    counts = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif node.metrics().contains("numOutputRows"):
            counts.append((name, node.longMetric("numOutputRows").value()))
        stack += (children.apply(index) for index in range(children.size()))
    return counts


def reports(output_dir: Path | str) -> list[dict]:
    """Load the run reports from a job's output directory, oldest first."""
    files = sorted((Path(output_dir) / "reports").glob("*.json"))
    return [json.loads(path.read_text()) for path in files]
