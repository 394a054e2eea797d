"""Progress table with one row per completed or failed micro-batch of a streaming output."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.schemas import BOOLEAN, INT, LONG, STRING, TIMESTAMP, struct_of
from tallyflow.sources.tables import Table, partition_by_date
from tallyflow.streaming.runtime import TRIGGER_INTERVAL, BatchRecord

PROGRESS = struct_of(
    output=STRING,
    batch_id=LONG,
    started_at=TIMESTAMP,
    rows_read=LONG,
    rows_written=LONG,
    rows_rejected=LONG,
    state_rows=LONG,
    sink_failures=INT,
    failed_sinks=STRING,
    duration_ms=LONG,
    within_trigger=BOOLEAN,
)


class ProgressTable:
    """Stores batch records; pass its `record` method to `runtime.run` as `on_progress`."""

    def __init__(
        self, spark: SparkSession, path: str, trigger: timedelta = TRIGGER_INTERVAL
    ) -> None:
        self._table = Table(
            spark, path, PROGRESS, partition_by_date("run_date", "started_at")
        ).create()
        self._trigger = trigger

    def record(self, batches: Sequence[BatchRecord]) -> None:
        """Append `batches`, flagging whether each finished within the trigger interval."""
        rows = [
            {
                **batch._asdict(),
                "sink_failures": len(batch.failed_sinks),
                "failed_sinks": ", ".join(batch.failed_sinks),
                "within_trigger": timedelta(milliseconds=batch.duration_ms)
                <= self._trigger,
            }
            for batch in batches
        ]
        df = self._table.spark.createDataFrame(pa.Table.from_pylist(rows))
        self._table.append(
            df.select(*(F.col(f.name).cast(f.dataType) for f in PROGRESS))
        )

    def read(self) -> DataFrame:
        """Return all batches recorded so far."""
        return self._table.read().select(*PROGRESS.names)
