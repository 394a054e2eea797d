"""The ingest job: validate messages, update the metrics tables and dead-letter invalid messages.

No watermark is set, so late events always update their window. The trade-off is state that grows
with the number of series and windows, though not with event volume. See
`windows.bounded_lateness_counts` for the watermarked alternative.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.times import MINUTE, utc_date
from tallyflow.operators import upkeep
from tallyflow.operators.codec import (
    accepted_events,
    decode_messages,
    rejected_messages,
)
from tallyflow.operators.rollups import (
    FIFTEEN_MINUTES,
    FIVE_MINUTES,
    with_width_minutes,
    with_write_timestamp,
    window_metrics,
)
from tallyflow.operators.selection import valid
from tallyflow.operators.versions import get_latest_versions
from tallyflow.schemas import EVENT_DETAILS, TIME_TO_LIVE, WINDOW_METRICS
from tallyflow.sources import stores
from tallyflow.sources.tables import Batch, KeyedTable, Table
from tallyflow.streaming import runtime
from tallyflow.streaming.runtime import (
    FileSinkOutput,
    Output,
    Sink,
    StreamJob,
    table_sink,
)

# Each write to the log is allocated its own range of document IDs.
_IDS_PER_WRITE = 2**32


class AggregatorSinks(NamedTuple):
    """The sinks for each of the job's three outputs, in write order."""

    metrics_5min: Sequence[Sink]
    metrics_15min: Sequence[Sink]
    dead_letters: Sequence[Sink]


class AggregatorTables(NamedTuple):
    """The job's default output tables."""

    metrics_5min: KeyedTable
    metrics_15min: KeyedTable
    metrics_log: Table
    dead_letters: Table

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str) -> Self:
        """Return the tables under `output_dir`. Using one that doesn't exist raises an error."""
        return cls(
            stores.metrics_table(spark, f"{output_dir}/metrics_5min"),
            stores.metrics_table(spark, f"{output_dir}/metrics_15min"),
            stores.metrics_log(spark, f"{output_dir}/metrics_log"),
            stores.dead_letter_table(spark, f"{output_dir}/dead_letters"),
        )

    @classmethod
    def create(cls, spark: SparkSession, output_dir: str) -> Self:
        """Return the tables under `output_dir`, creating any that don't exist."""
        return cls(*(table.create() for table in cls.at(spark, output_dir)))

    def sinks(self) -> AggregatorSinks:
        """Build the sinks. The 5-minute table is required and written first; the log is best effort."""
        return AggregatorSinks(
            [table_sink("metrics_5min", self.metrics_5min), log_sink(self.metrics_log)],
            [table_sink("metrics_15min", self.metrics_15min)],
            [table_sink("dead_letters", self.dead_letters)],
        )

    def tidy(
        self, now: datetime, time_to_live: timedelta = TIME_TO_LIVE
    ) -> dict[str, object]:
        """Expire old metric rows and log segments, compact and vacuum, and return a summary.

        Tables don't support concurrent writers, so stop the job first. Files written by earlier
        runs are never deleted; those no longer referenced by a table are reported instead.
        """
        stats: dict[str, object] = {
            name: upkeep.expire_rows(table, "updated_at", now, time_to_live)._asdict()
            for name, table in self._asdict().items()
            if isinstance(table, KeyedTable)
        }
        last_expired = upkeep.last_expired_segment(now, time_to_live)
        stats["dropped_segments"] = upkeep.drop_partitions_through(
            self.metrics_log, last_expired
        )
        for table in self:
            table.compact()
        return {
            **stats,
            "unused_paths": [path for table in self for path in table.vacuum()],
        }

    def both_widths(self) -> DataFrame:
        """Union the 5-minute and 15-minute metrics, labeling each row with `width_minutes`."""
        return with_width_minutes(self.metrics_5min.read(), FIVE_MINUTES).unionByName(
            with_width_minutes(self.metrics_15min.read(), FIFTEEN_MINUTES)
        )


def log_sink(metrics_log: Table) -> Sink:
    """Build a best-effort sink that appends metric rows to the log, each with a new `doc_id`."""

    def write_batch(batch_df: DataFrame, batch_id: Batch) -> int:
        first_id = (metrics_log.version() + 1) * _IDS_PER_WRITE
        return metrics_log.append(upkeep.with_doc_ids(batch_df, first_id), batch_id)

    return Sink("metrics_log", write_batch, required=False)


def decode_with_validation_metrics(messages: DataFrame) -> DataFrame:
    """Decode `messages`, reporting each batch's rejected count in the query progress."""
    rejected_count = F.count("reject_reason").alias("rejected")
    return decode_messages(messages).observe(runtime.VALIDATION, rejected_count)


def metrics_output(
    decoded: DataFrame, width: timedelta, sinks: Sequence[Sink]
) -> Output:
    """Build an output that emits running totals for the windows updated by each batch."""
    metrics = with_write_timestamp(window_metrics(valid(decoded), width))
    return Output(f"metrics_{width // MINUTE}min", metrics, "update", sinks)


def dead_letter_output(decoded: DataFrame, sinks: Sequence[Sink]) -> Output:
    """Build an output that emits each invalid message with its raw payload and reject reason."""
    return Output("dead_letters", rejected_messages(decoded), "append", sinks)


def aggregator_outputs(messages: DataFrame, sinks: AggregatorSinks) -> list[Output]:
    """Build the job's three outputs from one message stream."""
    decoded = decode_with_validation_metrics(messages)
    return [
        metrics_output(decoded, FIVE_MINUTES, sinks.metrics_5min),
        metrics_output(decoded, FIFTEEN_MINUTES, sinks.metrics_15min),
        dead_letter_output(decoded, sinks.dead_letters),
    ]


def run_aggregator(
    messages: DataFrame,
    sinks: AggregatorSinks,
    progress_dir: str,
    trigger: timedelta | None = runtime.TRIGGER_INTERVAL,
    on_progress: runtime.ProgressCallback | None = None,
) -> None:
    """Run the job until any output stops or, with no `trigger`, all available data is processed."""
    runtime.run(aggregator_outputs(messages, sinks), progress_dir, trigger, on_progress)


def ingest(messages: DataFrame, output_dir: str) -> StreamJob:
    """Build the full ingest job, writing to the default tables under `output_dir`."""
    tables = AggregatorTables.create(messages.sparkSession, output_dir)
    return StreamJob(aggregator_outputs(messages, tables.sinks()), tables.both_widths)


def metrics_5min(messages: DataFrame, output_dir: str) -> StreamJob:
    """Build a job with only the 5-minute output. Its result is the latest row per key and `sink`."""
    tables = AggregatorTables.create(messages.sparkSession, output_dir)

    def read_both_sinks() -> DataFrame:
        table_df = tables.metrics_5min.read()
        log_df = get_latest_versions(tables.metrics_log.read())
        return table_df.select(
            F.lit("table").alias("sink"), *WINDOW_METRICS.names
        ).union(log_df.select(F.lit("log"), *WINDOW_METRICS.names))

    output = metrics_output(
        decode_with_validation_metrics(messages),
        FIVE_MINUTES,
        tables.sinks().metrics_5min,
    )
    return StreamJob([output], read_both_sinks)


def metrics_15min(messages: DataFrame, output_dir: str) -> StreamJob:
    """Build a job with only the 15-minute output."""
    table = stores.metrics_table(
        messages.sparkSession, f"{output_dir}/metrics_15min"
    ).create()
    sinks = [table_sink("metrics_15min", table)]
    output = metrics_output(
        decode_with_validation_metrics(messages), FIFTEEN_MINUTES, sinks
    )
    return StreamJob([output], lambda: table.read().select(*WINDOW_METRICS.names))


def dead_letters(messages: DataFrame, output_dir: str) -> StreamJob:
    """Build a job with only the dead-letter output."""
    table = stores.dead_letter_table(
        messages.sparkSession, f"{output_dir}/dead_letters"
    ).create()
    output = dead_letter_output(
        decode_with_validation_metrics(messages), [table_sink("dead_letters", table)]
    )
    return StreamJob([output], table.read)


def event_archive(messages: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that archives every valid event with all its fields, partitioned by event date."""
    path = f"{output_dir}/event_archive"
    events = accepted_events(messages).select(
        "message_id",
        "event_type",
        "timestamp_text",
        *EVENT_DETAILS.names,
        "event_ts",
        "ingest_ts",
        utc_date("event_ts").alias("event_date"),
    )
    output = FileSinkOutput("event_archive", events, path=path, partition="event_date")
    return StreamJob(
        [output], lambda: events.sparkSession.read.schema(events.schema).parquet(path)
    )
