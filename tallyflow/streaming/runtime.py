"""Runtime for named streaming outputs: sink delivery, progress reporting, coordinated shutdown."""

from __future__ import annotations

import json
import logging
import time
import zlib
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    StreamingQueryListener,
    StreamingQueryProgress,
)

from tallyflow.functions.times import format_interval
from tallyflow.session import session_settings
from tallyflow.sources.parquet import ROWS_PER_FILE
from tallyflow.sources.scratch import scratch_scope
from tallyflow.sources.storage import Folder
from tallyflow.sources.tables import Batch, KeyedTable, Table, partition_by_date

log = logging.getLogger(__name__)

TRIGGER_INTERVAL = timedelta(seconds=30)

# Name of the observation that reports a stream's `rejected` message count.
VALIDATION = "validation"

# Settings for outputs whose state grows with traffic: RocksDB spills to disk instead of filling
# the heap, and changelog checkpointing saves only each batch's changes.
LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_POLL_SECONDS = 1


class Sink(NamedTuple):
    """A destination for micro-batches. `write` must tolerate replayed batches.

    If a sink that isn't `required` fails, the failure is recorded and the stream continues. A
    `single_pass` sink reads all rows exactly once, so needs no cache, and returns the count written.
    """

    name: str
    write: Callable[[DataFrame, Batch], int | None]
    required: bool = True
    single_pass: bool = False


class DeliveryResult(NamedTuple):
    """The result of delivering one batch: its row count and any optional sinks that failed."""

    rows: int = 0
    failed_sinks: tuple[str, ...] = ()


class BatchRecord(NamedTuple):
    """Metrics for one batch of one output. Counts are None if not collected or the batch failed."""

    output: str
    batch_id: int
    started_at: datetime
    duration_ms: int
    rows_read: int | None
    rows_rejected: int | None
    rows_written: int | None
    state_rows: int | None
    failed_sinks: list[str]


ProgressCallback = Callable[[list[BatchRecord]], object]


@dataclass
class Output:
    """A stream whose batches are written to `sinks` in order. `settings` apply only to its query."""

    name: str
    rows: DataFrame
    mode: str = "append"
    sinks: Sequence[Sink] = ()
    settings: Mapping[str, str] = field(default_factory=dict)
    deliveries: dict[int, DeliveryResult] = field(default_factory=dict, init=False)
    failure: BatchRecord | None = field(default=None, init=False)

    def deliver(self, batch_df: DataFrame, batch_id: Batch) -> DeliveryResult:
        """Compute a batch once and write it to the sinks. An empty batch leaves them unchanged."""
        # Stateful streams disable adaptive query execution, but the sinks need it to handle skew.
        aqe_context = session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        )
        with (
            aqe_context,
            scratch_scope(),
            self._recording_failure(batch_id) as pending_sinks,
        ):
            match self.sinks:
                case [Sink(required=True, single_pass=True) as sink]:
                    delivery = DeliveryResult(sink.write(batch_df, batch_id))
                case _:
                    delivery = self._fan_out(batch_df, batch_id, pending_sinks)
        log.info("%s: batch %d had %d rows", self.name, batch_id.number, delivery.rows)
        self.deliveries[batch_id.number] = delivery
        return delivery

    def writer(self, checkpoint: Folder) -> DataStreamWriter:
        """Return a stream writer that delivers each batch to the sinks via `foreachBatch`."""

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            # Batch numbers restart with a new checkpoint; the query ID disambiguates them.
            query_id = json.loads(checkpoint.read_text("metadata"))["id"]
            self.deliver(batch_df, Batch(query_id, batch_number))

        return self.rows.writeStream.foreachBatch(process_batch)

    @contextmanager
    def _recording_failure(self, batch_id: Batch) -> Iterator[list[str]]:
        """Record a failed batch and its unwritten sinks, since Spark reports no progress for it."""
        started_at = datetime.now(timezone.utc)
        pending_sinks = [sink.name for sink in self.sinks]
        try:
            yield pending_sinks
        except Exception:
            duration_ms = (datetime.now(timezone.utc) - started_at) // timedelta(
                milliseconds=1
            )
            counts = dict.fromkeys(
                ("rows_read", "rows_rejected", "rows_written", "state_rows")
            )
            self.failure = BatchRecord(
                self.name,
                batch_id.number,
                started_at,
                duration_ms,
                **counts,
                failed_sinks=pending_sinks,
            )
            raise

    def _fan_out(
        self, batch_df: DataFrame, batch_id: Batch, pending_sinks: list[str]
    ) -> DeliveryResult:
        batch_df.persist()
        try:
            # Counting runs every task, which the state store needs even if no sink reads the rows.
            count = batch_df.count()
            for sink in self.sinks:
                if not count or self._write(sink, batch_df, batch_id):
                    pending_sinks.remove(sink.name)
            return DeliveryResult(count, tuple(pending_sinks))
        finally:
            batch_df.unpersist()

    def _write(self, sink: Sink, batch_df: DataFrame, batch_id: Batch) -> bool:
        try:
            sink.write(batch_df, batch_id)
        except Exception:
            if sink.required:
                raise
            log.exception(
                "%s: batch %d did not reach %s", self.name, batch_id.number, sink.name
            )
            return False
        return True


@dataclass(kw_only=True)
class FileSinkOutput(Output):
    """A stream appended to partitioned Parquet by Spark's file sink, with exactly-once semantics."""

    path: str
    partition: str

    def writer(self, checkpoint: Folder) -> DataStreamWriter:
        """Return a stream writer configured for partitioned Parquet output."""
        parquet_writer = self.rows.writeStream.format("parquet").partitionBy(
            self.partition
        )
        return parquet_writer.options(path=self.path, maxRecordsPerFile=ROWS_PER_FILE)


class StreamJob(NamedTuple):
    """A group of outputs that run together, and a function that reads their stored results."""

    outputs: Sequence[Output]
    result: Callable[[], DataFrame]


def get_checkpoint_dir(output_dir: str) -> str:
    """Return the checkpoint directory for a job that writes under `output_dir`."""
    return f"{output_dir}/progress"


def table_sink(name: str, table: Table) -> Sink:
    """Create a sink that idempotently appends each batch to `table`, or upserts if it is keyed."""

    def write(batch_df: DataFrame, batch_id: Batch) -> int:
        return (
            batch_df.count()
            if table.has(batch_id)
            else table.append(batch_df, batch_id)
        )

    return Sink(name, write, single_pass=True)


def connector_sink(
    data_format: str,
    options: Mapping[str, str],
    transform: Callable[[DataFrame], DataFrame] | None = None,
    required: bool = True,
) -> Sink:
    """Create a sink that appends through any Spark connector, e.g. to a key-value store or topic.

    Replayed batches are sent again, so the destination should upsert by key.
    """

    def write(batch_df: DataFrame, _: Batch) -> None:
        output_df = transform(batch_df) if transform else batch_df
        output_df.write.format(data_format).options(**options).mode("append").save()

    return Sink(data_format, write, required)


def build_upsert_job(
    name: str,
    df: DataFrame,
    output_dir: str,
    key_cols: Sequence[str],
    window_col: str = "window_start",
) -> StreamJob:
    """Build a job that upserts the streaming aggregate `df` into the keyed table `name`."""
    partitioning = partition_by_date("window_date", window_col)
    table = KeyedTable(
        df.sparkSession, f"{output_dir}/{name}", df.schema, partitioning, key_cols
    )
    output = Output(name, df, "update", [table_sink(name, table.create())])
    return StreamJob([output], lambda: table.read().select(*df.columns))


def run(
    outputs: Sequence[Output],
    checkpoint_dir: str,
    trigger: timedelta | None = TRIGGER_INTERVAL,
    on_progress: ProgressCallback | None = None,
    stop_after_batch: int | None = None,
) -> None:
    """Run `outputs`, each resuming from its own checkpoint under `checkpoint_dir`.

    With a `trigger` interval, return when any output stops. Without one, return when all have
    processed the currently available input. Also return once all have completed batch
    `stop_after_batch`. If one fails, the others are stopped and its error is raised. `on_progress`
    is called with batch records as batches finish.
    """
    queries: list[StreamingQuery] = []
    listener = _ProgressBuffer()
    query_manager = outputs[0].rows.sparkSession.streams

    def report_progress(*failures: BatchRecord) -> None:
        records = [
            _record(output, progress)
            for output, query in zip(outputs, queries)
            for progress in listener.take(query)
        ]
        if on_progress and (records or failures):
            on_progress([*records, *failures])

    query_manager.addListener(listener)
    try:
        for output in outputs:
            queries.append(_start(output, checkpoint_dir, trigger, listener))
        next_report_time = time.monotonic()
        while not _should_stop(queries, trigger is not None, stop_after_batch):
            _poll_termination(queries)
            if time.monotonic() >= next_report_time:
                report_progress()
                next_report_time += (trigger or TRIGGER_INTERVAL).total_seconds()
    finally:
        for query in queries:
            query.stop()
        query_manager.removeListener(listener)
    errors = [query.exception() for query in queries]
    report_progress(
        *(
            output.failure
            for output, error in zip(outputs, errors)
            if error and output.failure
        )
    )
    for error in filter(None, errors):
        raise error


class _ProgressBuffer(StreamingQueryListener):
    """Buffers batch progress until it is consumed, since a query retains only recent updates."""

    def __init__(self) -> None:
        self._ended: dict[str, deque[StreamingQueryProgress]] = {}
        self._taken: dict[str, int] = {}

    def follow(self, name: str) -> None:
        self._ended[name], self._taken[name] = deque(), -1

    def take(self, query: StreamingQuery) -> list[StreamingQueryProgress]:
        """Return batch progress since the last call. `recentProgress` covers in-flight events."""
        name = query.name
        buffered = [self._ended[name].popleft() for _ in range(len(self._ended[name]))]
        progress_by_batch = {
            p.batchId: p
            for p in [*buffered, *query.recentProgress]
            if _has_executed_batch(p)
        }
        new_batch_numbers = sorted(
            number for number in progress_by_batch if number > self._taken[name]
        )
        self._taken[name] = max(new_batch_numbers, default=self._taken[name])
        return [progress_by_batch[number] for number in new_batch_numbers]

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if event.progress.name in self._ended:
            self._ended[event.progress.name].append(event.progress)

    def onQueryStarted(self, event: object) -> None:
        pass

    def onQueryTerminated(self, event: object) -> None:
        pass


def _start(
    output: Output,
    checkpoint_dir: str,
    trigger: timedelta | None,
    listener: _ProgressBuffer,
) -> StreamingQuery:
    spark = output.rows.sparkSession
    checkpoint = Folder(spark, f"{checkpoint_dir}/{output.name}")
    trigger_kwargs = (
        {"availableNow": True}
        if trigger is None
        else {"processingTime": format_interval(trigger)}
    )
    # The suffix is stable across restarts and lets jobs with the same output names share a session.
    query_name = f"{output.name}-{zlib.crc32(checkpoint_dir.encode()):08x}"
    listener.follow(query_name)
    output.failure = None
    writer = output.writer(checkpoint).queryName(query_name).outputMode(output.mode)
    with session_settings(spark, output.settings):
        return (
            writer.option("checkpointLocation", checkpoint.path)
            .trigger(**trigger_kwargs)
            .start()
        )


def _should_stop(
    queries: Sequence[StreamingQuery],
    stop_on_any_termination: bool,
    last_batch: int | None,
) -> bool:
    def has_completed_last_batch(query: StreamingQuery) -> bool:
        return any(
            _has_executed_batch(p) and p.batchId >= last_batch
            for p in query.recentProgress
        )

    if last_batch is not None and all(map(has_completed_last_batch, queries)):
        return True
    stopped = [query for query in queries if not query.isActive]
    if len(stopped) == len(queries):
        return True
    return any(stop_on_any_termination or query.exception() for query in stopped)


def _poll_termination(queries: Sequence[StreamingQuery]) -> None:
    """Wait briefly for the first active query to terminate. The caller handles failures."""
    active_query = next((query for query in queries if query.isActive), None)
    if active_query:
        with suppress(StreamingQueryException):
            active_query.awaitTermination(_POLL_SECONDS)


def _has_executed_batch(progress: StreamingQueryProgress) -> bool:
    """Return whether `progress` is for an executed batch; idle queries also report progress."""
    return "addBatch" in progress.durationMs


def _record(output: Output, progress: StreamingQueryProgress) -> BatchRecord:
    delivery = output.deliveries.pop(progress.batchId, None)
    validation = progress.observedMetrics.get(VALIDATION)
    return BatchRecord(
        output=output.name,
        batch_id=progress.batchId,
        started_at=datetime.fromisoformat(progress.timestamp),
        duration_ms=progress.batchDuration,
        rows_read=progress.numInputRows,
        rows_rejected=validation["rejected"] if validation else None,
        rows_written=delivery.rows if delivery else None,
        state_rows=sum(operator.numRowsTotal for operator in progress.stateOperators),
        failed_sinks=list(delivery.failed_sinks) if delivery else [],
    )
