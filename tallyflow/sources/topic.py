"""Event topic I/O: streaming reads, replay from stored files, and publishing to a directory."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.events import message_key
from tallyflow.operators.codec import encode_events
from tallyflow.operators.selection import (
    predicates_from_boundaries,
    time_slice_boundaries,
)
from tallyflow.schemas import TOPIC_MESSAGES
from tallyflow.sources.parquet import write_folder
from tallyflow.sources.storage import Folder, escape_glob

TOPIC_PARTITIONS = 3

# A new job starts from the latest offsets, and expired offsets don't fail the query.
KAFKA_DEFAULTS = {"startingOffsets": "latest", "failOnDataLoss": "false"}

_OFFSET_BITS = 48
_MIN_ROWS_PER_FILE = 5000

# By default, Spark skips files more than a week older than the newest one it has seen.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

# Payloads rarely repeat, and attempting dictionary encoding doubles the write time.
_PLAIN_ENCODING_OPTIONS = {"parquet.enable.dictionary": "false"}


def read_kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic. Requires Spark's Kafka connector on the classpath."""
    settings = {"kafka.bootstrap.servers": servers, "subscribe": topic}
    reader = spark.readStream.format("kafka")
    return kafka_records_to_messages(
        reader.options(**{**settings, **KAFKA_DEFAULTS, **(options or {})}).load()
    )


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to topic messages, packing partition and offset into `message_id`."""
    partition = F.col("partition").cast("long")
    return records.select(
        (F.shiftleft(partition, _OFFSET_BITS) + F.col("offset")).alias("message_id"),
        partition.alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("ingest_ts"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Project messages to the `key` and `value` columns that Spark's Kafka writer expects."""
    return messages.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


def read_file_stream(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream topic messages from Parquet files as they arrive in `path` or its subdirectories."""
    reader = spark.readStream.schema(TOPIC_MESSAGES).option("recursiveFileLookup", True)
    return reader.options(**{**_NO_FILE_AGE_LIMIT_OPTIONS, **(options or {})}).parquet(
        path
    )


class FileBackedTopic:
    """A topic stored as a Parquet file or directory. Files may be added between job runs.

    The files discovered by each run are tracked in `state_dir`. Rewriting a tracked file is an
    error, because its new messages can't be distinguished from the old ones.
    """

    def __init__(self, spark: SparkSession, path: str, state_dir: str) -> None:
        self._spark = spark
        self._stored = Folder(spark, path)
        self._state = Folder(spark, state_dir)
        names = self._state.find("arrivals/*.json")
        self._arrivals = [json.loads(self._state.read_text(name)) for name in names]
        tracked = {
            name: size
            for arrival in self._arrivals
            for name, size in arrival["files"].items()
        }
        self.files = current = self._stored.data_files()
        # A single-file topic has an empty name; replacing it with a directory counts as a rewrite.
        if any(
            current.get(name, size if name else None) != size
            for name, size in tracked.items()
        ):
            raise ValueError(
                f"{path} has been rewritten since this output folder began"
            )
        self.new_files = {
            name: size for name, size in current.items() if name not in tracked
        }

    @property
    def is_sliced(self) -> bool | None:
        """Whether previous runs replayed the topic in time slices, or None if there were no runs."""
        return self._arrivals[0]["borders"] is not None if self._arrivals else None

    def stream_in_place(self, files_per_batch: int) -> DataFrame:
        """Stream messages directly from the source files, without copying them."""
        self._record(None)
        # Spark can only stream a single file if its path is a glob pattern.
        parent, slash, name = escape_glob(self._stored.path).rpartition("/")
        rate_limit = {"maxFilesPerTrigger": str(files_per_batch)}
        return read_file_stream(self._spark, f"{parent}{slash}{{{name}}}", rate_limit)

    def stream_in_slices(self, num_slices: int) -> DataFrame:
        """Stream the messages staged by `play`, splitting new files into slices by broker time."""
        files = self.new_files
        self._record(
            time_slice_boundaries(self._read(files), "ingest_ts", num_slices)
            if files
            else []
        )
        self._state.make("delivered")
        return read_file_stream(self._spark, self._state.path_of("delivered"))

    def play(self, process_available: Callable[[], object]) -> None:
        """Stage each slice that no run has completed, and call `process_available` to consume it.

        Each staged copy is deleted once it is consumed, so only one is on disk at a time.
        """
        pending_slices = {
            f"{arrival_id:06d}-{slice_id:06d}": (arrival["files"], predicate)
            for arrival_id, arrival in enumerate(self._arrivals)
            for slice_id, predicate in enumerate(
                predicates_from_boundaries("ingest_ts", arrival["borders"])
            )
            if arrival["files"]
            and not self._state.exists(f"played/{arrival_id:06d}-{slice_id:06d}")
        }
        if not pending_slices:
            process_available()
        for name, (files, predicate) in pending_slices.items():
            staging_dir = self._deliver(name, self._read(files).where(predicate))
            process_available()
            self._state.publish_text(f"played/{name}", "")
            self._state.discard(staging_dir)

    def _deliver(self, name: str, messages: DataFrame) -> str:
        """Stage a slice in enough files for all cores, excluding rows an interrupted run staged."""
        if existing_dirs := self._state.find(f"delivered/{name}-*"):
            already_staged = self._reader().parquet(
                *map(self._state.path_of, existing_dirs)
            )
            messages = messages.join(already_staged, "message_id", "left_anti")
        rows_per_core = messages.count() // self._spark.sparkContext.defaultParallelism
        staging_dir = self._state.new_name(f"delivered/{name}")
        writer = messages.write.option(
            "maxRecordsPerFile", max(rows_per_core, _MIN_ROWS_PER_FILE)
        )
        writer.options(**_PLAIN_ENCODING_OPTIONS).parquet(
            self._state.path_of(staging_dir)
        )
        return staging_dir

    def _record(self, boundaries: list[int] | None) -> None:
        if self.new_files or not self._arrivals:
            arrival = {"files": self.new_files, "borders": boundaries}
            name = f"arrivals/{len(self._arrivals):06d}.json"
            self._state.publish_text(name, json.dumps(arrival))
            self._arrivals.append(arrival)

    def _read(self, files: Iterable[str]) -> DataFrame:
        return self._reader().parquet(
            *(escape_glob(self._stored.path_of(name)) for name in files)
        )

    def _reader(self) -> DataFrameReader:
        return self._spark.read.schema(TOPIC_MESSAGES)


def assign_partition(
    key: Column | str, id_column: str, num_partitions: int = TOPIC_PARTITIONS
) -> Column:
    """Assign a topic partition by hashing `key`, falling back to `id_column` for null keys."""
    hashed = F.when(F.isnull(key), F.hash(id_column)).otherwise(F.hash(key))
    return F.pmod(hashed, F.lit(num_partitions))


def publish(
    events: DataFrame, path: str, num_partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Write stored `events` as keyed messages partitioned by `topic_partition`, and read them back.

    Reading a partition's files in name order yields event-time order. The files are
    range-partitioned by time, so any number of tasks can write one partition or one key.
    """
    sort_columns = ["topic_partition", "event_ts", "record_id"]
    sorted_events = (
        events.withColumn(
            "topic_partition",
            assign_partition(message_key(), "record_id", num_partitions),
        )
        # Break ties by input partition ID, so even heavily duplicated rows can be split across tasks.
        .withColumn("_reader", F.spark_partition_id())
        .repartitionByRange(*sort_columns, "_reader")
        .sortWithinPartitions(*sort_columns)
    )
    messages = encode_events(sorted_events).select(
        *sort_columns, "msg_key", "msg_value"
    )
    return write_folder(messages, path, ["topic_partition"])
