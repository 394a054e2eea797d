"""Readers for the input tables, and plain Parquet writers that use a new folder per attempt."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import chain, count, takewhile

from pyspark.sql import DataFrame, SparkSession

from tallyflow import schemas
from tallyflow.session import is_local, session_settings
from tallyflow.sources.storage import Folder

INPUT_TABLES = {
    "topic_messages": schemas.TOPIC_MESSAGES,
    "stored_events": schemas.STORED_EVENTS,
    "dead_letters": schemas.DEAD_LETTERS,
    "metrics_log": schemas.METRICS_LOG,
    "metrics_store": schemas.METRICS,
    "session_store": schemas.SESSION_STORE,
    "live_frames": schemas.LIVE_FRAMES,
    "dashboard_requests": schemas.DASHBOARD_REQUESTS,
}

# Keeps a file of metric rows, at up to 200 bytes each, below 1 GB.
ROWS_PER_FILE = 5_000_000

_MIN_SPLIT_BYTES = 4 * 2**20

# Maps each target type to the stored types that can be losslessly upcast to it.
_WIDENED_FROM = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name`, which may be a Parquet file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, exact: bool = False
) -> DataFrame:
    """Read the input table `name` and enforce its schema.

    A missing table or column raises, so that it isn't mistaken for a lack of activity. Unless
    `exact` is set, extra columns and narrower numeric types are allowed. Wider types never are.
    """
    schema = INPUT_TABLES[name]
    df = spark.read.parquet(table_path(data_dir, name))
    stored_types = dict(df.dtypes)
    if missing := sorted(set(schema.names) - stored_types.keys()):
        raise ValueError(
            f"{table_path(data_dir, name)} lacks the columns {', '.join(missing)}"
        )
    if exact:
        return schemas.require_schema(df, schema)
    for field in schema:
        expected = field.dataType.simpleString()
        actual = stored_types[field.name]
        if actual != expected and actual not in _WIDENED_FROM.get(expected, ()):
            raise ValueError(
                f"{name}.{field.name}: expected {expected}, found {actual}"
            )
    return df.to(schema)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored events, including invalid ones."""
    return read_table(spark, data_dir, "stored_events")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning across cores if too small to split."""
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = Folder(spark, table_path(data_dir, name)).size()
    return (
        df.repartition(num_cores) if size_bytes < num_cores * _MIN_SPLIT_BYTES else df
    )


def partitioned_io_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes Spark for writing or listing many partition folders.

    Opening a file costs more than writing a few kilobytes, so small partitions are not all
    coalesced into one task. In local mode, large partitions are worth splitting across cores at a
    much smaller size, and listing folders on the driver is faster than launching a listing job.
    """
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    if is_local(spark):
        settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = "4m"
        settings["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "2048"
    return session_settings(spark, settings)


def repartition_for_write(
    df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str] = ()
) -> DataFrame:
    """Rebalance `df` so that small partitions get one file and large ones are split across tasks."""
    return df.hint("rebalance", *partition_by).sortWithinPartitions(
        *partition_by, *sort_by
    )


def next_attempt_path(spark: SparkSession, path: str) -> str:
    """Return the first of `path`, `path-2`, `path-3` and so on that doesn't exist.

    This lets a job rerun in the same output folder, even after a crash, without overwriting anything.
    """
    return next(
        folder.path for folder in _attempt_folders(spark, path) if not folder.exists()
    )


def latest_successful_output(spark: SparkSession, path: str) -> str:
    """Return the latest attempt path for `path` that has a `_SUCCESS` marker."""
    attempts = takewhile(Folder.exists, _attempt_folders(spark, path))
    if successful_paths := [
        folder.path for folder in attempts if folder.exists("_SUCCESS")
    ]:
        return successful_paths[-1]
    raise FileNotFoundError(f"there is no finished output at {path}")


def write_folder(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to the `next_attempt_path` for `path` without repartitioning, and read it back."""
    spark = df.sparkSession
    path = next_attempt_path(spark, path)
    with partitioned_io_settings(spark):
        writer = df.write.option("maxRecordsPerFile", ROWS_PER_FILE)
        writer.partitionBy(*partition_by).parquet(path)
        return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def write_partitioned(
    df: DataFrame, path: str, partition_col: str, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as a few sorted files per `partition_col` partition, and read it back."""
    return write_folder(
        repartition_for_write(df, [partition_col], sort_by), path, [partition_col]
    )


def _attempt_folders(spark: SparkSession, path: str) -> Iterator[Folder]:
    suffixes = chain([""], (f"-{attempt}" for attempt in count(2)))
    return (Folder(spark, path.rstrip("/") + suffix) for suffix in suffixes)
