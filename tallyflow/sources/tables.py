"""Partitioned Parquet tables with atomic commits, used in place of a full table format.

Overwriting Parquet in place loses rows if a job fails mid-write. Here a write only adds
`<partition>=<value>/layer=<name>` directories, then commits a small JSON manifest listing the
directories that make up the table. Readers use the latest manifest, so they never see a partial
write. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from itertools import pairwise
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tallyflow.functions.measures import row_count
from tallyflow.functions.times import utc_date
from tallyflow.operators.ranking import first_per_group
from tallyflow.schemas import DATE, INT, STRING, require_schema, struct_of
from tallyflow.sources.parquet import (
    ROWS_PER_FILE,
    repartition_for_write,
    partitioned_io_settings,
)
from tallyflow.sources.storage import Folder

LAYER = "layer"
MAX_LAYERS = 16

# How many versions a reader may lag behind a long-running writer before its files are vacuumed.
KEPT_VERSIONS = 64

# Layer names by partition value, oldest first. Each name starts with the version that added it.
_Layers = dict[str, list[str]]


class Batch(NamedTuple):
    """Idempotency key for a write. A batch is skipped unless its number exceeds the writer's last."""

    writer: str
    number: int


class Partitioning(NamedTuple):
    """A table's partition column: its name, its data type and the expression that computes it."""

    name: str
    kind: DataType
    value: Column


def partition_by_date(name: str, timestamp_column: str) -> Partitioning:
    """Partition by the UTC date of `timestamp_column`."""
    return Partitioning(name, DATE, utc_date(timestamp_column))


def partition_by_hash(column: str, buckets: int) -> Partitioning:
    """Partition into a fixed number of buckets by the hash of `column`."""
    return Partitioning("bucket", INT, F.pmod(F.hash(column), F.lit(buckets)))


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version: each partition's layers and each writer's last batch."""

    version: int = 0
    layers: _Layers = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)


class Table:
    """A versioned table that supports appends. Partitions are identified by their string value."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning,
        sort_by: Sequence[str] = (),
        max_layers: int = MAX_LAYERS,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.partitioning = partitioning
        self._sort_by = tuple(sort_by)
        self._max_layers = max_layers
        self._folder = Folder(spark, path)
        self._newest: dict[str, _Manifest] = {}

    def create(self) -> Self:
        """Create an empty table if it doesn't exist."""
        if not self._folder.find("_versions/*"):
            self._publish(_Manifest())
        return self

    def version(self) -> int:
        """Return the current version, which is the number of commits since creation."""
        return self._contents().version

    def partitions(self) -> list[str]:
        """Return the sorted values of the non-empty partitions."""
        return sorted(self._contents().layers)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of the rows in `df`."""
        values = df.select(self.partitioning.value.cast("string")).distinct()
        return [row[0] for row in values.collect()]

    def last_batch(self, writer: str) -> int:
        """Return the last batch number committed by `writer`, or -1 if there is none."""
        return self._contents().batches.get(writer, -1)

    def has(self, batch_id: Batch) -> bool:
        """Return whether `batch_id`, or a later batch from the same writer, has been committed."""
        return batch_id.number <= self.last_batch(batch_id.writer)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot of `partitions` (default: all), with the partition column."""
        layers = (
            self._contents().layers
            if partitions is None
            else self._layers_of(partitions)
        )
        return self._resolve(layers).drop(LAYER)

    def append(self, df: DataFrame, batch_id: Batch | None = None) -> int:
        """Append `df` and return the row count, or 0 if `batch_id` was already committed."""
        if batch_id and self.has(batch_id):
            return 0
        rows_written = self._change({}, df, batch_id)
        over_limit = self._layers_beyond(self._max_layers)
        self._merge(
            {
                value: _select_layers_to_compact(names)
                for value, names in over_limit.items()
            }
        )
        return rows_written

    def replace(
        self, partitions: Collection[str], df: DataFrame, batch_id: Batch | None = None
    ) -> int:
        """Overwrite `partitions` with `df`, which may be derived from this table."""
        return self._change(self._layers_of(partitions), df, batch_id)

    def drop(self, partitions: Collection[str]) -> None:
        """Drop `partitions` from the manifest without reading or rewriting any rows."""
        self._change(self._layers_of(partitions), None)

    def compact(self) -> None:
        """Compact each multi-layer partition into a single layer."""
        self._merge(self._layers_beyond(1))

    def vacuum(self, keep_versions: int = 1) -> list[str]:
        """Delete files this instance wrote that the last `keep_versions` versions don't reference.

        Returns the unreferenced paths written by other runs, which are left for their owner to
        remove. DataFrames read from an older version may fail afterwards.
        """
        versions = self._folder.find("_versions/*")
        referenced = {
            name
            for version in versions[-keep_versions:]
            for name in self._layer_folders(self._load(version).layers)
        }
        unused = [
            name for name in self._folder.find(f"*/{LAYER}=*") if name not in referenced
        ]
        unused += versions[:-keep_versions]
        return [
            self._folder.path_of(name)
            for name in unused
            if not self._folder.discard(name)
        ]

    def _resolve(self, layers: _Layers) -> DataFrame:
        return self._scan(layers)

    def _scan(self, layers: _Layers) -> DataFrame:
        partition_columns = {
            self.partitioning.name: self.partitioning.kind,
            LAYER: STRING,
        }
        schema = struct_of(self.schema, **partition_columns)
        paths = [self._folder.path_of(name) for name in self._layer_folders(layers)]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        with partitioned_io_settings(self.spark):
            reader = self.spark.read.schema(schema).option(
                "basePath", self._folder.path
            )
            return reader.parquet(*paths)

    def _layer_folders(self, layers: _Layers) -> list[str]:
        return [
            f"{self.partitioning.name}={value}/{LAYER}={name}"
            for value, names in layers.items()
            for name in names
        ]

    def _layers_of(self, partitions: Collection[str]) -> _Layers:
        layers = self._contents().layers
        return {value: layers[value] for value in partitions if value in layers}

    def _layers_beyond(self, limit: int) -> _Layers:
        layers = self._contents().layers
        return {value: names for value, names in layers.items() if len(names) > limit}

    def _merge(self, layers: _Layers) -> None:
        if layers:
            self._change(layers, self._resolve(layers))

    def _change(
        self, dropped: _Layers, df: DataFrame | None, batch_id: Batch | None = None
    ) -> int:
        """Commit a version that removes the `dropped` layers and adds `df` as a new layer."""
        base = self._contents()
        layers = {
            value: retained
            for value, names in base.layers.items()
            if (
                retained := [
                    name for name in names if name not in dropped.get(value, ())
                ]
            )
        }
        rows_written = 0
        if df is not None:
            layer = self._folder.new_name(f"{base.version + 1:012d}")
            partition_values, rows_written = self._write_layer(df, layer)
            layers.update(
                {value: [*layers.get(value, ()), layer] for value in partition_values}
            )
        if layers != base.layers:
            if self._contents().version != base.version:
                raise RuntimeError(
                    f"another writer changed {self._folder.path} meanwhile"
                )
            batches = {
                **base.batches,
                **({batch_id.writer: batch_id.number} if batch_id else {}),
            }
            self._publish(_Manifest(base.version + 1, layers, batches))
        return rows_written

    def _write_layer(self, df: DataFrame, layer: str) -> tuple[list[str], int]:
        partition = self.partitioning.name
        validated = require_schema(df.select(*self.schema.names), self.schema)
        tagged = validated.withColumns(
            {partition: self.partitioning.value, LAYER: F.lit(layer)}
        )
        observation = Observation()
        repartitioned = repartition_for_write(tagged, [partition, LAYER], self._sort_by)
        with partitioned_io_settings(df.sparkSession):
            writer = repartitioned.observe(observation, row_count().alias("rows")).write
            writer.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
                self._folder.path, mode="append", partitionBy=[partition, LAYER]
            )
        layer_dirs = self._folder.find(f"{partition}=*/{LAYER}={layer}")
        partition_values = [
            name.split("/")[0].removeprefix(f"{partition}=") for name in layer_dirs
        ]
        return partition_values, observation.get["rows"] if partition_values else 0

    def _contents(self) -> _Manifest:
        versions = self._folder.find("_versions/*")
        if not versions:
            raise FileNotFoundError(f"there is no table at {self._folder.path}")
        if versions[-1] not in self._newest:
            self._newest = {versions[-1]: self._load(versions[-1])}
        return self._newest[versions[-1]]

    def _load(self, manifest_file: str) -> _Manifest:
        return _Manifest(**json.loads(self._folder.read_text(manifest_file)))

    def _publish(self, manifest: _Manifest) -> None:
        name = self._folder.new_name(f"_versions/{manifest.version:012d}")
        self._folder.publish_text(f"{name}.json", json.dumps(asdict(manifest)))
        if manifest.version and manifest.version % KEPT_VERSIONS == 0:
            self.vacuum(KEPT_VERSIONS)


class KeyedTable(Table):
    """A merge-on-read table with one row per key. The key must determine the partition.

    An upsert's cost depends on its input size, not the table size: it adds a layer, and readers
    deduplicate by key. A partition with too many layers has its recent ones compacted, and a
    single-layer partition is read without a shuffle.

    Deduplication keeps the row with the highest values in the `precedence` columns, with nulls
    ranked lowest. On a tie, or if no columns are given, the last write wins.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        max_layers: int = MAX_LAYERS,
    ) -> None:
        super().__init__(spark, path, schema, partitioning, key, max_layers)
        self.key = tuple(key)
        self._precedence = tuple(precedence)

    def upsert(self, df: DataFrame, batch_id: Batch | None = None) -> int:
        """Insert or replace whole rows. `df` must have at most one row per key."""
        return self.append(df, batch_id)

    def _resolve(self, layers: _Layers) -> DataFrame:
        single_layer = {
            value: names for value, names in layers.items() if len(names) == 1
        }
        multi_layer = {
            value: names for value, names in layers.items() if len(names) > 1
        }
        if not multi_layer:
            return self._scan(single_layer)
        order_by = [F.desc(column) for column in (*self._precedence, LAYER)]
        # Include the partition column so that filters on it are pushed down to the scan.
        key = [self.partitioning.name, *self.key]
        deduplicated = first_per_group(self._scan(multi_layer), key, order_by)
        return (
            deduplicated.unionByName(self._scan(single_layer))
            if single_layer
            else deduplicated
        )


def _select_layers_to_compact(names: list[str]) -> list[str]:
    """Select over half of the layers, skipping old ones with more writes than all newer combined.

    With a full compaction each time, a stream would rewrite a day's rows about a hundred times.
    """
    versions = [0, *(int(name.split("-")[0]) for name in names)]
    num_skipped = 0
    for previous, current in pairwise(versions[: len(names) // 2]):
        if current - previous <= versions[-1] - current:
            break
        num_skipped += 1
    return names[num_skipped:]
