"""Skew handling for windows and joins where one key holds a large share of the rows.

A plain window sorts all rows of a key in one task. A `SplitWindow` splits hot keys into *chunks*
along the sort order, and the functions in `ordered` process those chunks in parallel.
Chunk boundaries only affect the load balance between tasks, never the results.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallyflow.functions.measures import or_zero, row_count
from tallyflow.session import task_count

# A key with fewer rows than this setting is never split, even if it dominates a small table.
HOT_KEY_MIN_ROWS = "spark.tallyflow.hotKey.minRows"
_DEFAULT_MIN_ROWS = "20000"

_SAMPLES_PER_TASK = 64
_SAMPLES_PER_CHUNK = 8
_HOT_KEY_MIN_SAMPLES = 2 * _SAMPLES_PER_CHUNK
_SMALL_SAMPLE_SIZE = 65_536
_SALTS_PER_TASK = 4


@dataclass(frozen=True, eq=False)
class SplitWindow:
    """A window partitioned by `keys` and sorted ascending by the `order` columns.

    Within a key, `chunk` is non-decreasing in that order. It is null for a key that is not split,
    and None if no key is split.
    """

    keys: Sequence[str]
    order: Sequence[str]
    chunk: Column | None = None

    @classmethod
    def fixed(cls, keys: Sequence[str], order: Sequence[str], chunk: Column) -> Self:
        """Split every key by `chunk`. Use when the sort columns already bound the chunk size."""
        # With no null chunks to filter out, both passes over the rows reuse the upstream shuffles.
        return cls(keys, order, or_zero(chunk))

    @classmethod
    def sampled(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Detect hot keys by sampling `df` and split them into chunks of similar size.

        Boundaries come from the data, so a burst or a stuck clock splits as evenly as steady traffic.
        This scans `df` once; pass one that is cheap to compute, since the window applies to any
        DataFrame with the same columns. The `order` columns must be integers, strings or timestamps.
        """
        sort_key = _sort_key_columns(df, keys, order)
        sort_keys_df = df.select(
            *(column.alias(name) for name, column in sort_key.items())
        )
        sample = _sample_hot_key_rows(sort_keys_df)
        if not sample:
            return cls(keys, order)
        boundaries = sorted(sample, key=_nulls_first)[::_SAMPLES_PER_CHUNK]
        chunk = _bucket_index(sort_key, boundaries, sort_keys_df.schema)
        return cls(keys, order, F.when(_is_sampled_key(keys, sample), chunk))

    @classmethod
    def salted(
        cls, df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
    ) -> Self:
        """Build an unordered window that salts the hot keys of `df` with a hash of `salt_cols`."""
        sample = _sample_hot_keys(df, keys)
        if not sample:
            return cls(keys, ())
        salt = F.pmod(F.xxhash64(*salt_cols), F.lit(_salt_count(df)))
        return cls(keys, (), F.when(_is_sampled_key(keys, sample), salt))

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate `df`, sharing a single shuffle with the window if no key is hot."""
        return (df.repartition(*self.keys) if self.chunk is None else df).distinct()


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether a sample of `df` reveals a key that is too large for one task."""
    return bool(_sample_hot_keys(df, keys))


def repartition_unless_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition `df` by `keys` so that downstream per-key steps need no further shuffle.

    If a key is hot, `df` is returned unchanged and each step aggregates map-side before shuffling.
    """
    return df if has_hot_key(df, keys) else df.repartition(*keys)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that have a match in `keys_df`, joining on all `keys_df` columns.

    Adaptive query execution (AQE) only splits a skewed join if each side comes directly from its
    own shuffle, hence the rebalance hint.
    """
    return df.join(keys_df.distinct().hint("rebalance"), keys_df.columns, "left_semi")


def salted_join(
    df: DataFrame, join_key: str, salt_col: str
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function that joins a lookup table, on a unique column, to the `join_key` of `df`.

    Intended for plans that run without AQE: a hot key's rows are salted with a hash of `salt_col`,
    and its lookup row is replicated once per salt value.
    """
    sample = _sample_hot_keys(df, [join_key])
    if not sample:
        return lambda lookup_df, lookup_key: lookup_df.join(
            df, F.col(lookup_key) == F.col(join_key)
        )

    def num_salts(key_col: str) -> Column:
        return (
            F.when(_is_sampled_key([key_col], sample), _salt_count(df))
            .otherwise(1)
            .cast("long")
        )

    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_col), num_salts(join_key))
    )

    def join(lookup_df: DataFrame, lookup_key: str) -> DataFrame:
        replicated_df = lookup_df.withColumn(
            "_share", F.explode(F.sequence(F.lit(0), num_salts(lookup_key) - 1))
        )
        join_condition = (F.col(lookup_key) == F.col(join_key)) & (
            F.col("_share") == F.col("_salt")
        )
        return replicated_df.join(salted_df, join_condition).drop("_share", "_salt")

    return join


def _salt_count(df: DataFrame) -> int:
    return _SALTS_PER_TASK * task_count(df.sparkSession)


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0)


def _is_sampled_key(keys: Sequence[str], sample: list[tuple]) -> Column:
    return _key_hash(keys).isin(*{key_hash for key_hash, *_ in sample})


def _sort_key_columns(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> dict[str, Column]:
    """Build a JSON-serializable sort key: the key hash followed by the `order` columns."""
    timestamp_cols = {name for name, dtype in df.dtypes if dtype == "timestamp"}
    values = {
        name: F.unix_micros(name) if name in timestamp_cols else F.col(name)
        for name in order
    }
    return {"_key": _key_hash(keys), **values}


def _sample_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[tuple]:
    return _sample_hot_key_rows(df.select(_key_hash(keys).alias("_key")))


def _sample_hot_key_rows(df: DataFrame) -> list[tuple]:
    """Sample `df` uniformly and return the rows whose first column, `_key`, is a hot key's hash.

    Rows are hashed into buckets and one is kept per bucket, which takes one pass and no count. The
    number of buckets per task is fixed, so a key that would fill a task is detected on any cluster.
    A large sample is drawn from a fraction of the rows, and rare keys are dropped before collecting.
    """
    spark = df.sparkSession
    num_buckets = task_count(spark) * _SAMPLES_PER_TASK
    downsample_factor = math.ceil(num_buckets / _SMALL_SAMPLE_SIZE)
    bucket = F.pmod("_draw", F.lit(num_buckets * downsample_factor))
    sample_df = (
        df.withColumn("_draw", F.xxhash64(F.monotonically_increasing_id()))
        .where(bucket < num_buckets)
        .groupBy(bucket)
        .agg(row_count(), *(F.min_by(name, "_draw").alias(name) for name in df.columns))
    )
    if num_buckets > _SMALL_SAMPLE_SIZE:
        is_frequent = (
            F.count("*").over(Window.partitionBy("_key")) >= _HOT_KEY_MIN_SAMPLES
        )
        sample_df = (
            sample_df.withColumn("_frequent", is_frequent)
            .where("_frequent")
            .drop("_frequent")
        )

    sample = []
    sample_counts = Counter()
    estimated_rows = Counter()
    for _, bucket_size, key_hash, *order_values in sample_df.collect():
        sample.append((key_hash, *order_values))
        sample_counts[key_hash] += 1
        estimated_rows[key_hash] += bucket_size * downsample_factor
    min_rows = int(spark.conf.get(HOT_KEY_MIN_ROWS, _DEFAULT_MIN_ROWS))
    hot_keys = {
        key
        for key in sample_counts
        if sample_counts[key] >= _HOT_KEY_MIN_SAMPLES
        and estimated_rows[key] >= min_rows
    }
    return [row for row in sample if row[0] in hot_keys]


def _nulls_first(values: tuple) -> list[tuple]:
    return [(value is not None, value) for value in values]


def _bucket_index(
    sort_key: dict[str, Column], boundaries: list[tuple], schema: StructType
) -> Column:
    """Count the sorted `boundaries` at or before a row's `sort_key`, using binary search."""
    boundaries_json = json.dumps(
        [dict(zip(sort_key, boundary)) for boundary in boundaries]
    )
    boundary_array = F.from_json(F.lit(boundaries_json), ArrayType(schema))
    row_key = F.struct(*(column.alias(name) for name, column in sort_key.items()))
    steps = F.lit([2**power for power in reversed(range(len(boundaries).bit_length()))])

    def advance_index(index: Column, step: Column) -> Column:
        boundary = F.get(boundary_array, index + step - 1)
        return F.when(boundary <= row_key, index + step).otherwise(index)

    # A non-nullable result lets Spark skip the search in filters that only test if a key is split.
    return or_zero(F.aggregate(steps, F.lit(0), advance_index))
