"""Helpers for reading document tables and passing their text to Python in size-bounded batches.

A document table has the columns `doc_id` and `text`. Other columns never affect results, regardless
of their names. Null text is treated as empty, and null ids sort last.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.arrays import chunk_by_size

# Composite key that identifies a document even when ids are null or duplicated. Rows that match on
# both columns are treated as the same document.
IDENTITY_COLUMNS = ("place", "version")

_MAX_SORT_KEY = 2**63 - 1
_BATCH_BYTES = 2**19
_ROW_BYTES = 128
_MIN_SPLIT_BYTES = 2**22
_MIN_PARTITION_BYTES = 2**18


def sanitize_text(column: str = "text") -> Column:
    """Cast `column` to string, replacing null with empty text and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the sanitized `text`."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def identity_columns() -> list[Column]:
    """Build the `IDENTITY_COLUMNS`: the id sort key `place` and the text hash `version`."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_SORT_KEY)).alias("place"),
        F.xxhash64(sanitize_text()).alias("version"),
    ]


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the `IDENTITY_COLUMNS` and nest the input in a `row` struct to avoid name clashes."""
    return docs.select(*identity_columns(), F.struct("*").alias("row"))


def skew_safe_join(
    df: DataFrame, agg_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to an aggregate with one row per key.

    Adaptive query execution splits skewed partitions only if each side comes directly from its own
    shuffle, hence the rebalance hint. Neither side is ever broadcast: Spark estimates exploded rows
    at the size of their source table, and would collect them all in memory.
    """
    return df.join(agg_df.hint("rebalance").hint("merge"), list(join_keys), how)


def spread(df: DataFrame) -> DataFrame:
    """Repartition `df` if it is too small to be split, to parallelize expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    is_small = size_bytes < cores * _MIN_SPLIT_BYTES and len(df.inputFiles()) < cores
    return (
        df.repartition(min(cores, size_bytes // _MIN_PARTITION_BYTES + 1))
        if is_small
        else df
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` on row boundaries into slices with about `target_bytes` of `text` each."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        for start, stop in chunk_by_size(row_sizes, target_bytes):
            yield batch.slice(start, stop - start)
