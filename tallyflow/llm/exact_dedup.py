"""Exact deduplication by most-significant-digit radix partitioning.

All documents start in one group. Each level splits every group by the next chunk of bytes (the
radix digit), and a group is resolved once it has one member or its text is exhausted. Equality is
based only on the bytes. Chunks grow 32-fold per level, so the first level resolves most documents
and three levels cover 270 kB.

Groups are never collected in one place: their sizes are computed with map-side partial aggregation
and joined back to the rows, and adaptive query execution handles any skew in that join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.sources.scratch import Iterations, materialize, releases_scratch

_INITIAL_CHUNK_BYTES = 256
_CHUNK_GROWTH_FACTOR = 32
_MAX_CHUNK_BYTES = 2**22

# Matches runs of ASCII whitespace, except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """Return `text` as bytes to compare, with null as empty and whitespace runs as one space."""
    non_null_text = F.coalesce(text.cast("string"), F.lit(""))
    return F.regexp_replace(non_null_text, _IRREGULAR_WHITESPACE, " ").cast("binary")


@releases_scratch
def group_copies(
    docs: DataFrame,
    payload: Callable[[Column], Column] = lambda row: row,
    first_digit_bytes: int = _INITIAL_CHUNK_BYTES,
) -> DataFrame:
    """Group duplicates, returning `doc_id`, `keep_id`, `group_size`, `kept` and `payload` per row.

    Rows with the same `normalised` text form a group. Exactly one row per group is kept, even among
    identical rows: the one with the lowest id, nulls last. `payload` maps the input row, as a
    struct, to the value to include in the output; by default, the whole row.
    """
    if first_digit_bytes < 1:
        raise ValueError("first_digit_bytes must be positive")
    pending_df = docs.select(
        F.col("doc_id").cast("long"),
        F.struct("*").alias("row"),
        F.lit(0).cast("long").alias("group"),
        F.lit(0).cast("long").alias("serial"),
    )
    checkpointer = Iterations(docs.sparkSession, "radix-groups")
    resolved_dfs = []
    for offset, width in _chunk_ranges(first_digit_bytes):
        chunk = F.substring(normalised(F.col("row.text")), offset + 1, width)
        pending_df = pending_df.withColumn("digit", chunk)
        # Identical rows can only be distinguished after the first level assigns them unique ids.
        is_exhausted = F.length("digit") < (width if offset else 0)
        subgroups = checkpointer.advance(_find_subgroups(pending_df, is_exhausted))
        level_df = materialize(_assign_subgroups(pending_df, subgroups, payload))
        resolved_dfs.append(
            level_df.where(F.col("group").isNull()).drop("row", "group", "serial")
        )
        if subgroups.where(F.col("subgroup").isNotNull()).isEmpty():
            break
        pending_df = level_df.where(F.col("group").isNotNull()).select(
            "doc_id", "row", "group", "serial"
        )
    return reduce(DataFrame.unionByName, resolved_dfs)


def drop_duplicate_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate by normalised text, returning the rows that `group_copies` keeps, unchanged."""
    return group_copies(docs).where("kept").select("payload.*")


def _chunk_ranges(width: int) -> Iterator[tuple[int, int]]:
    offset = 0
    while True:
        yield offset, width
        offset = offset + width
        width = min(width * _CHUNK_GROWTH_FACTOR, _MAX_CHUNK_BYTES)


def _find_subgroups(df: DataFrame, is_exhausted: Column) -> DataFrame:
    """Find chunks shared by multiple rows of a group, and assign ids to unresolved subgroups."""
    sort_key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "serial")
    return (
        df.groupBy("group", "digit")
        .agg(F.count("*").alias("members"), F.min(sort_key).alias("first"))
        .where(F.col("members") > 1)
        .withColumn("subgroup", F.when(~is_exhausted, F.monotonically_increasing_id()))
    )


def _assign_subgroups(
    df: DataFrame, subgroups: DataFrame, payload: Callable[[Column], Column]
) -> DataFrame:
    """Assign each row its next `group`, or its final result and a null `group` if resolved."""
    is_pending = F.col("subgroup").isNotNull()
    return df.join(subgroups, ["group", "digit"], "left").select(
        "doc_id",
        F.coalesce("first.doc_id", "doc_id").alias("keep_id"),
        F.coalesce("members", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("first.serial") == F.col("serial"), F.lit(True)).alias("kept"),
        F.when(~is_pending, payload(F.col("row"))).alias("payload"),
        F.when(is_pending, F.col("row")).alias("row"),
        F.col("subgroup").alias("group"),
        F.monotonically_increasing_id().alias("serial"),
    )
