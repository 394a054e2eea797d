"""Near-duplicate detection with SimHash fingerprints and covering LSH (Pagh, 2016).

Each bit position is assigned a non-zero vector of radius + 1 bits. For every non-zero vector v of
that length, one hash table is keyed on the positions whose vector has an odd dot product with v.
For any `radius` positions, some v is orthogonal to all their vectors, so its table ignores them.
Fingerprints within the radius therefore collide in at least one table, with no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.documents import (
    IDENTITY_COLUMNS,
    wrap_rows,
    identity_columns,
    skew_safe_join,
    split_batches,
    spread,
    select_texts,
)
from tallyflow.llm.linking import filter_colliding_members, similar_components
from tallyflow.session import task_count
from tallyflow.sources.scratch import materialize, releases_scratch

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_BITS = 64
_SEED = 42
_BLOCK_FINGERPRINTS = 8192


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of `text`: the bits set in over half its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z are lowercased. A text shorter than `shingle_words`
    is treated as a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2).tobytes())


def covering_masks(radius: int) -> list[int]:
    """Build masks with about 32 bits set, such that any `radius` positions are all unset in one."""
    num_vectors = 2 ** (radius + 1) - 1
    return [
        sum(
            ((bit % num_vectors + 1 & vector).bit_count() & 1) << bit
            for bit in range(_BITS)
        )
        for vector in range(1, num_vectors + 1)
    ]


@releases_scratch
def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = _BLOCK_FINGERPRINTS,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (as a long) and `component_id` for each row of `docs`.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`.
    `component_id` is the component's minimum `doc_id`, or null if all its ids are null. Null, empty
    and blank texts have fingerprint zero and are matched as usual. Duplicate rows get the same result.
    """
    clustered = _assign_components(docs, shingle_words, max_distance, block_size)
    component_ids = clustered.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return skew_safe_join(clustered, component_ids, ["component"]).select(
        "doc_id", "fingerprint", "component_id"
    )


@releases_scratch
def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest id, unchanged, from each `near_duplicates` component."""
    clustered = _assign_components(
        docs, shingle_words, max_distance, _BLOCK_FINGERPRINTS
    )
    representatives = clustered.groupBy("component").agg(
        F.min(F.struct(*IDENTITY_COLUMNS)).alias("first")
    )
    distinct_docs = wrap_rows(docs).dropDuplicates(list(IDENTITY_COLUMNS))
    # Nearly every document represents its own component, so this side is too large to broadcast.
    return distinct_docs.join(
        representatives.select("first.*").hint("merge"), list(IDENTITY_COLUMNS)
    ).select("row.*")


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Cluster a column of distinct fingerprints, returning each matched `item` and its `component`."""
    if not 0 <= max_distance <= 8:
        raise ValueError(
            "max_distance must be from 0 to 8; the tables double with each bit"
        )
    items = fingerprints.toDF("item")
    masks = np.array(covering_masks(max_distance), np.uint64).view(np.int64).tolist()
    bucket_keys = (
        F.xxhash64(F.lit(mask), F.col("item").bitwiseAND(mask)) for mask in masks
    )
    # Repartition first: fingerprints are so compact that one file split would explode to too many rows.
    members = items.repartition(task_count(items.sparkSession), "item").select(
        F.explode(F.array(*bucket_keys)).alias("bucket"),
        "item",
        F.lit(1 / block_size).alias("load"),
    )

    def make_hamming_predicate(payloads: pa.Array):
        bits = payloads.to_numpy().view(np.uint64)
        return (
            lambda index, candidates: np.bitwise_count(bits[candidates] ^ bits[index])
            <= max_distance
        )

    payloads = items.withColumn("payload", F.col("item"))
    return similar_components(
        filter_colliding_members(members), payloads, make_hamming_predicate
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return each row's id, identity columns, fingerprint and near-duplicate `component`."""

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            bits = np.array(
                [fingerprint(text, shingle_words) for text in texts], np.uint64
            )
            yield batch.drop_columns("text").append_column(
                "item", pa.array(bits.view(np.int64))
            )

    fingerprints = materialize(
        spread(select_texts(docs))
        .select("doc_id", *identity_columns(), "text")
        .mapInArrow(
            fingerprint_partition, "doc_id long, place long, version long, item long"
        )
    )
    components = cluster_fingerprints(
        materialize(fingerprints.select("item").distinct()), max_distance, block_size
    )
    return materialize(
        skew_safe_join(fingerprints, components, ["item"], "left")
        .withColumn("component", F.coalesce("component", "item"))
        .withColumnRenamed("item", "fingerprint")
    )
