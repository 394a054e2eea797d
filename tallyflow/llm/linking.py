"""Connected components of a similarity graph, built from hash buckets without enumerating pairs.

Each bucket is split into blocks of bounded size. A task compares the members of a block and emits
only a spanning star for each component. For the few buckets with multiple blocks, a second pass
compares members that are still in different components, two blocks at a time. A large cluster of
near-duplicates is a single component after the first pass, so it is never compared with itself. No
connection between colliding items is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.documents import skew_safe_join
from tallyflow.operators.components import connected_components
from tallyflow.sources.scratch import materialize, releases_scratch

# Takes a block's payloads and returns a predicate marking which candidates are similar to a member.
Comparer = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]


def filter_colliding_members(members: DataFrame) -> DataFrame:
    """Return the `members` that share a bucket with another, with the bucket's number of `blocks`.

    Each member has a `bucket`, an `item` and a `load`, the fraction of a block's capacity it uses.
    Buckets with identical items, which are common with many hash tables, are deduplicated.
    """
    buckets = (
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.bit_xor(F.xxhash64("item")).alias("roster"),
            F.ceil(F.sum("load")).alias("blocks"),
        )
        .where(F.col("size") > 1)
        .groupBy("size", "roster")
        .agg(F.min("bucket").alias("bucket"), F.max("blocks").alias("blocks"))
    )
    return materialize(skew_safe_join(members, buckets, ["bucket"]))


@releases_scratch
def similar_components(
    seated: DataFrame, payloads: DataFrame, comparer: Comparer
) -> DataFrame:
    """Return each `item` that is similar to another in any of its buckets, with its `component`.

    A component is identified by its smallest item. `seated` is the output of
    `filter_colliding_members`. `payloads` has one row per `item`, with the `payload` that
    `comparer` needs.
    """
    blocks = seated.withColumns(
        {"tile": _hash_partition_id("blocks"), "set": F.col("item")}
    )
    components = connected_components(
        _find_similarity_edges(blocks, payloads, comparer)
    )
    multi_block = seated.where(F.col("blocks") > 1)
    if multi_block.isEmpty():
        return components.toDF("item", "component")

    multi_block = skew_safe_join(
        multi_block, components.toDF("item", "set"), ["item"], "left"
    )
    multi_block = materialize(multi_block.withColumn("set", F.coalesce("set", "item")))
    cross_edges = materialize(
        _find_similarity_edges(_build_cross_set_tiles(multi_block), payloads, comparer)
    )
    if not cross_edges.isEmpty():
        components = connected_components(components.union(cross_edges))
    return components.toDF("item", "component")


def _hash_partition_id(num_partitions: str | Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "item"), num_partitions)


def _build_cross_set_tiles(members: DataFrame) -> DataFrame:
    """Replicate `members` into two-block tiles so every cross-set pair in a bucket shares a tile.

    A bucket's largest set gets its own blocks, which are numbered last and never paired together.
    """
    set_loads = members.groupBy("bucket", "set").agg(F.sum("load").alias("load"))
    layout = (
        set_loads.groupBy("bucket")
        .agg(
            F.count("*").alias("sets"),
            F.max_by("set", "load").alias("largest"),
            F.ceil(F.max("load")).alias("inner"),
            F.greatest(F.ceil(F.sum("load") - F.max("load")), F.lit(1)).alias("outer"),
        )
        .where(F.col("sets") > 1)
    )
    in_largest_set = F.col("set") == F.col("largest")
    block_id = F.when(
        in_largest_set, F.col("outer") + _hash_partition_id("inner")
    ).otherwise(_hash_partition_id("outer"))
    num_replicas = F.when(in_largest_set, F.col("outer")).otherwise(
        F.col("outer") + F.col("inner")
    )
    return (
        skew_safe_join(members, layout, ["bucket"])
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_replicas - 1)))
        .select(
            "bucket",
            "item",
            F.array_sort(F.array(block_id, "partner")).alias("tile"),
            "set",
        )
    )


def _find_similarity_edges(
    tiles: DataFrame, payloads: DataFrame, comparer: Comparer
) -> DataFrame:
    """Return edges connecting the sets that have similar members within a tile."""

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = []
            for tile in batch["members"]:
                set_ids, tile_payloads = tile.values.flatten()
                edges += _spanning_star_edges(
                    set_ids.to_numpy(), comparer(tile_payloads)
                )
            unique_edges = np.unique(np.array(edges, np.int64).reshape(-1, 2), axis=0)
            yield pa.record_batch(
                {"one": unique_edges[:, 0], "other": unique_edges[:, 1]}
            )

    # Force a sort-merge join: members of large buckets compress enough on disk to look broadcastable.
    return (
        tiles.join(payloads.hint("merge"), "item")
        .groupBy("bucket", "tile")
        .agg(F.collect_list(F.struct("set", "payload")).alias("members"))
        .select("members")
        .mapInArrow(find_partition_edges, "one long, other long")
    )


def _spanning_star_edges(
    set_ids: np.ndarray, is_similar: Callable[[int, np.ndarray], np.ndarray]
) -> list[tuple[int, int]]:
    """Return edges from each set to the smallest set id in its component.

    Members that are already connected are not compared.
    """
    labels = set_ids.copy()
    for member in range(len(set_ids) - 1):
        candidates = member + 1 + np.flatnonzero(labels[member + 1 :] != labels[member])
        if len(candidates) and len(
            matched_labels := labels[candidates[is_similar(member, candidates)]]
        ):
            merge_mask = (labels == labels[member]) | np.isin(
                labels, matched_labels, kind="sort"
            )
            labels[merge_mask] = min(labels[member], matched_labels.min())
    is_relabeled = labels != set_ids
    return list(zip(set_ids[is_relabeled].tolist(), labels[is_relabeled].tolist()))
