"""Exact top-k inner-product search using score-at-a-time traversal of an impact-ordered index.

Vectors are partitioned into shards and queries into blocks, both of bounded size. Each task indexes
one shard, grouping its postings into segments by dimension and quantised impact. Segments are added
to the block's scores in descending impact order. A query terminates early once an upper bound on
the remaining contributions leaves only a few top-k candidates, which are then rescored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.arrays import run_starts
from tallyflow.sources.scratch import materialize

_IMPACT_LEVELS = 64
_EARLY_TERMINATION_CHECKS = 16
_QUERY_BATCH_SIZE = 256
_RESCORE_FRACTION = 1 / 32
_SHARD_COMPONENTS = 2**20


def quantise_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantise each value x of `embedding` to floor(`scale` * x), returning `vec_id` and `vector`.

    Rows with a null id, a null embedding, or any null or non-finite value are dropped.
    """
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        values, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    vector = F.transform(values, lambda x: F.floor(x * scale))
    valid_df = embeddings.where(F.col("vec_id").isNotNull() & is_finite)
    return valid_df.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    shard_components: int = _SHARD_COMPONENTS,
) -> DataFrame:
    """Return each query's top `k` vectors as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs must be in the format returned by `quantise_embeddings`. Ties are broken by lowest
    id, and vectors with the query's own id are excluded. Shorter vectors are zero-padded. Duplicate
    vectors can occupy multiple ranks; queries are deduplicated by id, keeping the minimum vector.
    The search fails if scores could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    queries, num_blocks = _assign_shards(queries, "block", shard_components)
    vectors, num_shards = _assign_shards(vectors, "shard", shard_components)

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = np.concatenate(
            [np.empty((3, 0), np.int64), *_search_shard(block, shard, k)], axis=1
        )
        return pa.table(list(hits), names=["query_id", "vec_id", "score"])

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        queries.withColumn("shard", _explode_range(num_shards))
        .groupBy("shard", "block")
        .cogroup(
            vectors.withColumn("block", _explode_range(num_blocks)).groupBy(
                "shard", "block"
            )
        )
        .applyInArrow(search_tile, "query_id long, vec_id long, score long")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


class ImpactIndex:
    """Inverted index over a matrix of row vectors, with postings segmented by descending impact."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._size, num_dims = vectors.shape
        self._step = int(np.abs(vectors).max(initial=0)) // _IMPACT_LEVELS + 1
        levels = (vectors + self._step // 2) // self._step
        rows, dims = np.nonzero(levels)
        posting_levels = levels[rows, dims]
        segment_keys = (-np.abs(posting_levels) * num_dims + dims) * 2 + (
            posting_levels < 0
        )
        order = np.argsort(segment_keys, kind="stable")
        starts = run_starts(segment_keys[order])
        self._postings = np.split(rows[order], starts[1:])
        self._dimensions = dims[order[starts]]
        self._impacts = np.append(posting_levels[order[starts]] * self._step, 0).astype(
            np.float32
        )
        check_offsets = np.linspace(0, len(order), _EARLY_TERMINATION_CHECKS + 1)[1:]
        self._pauses = np.unique(np.searchsorted(starts, check_offsets))
        # Upper bound on the quantisation and float32 rounding error, per unit of query weight.
        rounding_error = (
            _IMPACT_LEVELS * (num_dims + 8) * float(np.finfo(np.float32).eps)
        )
        self._error = self._step * (0.5 + rounding_error)
        self._vectors = vectors
        self.postings_read = 0

    def search(
        self, queries: np.ndarray, excluded: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each query's index, top `k` rows and scores, masking out `excluded[row, query]`."""
        pending, weights = np.arange(len(queries)), queries.T.astype(
            np.float32, order="C"
        )
        partial_scores = np.where(excluded, np.float32(-np.inf), np.float32(0))
        cursor = 0
        for next_check in self._pauses:
            for segment in range(cursor, next_check):
                rows = self._postings[segment]
                partial_scores[rows] += (
                    weights[self._dimensions[segment]] * self._impacts[segment]
                )
                self.postings_read += len(rows) * len(pending)
            cursor = next_check
            candidates = self._possible(
                partial_scores, queries[pending], abs(self._impacts[cursor]), k
            )
            is_last = cursor == self._pauses[-1]
            is_done = is_last | (
                candidates.sum(axis=0) <= k + self._size * _RESCORE_FRACTION
            )
            for column in np.flatnonzero(is_done):
                query_index = pending[column]
                rows = np.flatnonzero(candidates[:, column] & ~excluded[:, query_index])
                scores = self._vectors[rows] @ queries[query_index]
                top_indices = np.argsort(-scores, kind="stable")[:k]
                yield query_index, rows[top_indices], scores[top_indices]
            if is_done.all():
                return
            if is_done.any():
                pending = pending[~is_done]
                weights, partial_scores = (
                    x.compress(~is_done, axis=1) for x in (weights, partial_scores)
                )

    def _possible(
        self, partial_scores: np.ndarray, queries: np.ndarray, max_impact: float, k: int
    ) -> np.ndarray:
        """Return each query's top-k candidate mask, given no unread impact exceeds `max_impact`.

        The top row of each disjoint chunk is scored exactly; the `k`-th best is a lower bound.
        """
        if self._size < 2 * k:
            return np.ones(partial_scores.shape, dtype=bool)
        chunks = np.array_split(np.arange(self._size), min(8 * k, self._size))
        top_rows = np.stack(
            [rows[partial_scores[rows[0] : rows[-1] + 1].argmax(0)] for rows in chunks]
        )
        exact_scores = np.einsum("sqd,qd->sq", self._vectors[top_rows], queries)
        is_excluded = np.isinf(np.take_along_axis(partial_scores, top_rows, 0))
        lower_bound = np.sort(np.where(is_excluded, -np.inf, exact_scores), axis=0)[-k]
        margin = np.abs(queries).sum(axis=1, dtype=float) * (
            float(max_impact) + self._error
        )
        return partial_scores >= (lower_bound - margin).astype(np.float32)


def _assign_shards(
    vectors: DataFrame, shard_col: str, shard_components: int
) -> tuple[DataFrame, int]:
    """Add `shard_col`, targeting `shard_components` per shard, and also return the shard count."""
    row_id = F.monotonically_increasing_id().alias("serial")
    materialized_df = materialize(vectors.select("vec_id", "vector", row_id))
    count, width = materialized_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_shards = max(math.ceil(count * max(width or 0, 32) / shard_components), 1)
    shard_id = (
        F.pmod(F.xxhash64("serial"), F.lit(num_shards)).cast("int").alias(shard_col)
    )
    return materialized_df.select("vec_id", "vector", shard_id), num_shards


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> Iterator[np.ndarray]:
    """Yield a three-row array per query: its id, the shard's top vector ids and their scores."""
    if not (block.num_rows and shard.num_rows):
        return
    shard = shard.sort_by("vec_id")
    width = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (block, shard)
    )
    vectors = _to_matrix(shard["vector"], width)
    queries = _to_matrix(block["vector"], width)
    if (
        math.prod(np.linalg.norm(matrix, axis=1).max() for matrix in (vectors, queries))
        >= 2**63
    ):
        raise ValueError("scores might overflow 64 bits; quantise with a smaller scale")
    index = ImpactIndex(vectors)
    ids = shard["vec_id"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        for i, rows, scores in index.search(
            queries[batch], ids[:, None] == query_ids[batch], k
        ):
            yield np.stack(
                [np.full(len(rows), query_ids[start + i]), ids[rows], scores]
            )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width), dtype=np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix
