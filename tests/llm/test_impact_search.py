"""Test that impact index search terminates early and still matches brute-force scoring."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyflow.llm import expected, impact_search, jobs
from tests.comparison import assert_same_table
from tests.llm.samples import as_multiset, collect_rows, run_sql

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, score string, shard string"


def search(spark, rows, **options):
    embeddings_df = spark.createDataFrame(
        [(*row, "x", "y") for row in rows], EMBEDDINGS_SCHEMA
    ).coalesce(1)
    vectors_df = impact_search.quantise_embeddings(embeddings_df)
    return collect_rows(
        impact_search.top_k(vectors_df.where("vec_id % 10 = 0"), vectors_df, **options)
    )


def test_job_matches_reference_sql(spark, sample_dir):
    actual = jobs.nearest_embeddings(spark, sample_dir).toArrow()
    assert_same_table(actual, run_sql(expected.NEAREST_EMBEDDINGS_SQL, sample_dir))


@pytest.mark.parametrize("size", [1, 15, 25, 3000])
@pytest.mark.parametrize("scale", [0, 1, 100, 10**6, 10**8])
def test_index_matches_brute_force_across_sizes_and_scales(size, scale):
    rng = np.random.default_rng(size + scale)
    vectors, queries = (
        rng.laplace(0, scale, (n, 24)).astype(np.int64) for n in (size, 20)
    )
    exclusion_mask = rng.random((size, 20)) < np.linspace(0, 1, 20)
    results = sorted(
        impact_search.ImpactIndex(vectors).search(queries, exclusion_mask, 10)
    )
    assert [query_idx for query_idx, _, _ in results] == list(range(20))
    for query_idx, rows, scores in results:
        exact_scores = vectors @ queries[query_idx]
        expected_rows = [
            row
            for row in np.argsort(-exact_scores, kind="stable")
            if not exclusion_mask[row, query_idx]
        ][:10]
        assert (rows.tolist(), scores.tolist()) == (
            expected_rows,
            exact_scores[expected_rows].tolist(),
        )


def test_search_terminates_before_reading_all_postings():
    vectors = np.random.default_rng(8).laplace(0, 100, (5000, 32)).astype(np.int64)
    index = impact_search.ImpactIndex(vectors)
    list(index.search(vectors[:20], np.zeros((5000, 20), dtype=bool), 10))
    assert index.postings_read < 0.8 * 20 * np.count_nonzero(vectors)


def test_handles_ties_and_edge_case_vectors_across_shards_and_blocks(spark):
    rng = np.random.default_rng(9)
    valid_rows = [
        (vec_id, rng.integers(-2, 3, 3).astype(float).tolist()) for vec_id in range(150)
    ]
    valid_rows += [
        valid_rows[10],
        (200, []),
        (210, [0.5]),
        (211, [-0.0001, 1.0, 1.0, 9.0]),
        (-10, [1.0]),
    ]
    invalid_rows = [
        (300, None),
        (310, [None]),
        (320, [math.nan]),
        (321, [math.inf]),
        (None, [9.0]),
    ]

    def quantised_dot_product(left, right):
        return sum(
            math.floor(1024 * x) * math.floor(1024 * y) for x, y in zip(left, right)
        )

    expected_rows = []
    for query_id, query in dict(valid_rows).items():
        ranked = sorted(
            (-quantised_dot_product(query, vector), i)
            for i, vector in valid_rows
            if i != query_id
        )[:10]
        if query_id % 10 == 0:
            expected_rows += [
                (query_id, position + 1, i, -neg_score)
                for position, (neg_score, i) in enumerate(ranked)
            ]
    assert as_multiset(
        search(spark, valid_rows + invalid_rows, shard_components=400)
    ) == as_multiset(expected_rows)


def test_returns_fewer_than_k_results_for_small_or_empty_input(spark):
    assert search(spark, [(0, [1.0]), (1, [-1.0])]) == [(0, 1, 1, -(1024**2))]
    assert search(spark, []) == []
