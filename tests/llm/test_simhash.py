"""SimHash fingerprints and connected components match a brute-force, all-pairs reference."""

from __future__ import annotations

import random
import re
from functools import partial
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyflow.llm import jobs, simhash
from tallyflow.sources.scratch import Iterations
from tests.builders import count_rows_per_operator
from tests.llm.samples import (
    as_multiset,
    components,
    documents,
    replace_words,
    make_edge_case_documents,
    place,
    generate_text,
    collect_rows,
)


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return sum(1 << bit for bit in range(64) if 2 * bits[:, bit].sum() > len(hashes))


def is_near(one, other):
    return ((one ^ other) % 2**64).bit_count() <= 4


def expected_rows(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    clusters = components({bits for _, bits in fingerprints}, is_near)
    return [
        (
            doc_id,
            bits,
            min(
                (
                    other_id
                    for other_id, other_bits in fingerprints
                    if other_bits in clusters[bits]
                ),
                key=place,
            ),
        )
        for doc_id, bits in fingerprints
    ]


def measure_max_broadcast_rows(operator, docs, monkeypatch):
    """Return the largest broadcast row count across the final and intermediate query plans."""
    row_counts, advance = [], Iterations.advance

    def count_and_advance(checkpointer, state):
        row_counts.extend(count_rows_per_operator(state))
        return advance(checkpointer, state)

    monkeypatch.setattr(Iterations, "advance", count_and_advance)
    row_counts.extend(count_rows_per_operator(operator(docs)))
    return max(
        (count for name, count in row_counts if name == "BroadcastExchange"), default=0
    )


@pytest.mark.parametrize("radius", range(5))
def test_at_least_one_mask_excludes_all_flipped_bits_within_radius(radius):
    bit_positions = np.array(list(combinations(range(64), radius)), np.uint64)
    flipped = np.bitwise_or.reduce(np.uint64(1) << bit_positions, axis=1)
    is_disjoint = [
        flipped & np.uint64(mask) == 0 for mask in simhash.covering_masks(radius)
    ]
    assert np.any(is_disjoint, axis=0).all()


def test_components_match_brute_force_on_sample(spark, sample_dir, sample_texts):
    expected = [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in expected_rows(sample_texts.items())
    ]
    assert as_multiset(
        collect_rows(jobs.near_duplicates(spark, sample_dir))
    ) == as_multiset(expected)


def test_splitting_buckets_into_blocks_preserves_components(spark):
    rng = random.Random(4)
    dense = {rng.getrandbits(6) - 2**62 for _ in range(30)}
    sparse = {rng.getrandbits(21) for _ in range(150)}
    fingerprints_df = spark.createDataFrame(
        [(bits,) for bits in dense | sparse], "bits long"
    ).coalesce(1)
    actual = dict(
        collect_rows(
            simhash.cluster_fingerprints(fingerprints_df, max_distance=4, block_size=2)
        )
    )
    clusters = components(dense | sparse, is_near)
    assert actual == {
        bits: min(cluster) for bits, cluster in clusters.items() if len(cluster) > 1
    }


def test_edge_cases_are_clustered_and_deduplicated_to_one_row_per_component():
    long_text = generate_text(1, 3000)
    rows = [
        *make_edge_case_documents(),
        (3, long_text),
        (2, replace_words(long_text, 5)),
        (4, long_text.upper()),
        (5, "Two words"),
    ]
    docs = documents(rows)
    expected = expected_rows(rows)
    actual = collect_rows(simhash.near_duplicates(docs))
    assert as_multiset(
        (doc_id, bits % 2**64, component_id) for doc_id, bits, component_id in actual
    ) == as_multiset(expected)

    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    representatives = {
        row
        for row, (doc_id, _, component_id) in zip(rows, expected)
        if doc_id == component_id
    }
    assert as_multiset(collect_rows(deduplicated_df, "doc_id", "text")) == as_multiset(
        representatives
    )


def test_drop_near_duplicates_broadcasts_no_rows_for_unrelated_documents(monkeypatch):
    docs = documents((doc_id, generate_text(doc_id, 30)) for doc_id in range(100))
    assert (
        measure_max_broadcast_rows(simhash.drop_near_duplicates, docs, monkeypatch) == 0
    )


def test_near_duplicates_broadcasts_no_rows_for_unrelated_documents(monkeypatch):
    docs = documents((doc_id, generate_text(doc_id, 30)) for doc_id in range(100))
    assert measure_max_broadcast_rows(simhash.near_duplicates, docs, monkeypatch) == 0


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(simhash.near_duplicates, id="naming"),
        pytest.param(
            partial(simhash.near_duplicates, block_size=2), id="naming in blocks"
        ),
        pytest.param(simhash.drop_near_duplicates, id="dropping"),
    ],
)
def test_connected_fingerprints_are_never_broadcast(operator, monkeypatch):
    rows = [
        (doc_id, replace_words(generate_text(doc_id // 5, 1500), doc_id))
        for doc_id in range(20)
    ]
    _, fingerprints, component_ids = zip(*expected_rows(rows))
    assert len(set(fingerprints)) > len(set(component_ids))
    assert measure_max_broadcast_rows(operator, documents(rows), monkeypatch) == 0


def test_empty_input_returns_no_rows():
    assert simhash.near_duplicates(documents([])).isEmpty()
