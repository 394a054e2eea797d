"""Substring deduplication matches a brute-force comparison of all paragraphs and windows."""

from __future__ import annotations

import os

import pytest

from tallyflow.llm import jobs, minhash, substring_dedup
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


def extract_dedup_units(text):
    """Yield long paragraphs as shingle sets and sliding windows as tuples, with word positions."""
    words = []
    for line in (text or "").encode().split(b"\n"):
        line_words = line.split()
        if len(line_words) >= 50:
            shingles = frozenset(
                tuple(line_words[i : i + 5]) for i in range(len(line_words) - 4)
            )
            yield shingles, range(len(words), len(words) + len(line_words))
        words += line_words
    for i in range(len(words) - 49):
        yield tuple(words[i : i + 50]), range(i, i + 50)


def expected_removals(rows):
    units = [list(extract_dedup_units(text)) for _, text in rows]
    paragraphs = {
        unit
        for doc_units in units
        for unit, _ in doc_units
        if isinstance(unit, frozenset)
    }
    clusters = components(
        paragraphs, lambda a, b: bool(a & b) and len(a & b) / len(a | b) >= 0.8
    )
    first_seen = {}
    for (doc_id, _), doc_units in sorted(
        zip(rows, units), key=lambda pair: place(pair[0][0])
    ):
        for unit, _ in doc_units:
            first_seen.setdefault(clusters.get(unit, unit), place(doc_id))
    for (doc_id, text), doc_units in zip(rows, units):
        spans = (
            span
            for unit, span in doc_units
            if first_seen[clusters.get(unit, unit)] < place(doc_id)
        )
        removed = set().union(*spans)
        remaining_words = [
            word
            for i, word in enumerate((text or "").encode().split())
            if i not in removed
        ]
        yield doc_id, remaining_words, len(removed), sorted(removed)


def actual_removals(result_df):
    for doc_id, text, count, spans in collect_rows(result_df):
        removed = [i for span in spans for i in range(span["start"], span["stop"])]
        yield doc_id, (text or "").encode().split(), count, removed


def test_removals_match_brute_force_on_sample(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = collect_rows(jobs.read_input(spark, data_dir), "doc_id", "text")
    actual = actual_removals(jobs.repeated_passages(spark, data_dir))
    assert as_multiset(actual) == as_multiset(expected_removals(rows))


def test_removals_match_brute_force_on_synthetic_duplicates_and_edge_cases():
    paragraph = generate_text(1, 140)
    passage = generate_text(2, 50)
    short = generate_text(3, 49)
    variants = [
        paragraph,
        replace_words(paragraph, 45, 90),
        replace_words(paragraph, 20, 45, 90, 115),
    ]
    texts = [
        *(
            f"{generate_text(10 + i, 60)}\n{text}\n{generate_text(20 + i, 9)}"
            for i, text in enumerate(variants)
        ),
        replace_words(paragraph, *range(5, 140, 20)),
        f"{generate_text(30, 80)} {passage} {generate_text(31, 80)} {short} end",
        f"{generate_text(32, 80)} {passage.replace(' ', chr(10), 7)} {generate_text(33, 80)} x {short}",
        f"{generate_text(34, 60)}\n{generate_text(34, 60)}",
        *(f"start{i} {passage} stop{i}" for i in range(40)),
        *["again " * 200, "once " + "again " * 60, short, short],
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_documents(),
        (9999, generate_text(9005, 30_000) + " more"),
    ]
    expected = list(expected_removals(rows))
    assert [count for _, _, count, _ in expected[:8]] == [0, 140, 140, 0, 0, 50, 0, 50]
    assert as_multiset(
        actual_removals(substring_dedup.find_duplicate_passages(documents(rows)))
    ) == as_multiset(expected)


def test_drop_duplicate_passages_rewrites_only_affected_rows():
    shared = generate_text(1, 60)
    unique = generate_text(2, 30)
    texts = [
        f" {shared}\n",
        f"a  b\n{shared}\nc",
        f"{unique} {shared} e",
        shared,
        "",
        None,
    ]
    docs = documents(enumerate(texts), n_chars=["old"] * len(texts))
    deduplicated_df = substring_dedup.drop_duplicate_passages(docs)
    expected = [(0, texts[0]), (1, "a  b\nc"), (2, f"{unique} e"), (4, ""), (5, None)]
    expected_n_chars = ["old", "6", str(len(unique) + 2), "old", "old"]
    assert deduplicated_df.dtypes == docs.dtypes
    assert as_multiset(collect_rows(deduplicated_df)) == as_multiset(
        collect_rows(documents(expected, n_chars=expected_n_chars))
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_required_bands_returns_minimum_for_target_recall(threshold):
    bands = minhash.required_bands(threshold, 0.999)
    assert (1 - threshold**4) ** bands <= 0.001 < (1 - threshold**4) ** (bands - 1)
