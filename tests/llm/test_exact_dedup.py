"""Test that radix partitioning finds the same duplicate groups as comparing full texts."""

from __future__ import annotations

import re
from collections import defaultdict

from tallyflow.llm import exact_dedup, expected, jobs
from tests.comparison import assert_same_table
from tests.llm.samples import (
    as_multiset,
    documents,
    make_edge_case_documents,
    place,
    generate_text,
    collect_rows,
    run_sql,
)


def expected_rows(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for doc_ids in groups.values():
        doc_ids.sort(key=place)
        yield from (
            (doc_id, doc_ids[0], len(doc_ids), index == 0)
            for index, doc_id in enumerate(doc_ids)
        )


def test_job_matches_reference_sql(spark, sample_dir):
    actual = jobs.exact_duplicates(spark, sample_dir).toArrow()
    assert_same_table(actual, run_sql(expected.EXACT_DUPLICATES_SQL, sample_dir))


def test_distinguishes_texts_that_differ_or_end_at_any_byte():
    long_text = generate_text(1, 20_000)
    texts = [
        *("x" * size for size in (1, 2, 3, 65, 66, 66, 67, 2114, 2114, 2115)),
        *("xé", "xè", "a b", "a\t\n b", " a b", "a b ", "a b", "A b", "x\x00", "x\x00"),
        *(
            long_text,
            long_text,
            long_text + "!",
            long_text + "?",
            long_text.replace(" ", "\r\n"),
        ),
    ]
    rows = [
        *make_edge_case_documents(),
        *enumerate(texts),
        *[(77, "the same row")] * 40,
    ]
    result_df = exact_dedup.group_copies(documents(rows), first_digit_bytes=2).drop(
        "payload"
    )
    assert as_multiset(collect_rows(result_df)) == as_multiset(expected_rows(rows))


def test_deduplication_keeps_one_unchanged_row_per_group():
    docs_df = documents(
        [(2, "a  b"), (1, "a\nb"), (1, "a\nb"), (None, "a b"), (None, "c"), (3, None)]
    )
    deduplicated_df = exact_dedup.drop_duplicate_texts(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert as_multiset(collect_rows(deduplicated_df)) == as_multiset(
        collect_rows(documents([(1, "a\nb"), (None, "c"), (3, None)]))
    )


def test_empty_input_returns_no_rows():
    assert exact_dedup.drop_duplicate_texts(documents([])).isEmpty()
