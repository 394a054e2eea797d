"""Line deduplication removes only shared blocks, and only from the later document."""

from __future__ import annotations

import random
from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyflow.llm import jobs, line_dedup
from tests.llm.samples import (
    as_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    collect_rows,
)


def build_text(*lines):
    return "\n".join(
        line if isinstance(line, str) else generate_text(line, 12) for line in lines
    )


def brute_force_removals(rows):
    """Yield each document ID and the line indices removed by diffing against all earlier documents."""
    for doc_id, text in rows:
        lines, removed = text.split("\n"), set()
        for earlier in (
            other.split("\n") for other_id, other in rows if other_id < doc_id
        ):
            blocks = {}
            for row, column in line_dedup.patience_diff(earlier, lines):
                blocks[row, column] = [*blocks.pop((row - 1, column - 1), []), column]
            for block in blocks.values():
                if sum(len(lines[i]) for i in block) >= 24:
                    removed.update(block)
        yield doc_id, sorted(removed)


@settings(deadline=None, database=None)
@given(st.text("abcdef", max_size=20), st.text("abcdef", max_size=20))
def test_patience_diff_matches_equal_lines_in_order(earlier, later):
    matches = line_dedup.patience_diff(earlier, later)
    assert all(earlier[row] == later[column] for row, column in matches)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(matches))
    assert len(line_dedup.patience_diff(later, later)) == len(later)


def test_patience_diff_anchors_on_unique_lines_and_extends_to_repeated_lines():
    assert line_dedup.patience_diff("xA--By", "zA--Bw") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
    ]
    assert line_dedup.patience_diff("ABCD", "DABC") == [(0, 1), (1, 2), (2, 3)]
    assert line_dedup.patience_diff("A---", "---A") == [(0, 3)]


def test_keeps_only_first_occurrence_of_duplicate_blocks_and_boilerplate():
    notice = "All rights reserved by whoever wrote this."
    rows = [
        (1, build_text(1, 2, "", "ok", 3, 4)),
        (2, build_text(5, 6, 7)),
        (3, build_text(8, 2, "", "ok", 3, 9, 6, generate_text(7, 12) + " \r")),
        (4, build_text(10, "ok", 11)),
        (5, build_text(4, 1, 2)),
        *((doc_id, build_text(doc_id, notice)) for doc_id in range(100, 120)),
        *((doc_id, build_text(doc_id, 20, 21, 22, 23)) for doc_id in range(200, 240)),
    ]
    expected_changes = {
        3: (build_text(8, 9), [1, 2, 3, 4, 6, 7], [1, 2]),
        5: (build_text(4), [1, 2], [1]),
        **{doc_id: (build_text(doc_id), [1], [100]) for doc_id in range(101, 120)},
        **{
            doc_id: (build_text(doc_id), [1, 2, 3, 4], [200])
            for doc_id in range(201, 240)
        },
    }
    expected = [
        (doc_id, *expected_changes.get(doc_id, (text, [], []))) for doc_id, text in rows
    ]
    assert as_multiset(
        collect_rows(line_dedup.remove_common_blocks(documents(rows)))
    ) == as_multiset(expected)


def test_job_removes_duplicates_and_only_previously_seen_lines(
    spark, sample_dir, sample_texts
):
    actual = sorted(collect_rows(jobs.repeated_lines(spark, sample_dir)))
    assert [row[0] for row in actual] == sorted(sample_texts)
    seen = set()
    for doc_id, text, removed, sources in actual:
        lines = sample_texts[doc_id].split("\n")
        source_lines = {
            line.strip()
            for source in sources
            for line in sample_texts[source].split("\n")
        }
        assert all(source < doc_id for source in sources)
        assert all(lines[i].strip() in source_lines for i in removed)
        assert text == "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        if sample_texts[doc_id] in seen and len(sample_texts[doc_id]) > 300:
            assert text == ""
        seen.add(sample_texts[doc_id])


def test_edge_cases_return_one_row_per_input_row():
    duplicate = (None, generate_text(9007, 70))
    expected = [
        (row[0], "" if row == duplicate else row[1] or "")
        for row in make_edge_case_documents()
    ]
    result_df = line_dedup.remove_common_blocks(documents(make_edge_case_documents()))
    assert as_multiset(collect_rows(result_df, "doc_id", "text")) == as_multiset(
        expected
    )
    assert line_dedup.remove_common_blocks(documents([])).isEmpty()


def test_removes_duplicate_block_of_short_rare_lines():
    recipe = ("two eggs", "a cup of flour", "some salt")
    rows = [
        (1, build_text(1, *recipe)),
        (2, build_text(2, *recipe, 3)),
        (3, build_text(4, "some salt")),
    ]
    actual = collect_rows(
        line_dedup.remove_common_blocks(documents(rows)), "doc_id", "text"
    )
    assert as_multiset(actual) == as_multiset([rows[0], (2, build_text(2, 3)), rows[2]])


def test_removes_entire_duplicate_when_lines_first_appeared_in_different_order():
    rows = [
        (1, build_text(1, 2, 3, 4)),
        (2, build_text(5, 6, 7, 8)),
        *((doc_id, build_text(4, 1, 2, 3)) for doc_id in (10, 11)),
        *((doc_id, build_text(8, 5, 6, 7)) for doc_id in range(20, 40)),
    ]
    remaining = {**dict(rows[:2]), 10: build_text(4), 20: build_text(8)}
    actual = collect_rows(
        line_dedup.remove_common_blocks(documents(rows)), "doc_id", "text"
    )
    assert as_multiset(actual) == as_multiset(
        (doc_id, remaining.get(doc_id, "")) for doc_id, _ in rows
    )


def test_removes_small_blocks_and_texts_regardless_of_document_frequency():
    recipe = ("two eggs", "a cup of flour", "some salt")
    note = "closed on Monday\nopen on Friday"
    rows = [(doc_id, build_text(doc_id, *recipe, doc_id + 100)) for doc_id in range(30)]
    rows += [(doc_id, note) for doc_id in range(30, 60)]
    remaining = {doc_id: build_text(doc_id, doc_id + 100) for doc_id in range(1, 30)}
    remaining.update([rows[0], rows[30]])
    actual = collect_rows(
        line_dedup.remove_common_blocks(documents(rows)), "doc_id", "text"
    )
    assert as_multiset(actual) == as_multiset(
        (doc_id, remaining.get(doc_id, "")) for doc_id, _ in rows
    )


def test_removes_footer_whose_lines_first_appeared_in_separate_documents():
    footer = [f"footer line {i}" for i in range(10)]
    rows = [(doc_id, build_text(doc_id, line)) for doc_id, line in enumerate(footer)]
    rows += [(doc_id, build_text(doc_id, *footer)) for doc_id in range(10, 40)]
    actual = collect_rows(
        line_dedup.remove_common_blocks(documents(rows)), "doc_id", "text"
    )
    assert as_multiset(actual) == as_multiset(
        [*rows[:11], *((doc_id, build_text(doc_id)) for doc_id in range(11, 40))]
    )


def test_removes_entire_block_when_earliest_document_has_different_line_order():
    rows = [(1, build_text(4, 3, 2, 1))]
    rows += [(doc_id, build_text(doc_id, 1, 2, 3, 4)) for doc_id in range(10, 40)]
    actual = dict(
        collect_rows(line_dedup.remove_common_blocks(documents(rows)), "doc_id", "text")
    )
    assert all(actual[doc_id] == build_text(doc_id) for doc_id in range(11, 40))


def test_removals_match_brute_force_on_random_lines():
    rng = random.Random(3)
    lines = [
        "",
        "",
        *(
            generate_text(seed, num_words)
            for seed, num_words in enumerate([1, 1, 2, 3, 4, 9] * 3)
        ),
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 12))))
        for doc_id in range(200)
    ]
    actual = collect_rows(
        line_dedup.remove_common_blocks(documents(rows)), "doc_id", "removed_lines"
    )
    assert as_multiset(actual) == as_multiset(brute_force_removals(rows))
