"""Test that every stage's filtering is applied and clean documents are packed intact."""

from __future__ import annotations

import zlib

import pytest

import corpus_pipeline
from tallyflow.llm import jobs
from tests.llm.samples import (
    as_multiset,
    documents,
    replace_words,
    make_edge_case_documents,
    generate_text,
    collect_rows,
)

PIECE_COLUMNS = ("doc_id", "piece", "length", "ids_crc32")

# The rows from `make_edge_case_documents` that each filtering stage drops.
REPEATED = (9007, generate_text(9007, 70))
NAMELESS_COPY = (None, generate_text(9007, 70))
BLANK_DOCUMENTS = [(9001, None), (9002, ""), (None, None), (9003, " \t\r\n")]
EDGE_CASES_DROPPED_BY_STAGE = {
    "language_id": [*BLANK_DOCUMENTS, (9004, "12345 !!! ???")],
    "exact_dedup": [*BLANK_DOCUMENTS[1:3], REPEATED, NAMELESS_COPY],
    "simhash_near_dedup": [*BLANK_DOCUMENTS[1:], REPEATED, NAMELESS_COPY],
    "substring_dedup": [NAMELESS_COPY],
}


def run_pipeline(spark, data_dir, rows):
    documents(rows, lang=["aa"] * len(rows)).write.parquet(
        str(data_dir / "documents.parquet")
    )
    return corpus_pipeline.run(spark, str(data_dir))


def test_pipeline_removes_rejected_documents_duplicates_and_repeated_passages(
    spark, tmp_path
):
    long_text = generate_text(100, 5000)
    passage = generate_text(101, 60)
    clean_docs = [(doc_id, generate_text(doc_id, 150)) for doc_id in range(30)]
    clean_docs += [(40, long_text), (41, f"{generate_text(102, 150)} {passage}")]
    docs_to_drop = [
        (50, "123 456"),
        (51, long_text.replace(" ", "\n")),
        (52, replace_words(long_text, 7)),
    ]
    overlapping_doc = (
        53,
        f"{generate_text(103, 100)} {passage} {generate_text(104, 100)}",
    )
    result_df = run_pipeline(
        spark,
        tmp_path,
        [*clean_docs, *docs_to_drop, overlapping_doc, *make_edge_case_documents()[6:]],
    )

    retained_edge_cases = set(make_edge_case_documents()[6:]) - {
        (None, None),
        (None, generate_text(9007, 70)),
    }
    expected_docs = [
        *clean_docs,
        *retained_edge_cases,
        (53, f"{generate_text(103, 100)} {generate_text(104, 100)}"),
    ]
    assert as_multiset(collect_rows(result_df, *PIECE_COLUMNS)) == as_multiset(
        collect_rows(jobs.build_packing_plan(documents(expected_docs)), *PIECE_COLUMNS)
    )


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []).isEmpty()


@pytest.mark.parametrize("name", EDGE_CASES_DROPPED_BY_STAGE)
def test_each_stage_drops_expected_unlabelled_edge_cases(spark, tmp_path, name):
    rows = make_edge_case_documents()
    docs_df = documents(rows, lang=[None] * len(rows))
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    assert filtered_df.dtypes == docs_df.dtypes
    assert as_multiset(collect_rows(filtered_df, "doc_id", "text")) == as_multiset(
        rows
    ) - as_multiset(EDGE_CASES_DROPPED_BY_STAGE[name])


def test_exported_sequences_contain_tokens_of_exported_documents(spark, tmp_path):
    passage = generate_text(101, 60)
    clean_docs = [
        (1, generate_text(1, 5000)),
        (2, f"{generate_text(2, 150)} {passage}"),
        (3, generate_text(3, 150)),
    ]
    packing_plan_df = run_pipeline(
        spark,
        tmp_path,
        [*clean_docs, (4, clean_docs[2][1]), (5, f"{passage} {generate_text(5, 150)}")],
    )
    corpus_pipeline.export(spark, str(tmp_path), str(tmp_path / "out"))

    def read_export(name, *columns):
        return collect_rows(spark.read.parquet(str(tmp_path / "out" / name)), *columns)

    assert sorted(read_export("documents", "doc_id", "text")) == [
        *clean_docs,
        (5, generate_text(5, 150)),
    ]
    tokens_by_sequence = dict(read_export("sequences", "sequence_id", "ids"))
    pieces = read_export("pieces", "doc_id", "piece", "length", "sequence_id", "offset")
    actual = [
        (
            doc_id,
            piece,
            length,
            zlib.crc32(
                tokens_by_sequence[sequence_id][4 * offset : 4 * (offset + length)]
            ),
        )
        for doc_id, piece, length, sequence_id, offset in pieces
    ]
    assert as_multiset(actual) == as_multiset(
        collect_rows(packing_plan_df, *PIECE_COLUMNS)
    )
