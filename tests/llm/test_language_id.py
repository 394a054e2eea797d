"""Test language identification on held-out documents and rejection of unknown languages."""

from __future__ import annotations

import zlib

import pytest

from tallyflow.llm import jobs, language_id
from tests.llm.samples import (
    as_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    collect_rows,
)

# Synthetic languages for these tests. The last one is written in two scripts.
SYLLABLES = [
    ("aa", "ta ri mo ne lu ka si po de vu ba fe"),
    ("bb", "sch ung keit ver ö ein ber lich"),
    ("cc", "ка ли мо ну ре ша ви до"),
    ("cc", "cz yw wy rz dz ię sz ko"),
]


@pytest.fixture(scope="module")
def model():
    rows = [
        (doc_id, generate_text(doc_id, 120, SYLLABLES[doc_id % 4][1]))
        for doc_id in range(80)
    ]
    langs = [SYLLABLES[doc_id % 4][0] for doc_id in range(80)]
    edge_case_rows = make_edge_case_documents()
    edge_case_langs = [
        "digits" if text in (None, "", "12345 !!! ???") else None
        for _, text in edge_case_rows
    ]
    return language_id.fit(
        documents(rows + edge_case_rows, lang=langs + edge_case_langs),
        sample_per_language=30,
    )


def test_predicts_language_of_held_out_sample_documents(spark, sample_dir):
    labels = dict(collect_rows(jobs.read_input(spark, sample_dir), "doc_id", "lang"))
    predictions = collect_rows(jobs.document_languages(spark, sample_dir))
    assert sorted(row[0] for row in predictions) == sorted(labels)
    assert all(
        is_held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, is_held_out, *_ in predictions
    )
    is_correct = [
        lang == labels[doc_id]
        for doc_id, is_held_out, lang, *_ in predictions
        if is_held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert all(0 <= score <= 1 for *_, score, _ in predictions)
    assert sum(is_rejected for *_, is_rejected in predictions) <= 0.01 * len(
        predictions
    )


def test_each_script_has_a_centroid_and_unknown_languages_are_rejected(model):
    known_docs = [
        (doc_id, generate_text(500 + doc_id, 200, syllables))
        for doc_id, (_, syllables) in enumerate(SYLLABLES)
    ]
    unknown_docs = [
        (10, generate_text(1, 200, "αλ φα βη τα γο μι")),
        (11, generate_text(2, 200, "xq jh wq gh ox")),
    ]
    predictions_df = language_id.identify_languages(
        documents(known_docs + unknown_docs), model
    )
    predictions = {row[0]: row[1:] for row in collect_rows(predictions_df)}
    for doc_id, (lang, _) in enumerate(SYLLABLES):
        assert (
            predictions[doc_id][0] == lang
            and predictions[doc_id][1] > 0.9
            and not predictions[doc_id][2]
        )
    for doc_id, _ in unknown_docs:
        assert predictions[doc_id][0] in {"aa", "bb", "cc"} and predictions[doc_id][2]


def test_only_texts_without_a_letter_are_undetermined(model):
    rows = make_edge_case_documents()
    predictions = collect_rows(
        language_id.identify_languages(documents(rows), model), "doc_id", "lang_pred"
    )
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert as_multiset(
        (doc_id, lang == "und") for doc_id, lang in predictions
    ) == as_multiset(expected)
    assert "digits" not in model.languages


def test_drop_rejected_leaves_accepted_rows_unchanged(model):
    docs_df = documents(make_edge_case_documents())
    accepted_df = language_id.drop_rejected(docs_df, model)
    assert accepted_df.dtypes == docs_df.dtypes
    assert as_multiset(collect_rows(accepted_df)) == as_multiset(
        row for row in collect_rows(docs_df) if len(row[1] or "") > 100
    )


def test_untrained_model_predicts_undetermined_and_accepts_texts_with_letters():
    untrained_model = language_id.fit(documents([], lang=[]))
    assert language_id.identify_languages(documents([]), untrained_model).isEmpty()
    predictions_df = language_id.identify_languages(
        documents([(1, "word"), (2, "123"), (3, None)]), untrained_model
    )
    expected = [(1, "und", 0, False), (2, "und", 0, True), (3, "und", 0, True)]
    assert sorted(collect_rows(predictions_df)) == expected
