"""Evaluate the toxicity classifier chain on held-out documents."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from tallyflow.llm import jobs, toxicity
from tests.llm.samples import (
    as_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    collect_rows,
)

LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


def make_labelled_documents(doc_ids):
    """Yield (document row, label row) pairs, using synthetic terms as the abusive content."""
    for doc_id in doc_ids:
        insult = int(doc_id % 5 == 0)
        threat = int(doc_id % 7 == 0)
        toxic_suffix = f" Blorgface{doc_id}!" * insult + " zapyou" * threat
        yield (doc_id, generate_text(doc_id, 60) + toxic_suffix), (
            doc_id,
            insult,
            threat,
            insult | threat,
        )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = jobs.read_input(spark, data_dir)
    labels = jobs.read_input(spark, data_dir, "labels")
    train_labels = labels.where(~jobs.is_held_out()).withColumn(
        "junk", F.col("quality") == 0
    )
    model = toxicity.fit(docs, train_labels, ["junk", "toxic"])
    scored_df = toxicity.score(docs.where(jobs.is_held_out()), model).join(
        labels, "doc_id"
    )
    test_labels, probabilities = np.array(
        collect_rows(scored_df, "toxic", "toxic_probability")
    ).T
    assert np.mean(probabilities[test_labels == 1] > 0.5) >= 0.85
    assert np.mean(probabilities[test_labels == 0] > 0.5) <= 0.01


def test_job_scores_every_document(spark, sample_dir, sample_texts):
    predictions = dict(
        collect_rows(jobs.toxicity_scores(spark, sample_dir), "doc_id", "toxic")
    )
    labels = collect_rows(
        jobs.read_input(spark, sample_dir, "labels"), "doc_id", "toxic"
    )
    assert predictions.keys() == sample_texts.keys()
    assert np.mean([predictions[doc_id] == toxic for doc_id, toxic in labels]) >= 0.97


def test_later_categories_use_earlier_predictions(spark):
    rows, labels = zip(*make_labelled_documents(range(300)))
    edge_case_labels = [
        (None, 1, 1, 1),
        (9001, 0, 0, 0),
        (9002, None, 0, 1),
        *[(9007, 0, 0, 0)] * 2,
    ]
    docs = documents([*rows, *make_edge_case_documents()])
    model = toxicity.fit(
        docs,
        spark.createDataFrame([*labels, *edge_case_labels], LABELS_SCHEMA),
        CATEGORIES,
    )
    assert (model.links[1:, 2] > 0).all()
    assert not np.tril(model.links, -1).any()

    test_rows, test_labels = zip(*make_labelled_documents(range(1000, 1070)))
    actual = collect_rows(
        toxicity.score(documents([*test_rows, *make_edge_case_documents()]), model)
    )
    negative_labels = [(doc_id, 0, 0, 0) for doc_id, _ in make_edge_case_documents()]
    predictions = (
        (doc_id, *map(round, probabilities)) for doc_id, *probabilities in actual
    )
    assert as_multiset(predictions) == as_multiset([*test_labels, *negative_labels])


def test_overfitted_category_gets_no_positive_chain_weight(spark):
    rng = random.Random(3)
    positive_ids = rng.sample(range(600), 60)
    tags = {doc_id: f"{i // 3:02}tag" for i, doc_id in enumerate(positive_ids)}
    docs = documents((doc_id, tags.get(doc_id, "plain")) for doc_id in range(600))
    labels = [(doc_id, *[int(doc_id in tags)] * 3) for doc_id in range(600)]
    model = toxicity.fit(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), CATEGORIES[:2]
    )
    assert model.weights[:, 0].max() > 1
    assert model.links[1, 1] <= 0


def test_empty_training_set_flags_no_documents(spark):
    model = toxicity.fit(
        documents([]), spark.createDataFrame([], LABELS_SCHEMA), CATEGORIES
    )
    assert collect_rows(toxicity.score(documents([(1, "some text")]), model)) == [
        (1, 0, 0, 0)
    ]
    assert toxicity.score(documents([]), model).isEmpty()


def test_unmatched_labels_do_not_count_toward_max_examples(spark):
    rows, labels = zip(*make_labelled_documents(range(300)))
    unmatched_labels = [(doc_id, 0, 0, 0) for doc_id in range(10_000, 40_000)]
    labels = spark.createDataFrame([*labels, *unmatched_labels], LABELS_SCHEMA)
    model = toxicity.fit(documents(rows), labels, CATEGORIES, max_examples=300)
    test_rows, test_labels = zip(*make_labelled_documents(range(1000, 1070)))
    actual = collect_rows(toxicity.score(documents(test_rows), model))
    assert as_multiset(
        (doc_id, *map(round, probabilities)) for doc_id, *probabilities in actual
    ) == as_multiset(test_labels)
