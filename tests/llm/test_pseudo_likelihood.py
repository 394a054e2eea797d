"""The network has normalized probabilities and correct gradients, and uses bidirectional context."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tallyflow.llm import jobs, pseudo_likelihood
from tallyflow.llm.window_network import Network, NetworkConfig
from tests.builders import count_rows_per_operator
from tests.llm.samples import (
    as_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    collect_rows,
)

SMALL_SHAPE = NetworkConfig(side=4, reach=1, embedding=3, hidden=5)


def random_network():
    network = Network(SMALL_SHAPE)
    network.parameters[:] = np.random.default_rng(5).normal(
        0, 0.5, len(network.parameters)
    )
    return network


def random_word_pairs(seed):
    """Generate random pairs: predicting the first word needs right context, the second needs left."""
    return " ".join(
        f"open{n} close{n}" for n in random.Random(seed).choices(range(10), k=500)
    )


def test_token_probabilities_sum_to_one():
    windows = np.array(
        [(token, 3, SMALL_SHAPE.cells) for token in range(SMALL_SHAPE.cells)]
    )
    assert np.exp(random_network().log_probabilities(windows)).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_gradient_matches_finite_differences():
    network = random_network()
    windows = np.random.default_rng(6).integers(SMALL_SHAPE.cells, size=(20, 3))

    def loss(perturbation):
        return (
            -Network(SMALL_SHAPE, network.parameters + perturbation)
            .log_probabilities(windows)
            .sum()
        )

    numerical_gradient = [
        (loss(step) - loss(-step)) / 0.02
        for step in 0.01 * np.eye(len(network.parameters))
    ]
    assert network.gradient(windows) == pytest.approx(numerical_gradient, abs=0.01)


def test_predicts_unseen_text_from_bidirectional_context():
    train_df = documents((doc_id, random_word_pairs(doc_id)) for doc_id in range(300))
    model = pseudo_likelihood.fit(train_df, NetworkConfig(side=8), mask_rate=1.0)
    words = random_word_pairs(1000).split()
    shuffled = random.Random(7).sample(words, len(words))
    test_df = documents(
        enumerate([" ".join(words), " ".join(shuffled), generate_text(1, 1000)])
    )
    perplexities = dict(
        collect_rows(
            pseudo_likelihood.score(test_df, model), "doc_id", "pseudo_perplexity"
        )
    )
    assert perplexities[0] < 1.5 < math.sqrt(10)
    assert min(perplexities[1], perplexities[2]) > 20


def test_training_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    docs = jobs.read_input(spark, sample_dir)

    def held_out_likelihood(mask_rate):
        model = pseudo_likelihood.fit(
            docs.where(~jobs.is_held_out()), mask_rate=mask_rate
        )
        scored_df = pseudo_likelihood.score(docs.where(jobs.is_held_out()), model)
        return sum(
            log_likelihood
            for (log_likelihood,) in collect_rows(scored_df, "log_likelihood")
        )

    assert held_out_likelihood(0.1) > held_out_likelihood(1e-8)


def test_job_scores_edge_case_documents(spark, tmp_path):
    rows = [*make_edge_case_documents(), (1, "One, two... THREE")]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_rows(jobs.fluency_scores(spark, str(tmp_path)))
    assert as_multiset(row[:1] for row in actual) == as_multiset(
        row[:1] for row in rows
    )
    by_id = {row[0]: row[1:] for row in actual}
    assert by_id[9001] == by_id[9002] == by_id[9003] == (0, 0, None)
    assert by_id[1][0] == 5 and by_id[9005][0] == 40_000
    assert all(
        log_likelihood < 0 < perplexity
        for _, num_tokens, log_likelihood, perplexity in actual
        if num_tokens
    )


def test_empty_input_returns_no_rows():
    model = pseudo_likelihood.fit(documents([]), SMALL_SHAPE)
    assert pseudo_likelihood.score(documents([]), model).isEmpty()


def test_out_of_vocabulary_words_split_class_probability_by_count():
    # Synthetic words: twelve that fill the small vocabulary, and three that share a prefix.
    common_words = [f"w{i}" for i in range(12)]
    train_df = documents(
        [(1, " ".join(common_words * 200)), (2, "stone " * 99 + "stork " * 4)]
    )
    model = pseudo_likelihood.fit(train_df, SMALL_SHAPE)
    texts = [
        "stone",
        "stork",
        "stoxq",
        "stone stone w1 stork",
        "stoxq stoxq w1 stoxq",
        *common_words,
    ]
    scored_df = pseudo_likelihood.score(documents([*enumerate(texts)] * 2), model)
    rows = collect_rows(scored_df, "doc_id", "log_likelihood")
    scores = dict(rows)
    assert as_multiset(rows) == as_multiset([*scores.items()] * 2)
    assert scores[0] - scores[2] == pytest.approx(math.log(100))
    assert scores[1] - scores[2] == pytest.approx(math.log(5))
    assert scores[3] - scores[4] == pytest.approx(math.log(100 * 100 * 5))
    single_word_scores = [
        scores[doc_id] for doc_id, text in enumerate(texts) if " " not in text
    ]
    assert np.exp(single_word_scores).sum() == pytest.approx(1, abs=0.005)


def test_training_masks_every_position_once(monkeypatch):
    masked_tokens = []

    def record_phase(shards, config, parameters, sampling_args):
        batches = shards.toArrow().to_batches()
        for windows in pseudo_likelihood._masked_windows(
            batches, config, *sampling_args
        ):
            masked_tokens.extend(windows[:, 0])
        return parameters

    monkeypatch.setattr(pseudo_likelihood, "_train_phase", record_phase)
    pseudo_likelihood.fit(documents((i, f"open{i} close{i}") for i in range(500)))
    assert len(masked_tokens) == len(set(masked_tokens)) == 1000


def test_training_phases_reuse_one_shuffle_without_changing_parameters(monkeypatch):
    docs = documents(
        [
            *make_edge_case_documents(),
            *((i % 30, random_word_pairs(i)) for i in range(40)),
        ]
    )
    train_phase = pseudo_likelihood._train_phase
    recorded_shards = []
    plan_operators = set()

    def record_phase(shards, *args):
        recorded_shards.append(shards)
        plan_operators.update(
            name for name, _ in count_rows_per_operator(shards.select("seed"))
        )
        assert not shards.storageLevel.useMemory
        return train_phase(shards, *args)

    monkeypatch.setattr(pseudo_likelihood, "_SHARD_WINDOWS", 8192)
    monkeypatch.setattr(pseudo_likelihood, "_train_phase", record_phase)
    parameters = pseudo_likelihood.fit(docs, SMALL_SHAPE).parameters
    assert plan_operators == {"InMemoryTableScan"}
    assert not any(shards.storageLevel.useDisk for shards in recorded_shards)

    monkeypatch.setattr(type(docs), "persist", lambda df, _: df)
    assert (
        pseudo_likelihood.fit(docs, SMALL_SHAPE).parameters.tolist()
        == parameters.tolist()
    )


def test_frequent_words_skip_join_without_changing_scores(monkeypatch):
    # Synthetic words: forty that appear in most documents, plus one unique to each document.
    common_text = " ".join(f"w{i}" for i in range(40))
    rows = [
        (doc_id, f"{common_text} {common_text} own{doc_id}") for doc_id in range(50)
    ]
    model = pseudo_likelihood.fit(documents(rows), SMALL_SHAPE)

    def score_with_limit(limit, input_rows):
        monkeypatch.setattr(pseudo_likelihood, "_FREQUENT_WORDS", limit)
        assert (
            len(pseudo_likelihood._collect_frequent_gains(model.word_counts)) <= limit
        )
        return pseudo_likelihood.score(documents(input_rows), model)

    assert dict(count_rows_per_operator(score_with_limit(64, rows)))["Generate"] == len(
        rows
    )
    baseline, *others = (
        as_multiset(
            collect_rows(score_with_limit(n, [*rows, *make_edge_case_documents()]))
        )
        for n in (0, 64, 1000)
    )
    assert others == [baseline, baseline]
