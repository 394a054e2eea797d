"""Toxicity scoring with a classifier chain (Read et al., 2011) of sparse logistic models.

Each category's model sees the text's hashed words and word stems, and the probabilities of the
categories before it. For training, those probabilities come from models that haven't seen the
document, so a later link learns how far an earlier one can really be trusted.

A bounded sample of the labelled documents is dealt to shards. Each task trains a whole chain on
its shard, and the chains' weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.arrays import to_list_array, parent_indices, run_starts
from tallyflow.llm.documents import split_batches, spread, select_texts
from tallyflow.llm.shared import PortableBroadcast
from tallyflow.llm.sparse import SparseRows
from tallyflow.llm.words import split_tokens
from tallyflow.sources.scratch import materialize, scratch_scope

_FEATURE_BITS = 22
_FEATURES = 2**_FEATURE_BITS
_STEM_BYTES = (4, 5, 6, 7)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHORT_TEXT_WORDS = 100
_SHARD_EXAMPLES = 4096
_FOLDS = 4
_MAX_SELECTED_FEATURES = 2048
_MIN_SIGNIFICANCE_SCORE = 12.0
_L2_PENALTY = 0.1
_TRAINING_STEPS = 150


class ClassifierChain(NamedTuple):
    """Per category, a column of `weights` for the sorted `features`, and one of `links`.

    The first row of `links` is the intercept; the others weigh the earlier categories.
    """

    categories: Sequence[str]
    features: np.ndarray
    weights: np.ndarray
    links: np.ndarray


def fit(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 16_384,
) -> ClassifierChain:
    """Train on at most `max_examples` documents, drawn by a hash of `doc_id` from `labels`.

    `categories` names its 0/1 columns in the order of the chain. A row with a null there or in its
    id is no example, nor is one whose document `docs` lacks. If an id has several rows, any 1
    counts; if it has several texts, the least.
    """
    flags = [F.col(name).cast("boolean") for name in categories]
    targets = (
        labels.dropna(subset=["doc_id", *categories])
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.array(*map(F.max, flags)).alias("targets"))
    )
    # Both sides grow with the corpus, and ids compress so well that they would pass for small.
    examples = targets.join(
        select_texts(docs).select("doc_id").hint("merge"), "doc_id", "left_semi"
    )
    drawn = examples.orderBy(F.xxhash64("doc_id")).limit(max_examples)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        rows = SparseRows.stack(
            [_extract_features(b["text"]) for b in split_batches(shard.to_batches())]
        )
        return _train_chain(rows, np.array(shard["targets"].to_pylist()))

    with scratch_scope():
        drawn = materialize(drawn)
        shards = max(math.ceil(drawn.count() / _SHARD_EXAMPLES), 1)
        trained = (
            select_texts(docs)
            .join(F.broadcast(drawn), "doc_id")
            .groupBy(F.xxhash64("doc_id").alias("draw"), "targets")
            .agg(F.min("text").alias("text"))
            .groupBy(F.pmod("draw", F.lit(shards)))
            .applyInArrow(train_shard, "category long, slot long, weight double")
            .toArrow()
        )
    return _average_chains(
        categories, *(column.to_numpy() for column in trained.columns)
    )


def score(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Per row of `docs`, repeated or not: `doc_id`, and `CATEGORY_probability` for each category.

    A null or empty text is judged on the intercepts alone. Without any example, all are 0.
    """
    shared = PortableBroadcast(docs.sparkSession, chain)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_used = np.zeros(_FEATURES, dtype=bool)
        is_used[shared.value.features] = True
        for batch in split_batches(batches):
            chances = _predict(_extract_features(batch["text"], is_used), shared.value)
            lists = to_list_array(
                chances.ravel(), np.arange(0, chances.size + 1, chances.shape[1])
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "chances": lists})

    names = (f"{category}_probability" for category in chain.categories)
    return (
        spread(select_texts(docs))
        .mapInArrow(score_partition, "doc_id long, chances array<double>")
        .select(
            "doc_id",
            *(F.col("chances")[at].alias(name) for at, name in enumerate(names)),
        )
    )


def _extract_features(texts: pa.Array, is_used: np.ndarray | None = None) -> SparseRows:
    """Each text's words and stems, by the root of their count, damped by the text's length."""
    words = split_tokens(texts)
    sizes = np.diff(words.offsets)
    lengths = words.stops - words.starts
    text = parent_indices(sizes) << _FEATURE_BITS
    heads = words.prefixes(max(_STEM_BYTES))
    kinds = [
        (words.hashes(), 1),
        *((heads << np.uint64(64 - 8 * n) >> 8, n) for n in _STEM_BYTES),
    ]
    keys = []
    for values, shortest in kinds:
        mixed = (values ^ values >> 29) * _HASH_MULTIPLIER
        feature = (mixed >> (64 - _FEATURE_BITS)).view(np.int64)
        wanted = np.flatnonzero(
            (lengths >= shortest) & (is_used is None or is_used[feature])
        )
        keys.append(text[wanted] | feature[wanted])
    keys = np.sort(np.concatenate(keys))
    firsts = run_starts(keys)
    counts = np.diff(firsts, append=len(keys))
    keys = keys[firsts]
    values = np.sqrt(
        counts * 2 / (1 + sizes[keys >> _FEATURE_BITS] / _SHORT_TEXT_WORDS)
    )
    offsets = np.searchsorted(keys, np.arange(len(sizes) + 1) << _FEATURE_BITS)
    return SparseRows(
        offsets, (keys % _FEATURES).astype(np.int32), values.astype(np.float32)
    )


def _predict(rows: SparseRows, chain: ClassifierChain) -> np.ndarray:
    """The probabilities, with a row per text and a column per category."""
    rows = rows._replace(columns=np.searchsorted(chain.features, rows.columns))
    logits = rows.times(chain.weights)
    known = np.column_stack([np.ones(rows.height), np.zeros_like(logits)])
    for category in range(logits.shape[1]):
        linked = known[:, :-1] @ chain.links[:, category]
        known[:, category + 1] = _sigmoid(logits[:, category] + linked)
    return known[:, 1:]


def _train_chain(rows: SparseRows, targets: np.ndarray) -> pa.Table:
    """The weights of a chain. Slots from `_FEATURES` on are the intercept and the links."""
    known = np.ones((rows.height, 1))
    fold = np.arange(rows.height) % _FOLDS
    parts = []
    for category, target in enumerate(targets.T):
        slots, weights, _ = _train_classifier(
            rows, known, target, np.ones(rows.height, dtype=bool)
        )
        parts.append(
            {
                "category": np.full(len(slots), category),
                "slot": slots,
                "weight": weights,
            }
        )
        if category + 1 < targets.shape[1]:
            chances = [
                _train_classifier(rows, known, target, fold != out)[2]
                for out in range(_FOLDS)
            ]
            known = np.column_stack([known, np.choose(fold, chances)])
    return pa.concat_tables(map(pa.table, parts))


def _train_classifier(
    rows: SparseRows, known: np.ndarray, target: np.ndarray, is_seen: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A ridge logistic model of the seen rows: its slots, its weights, and every row's chance."""
    features, scales = _select_features(rows, target & is_seen, ~target & is_seen)
    position = np.full(_FEATURES, -1, dtype=np.int16)
    position[features] = np.arange(len(features))
    rows = rows.where(position[rows.columns] >= 0)
    columns = position[rows.columns].astype(np.intp)
    values = rows.values * scales[columns]

    def logits(weights: np.ndarray) -> np.ndarray:
        return rows.sums(values * weights[columns]) + known @ weights[len(features) :]

    def gathered(per_row: np.ndarray) -> np.ndarray:
        per_row = per_row * is_seen
        sparse = np.bincount(columns, values * rows.spread(per_row), len(features))
        return np.concatenate([sparse, per_row @ known])

    # No input is negative, so the Hessian's row sums bound it and give each weight a safe step.
    weights = ahead = np.zeros(len(features) + known.shape[1])
    curvature = gathered(logits(np.ones_like(weights))) / 4 + _L2_PENALTY
    for step in range(_TRAINING_STEPS):
        gradient = gathered(_sigmoid(logits(ahead)) - target) + _L2_PENALTY * ahead
        previous, weights = weights, ahead - gradient / curvature
        ahead = weights + step / (step + 3) * (weights - previous)

    slots = np.concatenate([features, _FEATURES + np.arange(known.shape[1])])
    unscaled = weights * np.append(scales, np.ones(known.shape[1]))
    return slots, unscaled, _sigmoid(logits(weights))


def _select_features(
    rows: SparseRows, is_positive: np.ndarray, is_negative: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The features that are significantly commoner among the positives, and a scale for each.

    The scale grows with how rarely a feature misleads, so that the penalty falls on the others.
    """
    features, hits = np.unique(
        rows.columns[rows.spread(is_positive)], return_counts=True
    )
    misses = np.bincount(rows.columns[rows.spread(is_negative)], minlength=_FEATURES)[
        features
    ]
    prior = (hits.sum() + 1) / (np.diff(rows.offsets) @ (is_positive | is_negative) + 2)
    purity = hits / (hits + misses)
    evidence = 2 * hits * np.log(purity / prior)
    evidence += 2 * misses * np.log((1 - purity).clip(1e-9) / (1 - prior))
    best = np.argsort(-evidence * (purity > prior), kind="stable")[
        :_MAX_SELECTED_FEATURES
    ]
    best = best[(evidence[best] >= _MIN_SIGNIFICANCE_SCORE) & (purity[best] > prior)]
    return features[best], np.square(2 * hits / (hits + misses + 1))[best]


def _average_chains(
    categories: Sequence[str],
    category: np.ndarray,
    slot: np.ndarray,
    weight: np.ndarray,
) -> ClassifierChain:
    """The mean of the shards' chains, each of which has one intercept per category."""
    features = np.unique(slot[slot < _FEATURES])
    slots = np.concatenate([features, _FEATURES + np.arange(len(categories))])
    means = np.zeros((len(slots), len(categories)))
    if chains := np.count_nonzero(slot == _FEATURES) // len(categories):
        np.add.at(means, (np.searchsorted(slots, slot), category), weight / chains)
    else:
        means[0] = -np.inf
    return ClassifierChain(
        tuple(categories), features, means[: len(features)], means[len(features) :]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
