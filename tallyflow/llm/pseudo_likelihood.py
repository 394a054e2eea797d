"""Document scoring by masked pseudo-likelihood (Salazar et al., 2020), with a corpus-trained model.

The vocabulary is built from word counts over all documents. The most frequent words get their own
tokens; the rest share a token per prefix class and split its probability by their smoothed counts,
which stay in a Spark table. Training masks every position once, in one of several phases. The
tokenized texts are partitioned into shards; each task builds one shard's context windows and trains
a replica of the network, and Spark averages the replicas after every phase. Scoring masks every
position in turn.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.arrays import (
    to_list_array,
    chunk_by_size,
    parent_indices,
    concat_ranges,
    mix64,
)
from tallyflow.llm.documents import skew_safe_join, split_batches, spread, select_texts
from tallyflow.llm.shared import PortableBroadcast
from tallyflow.llm.window_network import Network, NetworkConfig
from tallyflow.llm.words import split_tokens, to_byte_buffer
from tallyflow.sources.scratch import materialize, scratch_scope

_CLASS_PREFIX_BYTES = 3
_RARE_CELL_DIVISOR = 4
_BATCHES_PER_COUNT = 32
_SHARD_WINDOWS = 2**19
_SHUFFLE_BUFFER_BYTES = 2**22

# Broadcast at most this many words to scoring tasks (4 MB at any corpus size). The rest are joined.
_FREQUENT_WORDS = 2**18

# Logarithms are summed as integer multiples of this unit, so the sums are order-independent.
_LOG_UNIT = 2.0**-28


class Vocabulary(NamedTuple):
    """The hash keys of the `common` words and, in `weights`, the total word weight of each token.

    A common word has weight 1. Any other word has its count plus one (add-one smoothing).
    """

    shape: NetworkConfig
    common: pd.Index
    weights: np.ndarray

    def tokens(self, keys: np.ndarray) -> np.ndarray:
        """Map word hash `keys` to token ids."""
        rank = self.common.get_indexer(keys)
        num_classes = _num_rare_classes(self.shape)
        return np.where(rank < 0, keys & (num_classes - 1), num_classes + rank).astype(
            np.uint16
        )


class MaskedModel(NamedTuple):
    """A masked language model: a fixed-size vocabulary and parameters, plus all word counts.

    `word_counts` is a table in scratch space, valid until the enclosing `scratch_scope` exits.
    """

    vocabulary: Vocabulary
    parameters: np.ndarray
    word_counts: DataFrame


def fit(
    docs: DataFrame,
    shape: NetworkConfig = NetworkConfig(),
    mask_rate: float = 1.0,
    num_phases: int = 3,
) -> MaskedModel:
    """Train on every row of `docs`, masking `mask_rate` of the positions across all phases."""
    if not 2 <= shape.side < 256:
        raise ValueError("the side of the token table must be from 2 to 255")
    texts = spread(select_texts(docs))
    word_counts = materialize(_count_words(texts, shape))
    vocabulary, token_counts = _build_vocabulary(word_counts, shape)
    with scratch_scope():
        tokenized = materialize(
            _tokenize_texts(texts, PortableBroadcast(docs.sparkSession, vocabulary))
        )
        num_shards = max(
            math.ceil(token_counts.sum() * mask_rate / num_phases / _SHARD_WINDOWS), 1
        )
        parameters = Network.from_counts(shape, token_counts).parameters
        shards = tokenized.repartition(num_shards).sortWithinPartitions("seed")
        # Persist because each phase is a separate query that would repeat the shuffle and sort.
        shards.persist(StorageLevel.DISK_ONLY)
        try:
            for phase in range(num_phases):
                draw_range = (
                    mask_rate * phase / num_phases,
                    mask_rate * (phase + 1) / num_phases,
                )
                parameters = _train_phase(shards, shape, parameters, draw_range)
        finally:
            shards.unpersist()
    return MaskedModel(vocabulary, parameters, word_counts)


def score(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `log_likelihood` and `pseudo_perplexity` for each row of `docs`.

    Tokens are lowercased words and runs of punctuation. The log-likelihood sums each token's natural
    log-probability given its left and right context. A null, empty or blank text has no tokens, a
    log-likelihood of 0 and a null perplexity. Duplicate rows get the same score.
    """
    # Materialize the generated row ids so they are stable across reads.
    scored = _compute_baseline_scores(
        spread(select_texts(docs)), model, _collect_frequent_gains(model.word_counts)
    )
    scored = materialize(scored.withColumn("serial", F.monotonically_increasing_id()))
    # Force sort-merge joins: both the counts and the gains grow with the corpus.
    rare_words = skew_safe_join(
        scored.select("serial", F.inline("rare")),
        model.word_counts.hint("merge"),
        ["key"],
    )
    rare_gains = rare_words.groupBy("serial").agg(
        F.sum(F.col("uses") * _log_likelihood_gain()).alias("rare_gain")
    )

    gain = F.col("frequent_gain") + F.coalesce("rare_gain", F.lit(0))
    log_likelihood = F.col("total") + gain * _LOG_UNIT
    perplexity = F.exp(F.try_divide(-log_likelihood, "n_tokens")).alias(
        "pseudo_perplexity"
    )
    return scored.join(rare_gains.hint("merge"), "serial", "left").select(
        "doc_id", "n_tokens", log_likelihood.alias("log_likelihood"), perplexity
    )


def _log_likelihood_gain() -> Column:
    """Return a word's log-likelihood gain over an unseen word of its class, in `_LOG_UNIT`s."""
    return F.rint(F.log1p("count") / _LOG_UNIT).cast("long")


def _collect_frequent_gains(word_counts: DataFrame) -> pd.Series:
    """Collect the gains of up to `_FREQUENT_WORDS` of the most frequent words, indexed by key.

    The count cutoff is a power of two, found from a histogram to avoid sorting the words in one task.
    """
    log2_count = F.floor(F.log2("count"))
    histogram = sorted(word_counts.groupBy(log2_count).count().collect(), reverse=True)
    running_totals = accumulate(num_words for _, num_words in histogram)
    top_bins = [
        power
        for (power, _), total in zip(histogram, running_totals)
        if total <= _FREQUENT_WORDS
    ]
    frequent = (
        word_counts.where(log2_count.isin(top_bins))
        .select("key", _log_likelihood_gain())
        .toArrow()
    )
    keys, gains = (column.to_numpy() for column in frequent.columns)
    return pd.Series(gains, index=keys)


def _compute_baseline_scores(
    texts: DataFrame, model: MaskedModel, frequent_gains: pd.Series
) -> DataFrame:
    """Compute each row's `total` log-likelihood, treating words that share a token as unseen.

    For those words, gains found in `frequent_gains` are summed into `frequent_gain`, and the
    remaining words are listed in `rare`.
    """
    model_bc = PortableBroadcast(
        texts.sparkSession, (model.vocabulary, model.parameters, frequent_gains)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, parameters, gains = model_bc.value
        shape = vocabulary.shape
        network = Network(shape, parameters)
        log_weights = np.log(vocabulary.weights)
        for batch in split_batches(batches):
            keys, doc_lengths = _hash_words(batch["text"], shape)
            tokens = vocabulary.tokens(keys)
            doc_idx = parent_indices(doc_lengths)
            windows = _context_windows(
                tokens, doc_lengths, np.arange(len(tokens)), shape
            )
            log_probs = network.log_probabilities(windows) - log_weights[tokens]
            is_oov = tokens < _num_rare_classes(shape)
            oov_keys = keys[is_oov]
            oov_doc_idx = doc_idx[is_oov]
            gain_idx = gains.index.get_indexer(oov_keys)
            is_rare = gain_idx < 0
            doc_gains = np.zeros(len(doc_lengths), np.int64)
            np.add.at(
                doc_gains, oov_doc_idx[~is_rare], gains.to_numpy()[gain_idx[~is_rare]]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": doc_lengths,
                    "total": np.bincount(doc_idx, log_probs, len(doc_lengths)).astype(
                        float
                    ),
                    "frequent_gain": doc_gains,
                    "rare": _count_keys_by_text(
                        oov_keys[is_rare], oov_doc_idx[is_rare], len(doc_lengths)
                    ),
                }
            )

    schema = (
        "doc_id long, n_tokens long, total double, frequent_gain long, "
        "rare array<struct<key: long, uses: long>>"
    )
    return texts.mapInArrow(score_partition, schema)


def _count_keys_by_text(
    keys: np.ndarray, text: np.ndarray, num_texts: int
) -> pa.ListArray:
    """Count the occurrences of each distinct key per text. `text` holds each key's text index."""
    codes, unique_keys = pd.factorize(keys)
    pairs, counts = np.unique(text << 32 | codes, return_counts=True)
    key_counts = pa.record_batch(
        {"key": unique_keys[pairs & 2**32 - 1], "uses": counts}
    ).to_struct_array()
    return to_list_array(
        key_counts, np.searchsorted(pairs >> 32, np.arange(num_texts + 1))
    )


def _num_rare_classes(shape: NetworkConfig) -> int:
    return 1 << (shape.cells // _RARE_CELL_DIVISOR).bit_length() - 1


def _hash_words(texts: pa.Array, shape: NetworkConfig) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes, with the rare-word class in the low bits, and the word count per text."""
    words = split_tokens(texts)
    class_mask = np.uint64(_num_rare_classes(shape) - 1)
    class_ids = mix64(words.prefixes(_CLASS_PREFIX_BYTES)) & class_mask
    return (words.hashes() & ~class_mask | class_ids).view(np.int64), np.diff(
        words.offsets
    )


def _count_words(texts: DataFrame, shape: NetworkConfig) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_batches = (
            _hash_words(batch["text"], shape)[0] for batch in split_batches(batches)
        )
        while chunk := list(islice(key_batches, _BATCHES_PER_COUNT)):
            unique_keys, counts = np.unique(np.concatenate(chunk), return_counts=True)
            yield pa.record_batch({"key": unique_keys, "count": counts})

    partial_counts = texts.mapInArrow(count_partition, "key long, count long")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _build_vocabulary(
    word_counts: DataFrame, shape: NetworkConfig
) -> tuple[Vocabulary, np.ndarray]:
    """Build the vocabulary and token counts, collecting at most one row per token to the driver."""
    num_classes = _num_rare_classes(shape)
    common = (
        word_counts.orderBy(F.desc("count"), "key")
        .limit(shape.cells - num_classes)
        .toArrow()
    )
    keys, common_counts = (column.to_numpy() for column in common.columns)
    by_class = word_counts.groupBy(F.col("key").bitwiseAND(num_classes - 1))
    class_totals = by_class.agg(F.sum("count"), F.count("*")).toArrow()
    class_ids, occurrences, num_words = (
        column.to_numpy() for column in class_totals.columns
    )

    # Each class reserves weight for one unseen word.
    counts = np.zeros(shape.cells)
    weights = np.ones(shape.cells)
    counts[class_ids], weights[class_ids] = occurrences, occurrences + num_words + 1
    np.subtract.at(counts, keys & (num_classes - 1), common_counts)
    np.subtract.at(weights, keys & (num_classes - 1), common_counts + 1)
    counts[num_classes : num_classes + len(keys)] = common_counts
    return Vocabulary(shape, pd.Index(keys), weights), counts


def _context_windows(
    tokens: np.ndarray,
    doc_lengths: np.ndarray,
    masked_idx: np.ndarray,
    shape: NetworkConfig,
) -> np.ndarray:
    """Return one row per masked position: its token, then its context tokens from the same text."""
    padded_idx = np.arange(len(tokens)) + shape.reach * (
        parent_indices(doc_lengths) + 1
    )
    padded = np.full(
        len(tokens) + shape.reach * (len(doc_lengths) + 1), shape.cells, dtype=np.uint16
    )
    padded[padded_idx] = tokens
    shifts = [0, *range(-shape.reach, 0), *range(1, shape.reach + 1)]
    window_starts = padded_idx[masked_idx] - shape.reach
    return np.column_stack(
        [padded[shape.reach + shift :][window_starts] for shift in shifts]
    )


def _tokenize_texts(texts: DataFrame, vocabulary_bc: PortableBroadcast) -> DataFrame:
    """Return each row's packed `tokens` and a `seed` that determines each token's masking phase."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            keys, doc_lengths = _hash_words(batch["text"], vocabulary_bc.value.shape)
            tokens_by_doc = np.split(
                vocabulary_bc.value.tokens(keys), np.cumsum(doc_lengths)[:-1]
            )
            packed = pa.array([tokens.tobytes() for tokens in tokens_by_doc])
            yield pa.record_batch({"seed": batch["seed"], "tokens": packed})

    seeded = texts.select(F.xxhash64("doc_id", "text").alias("seed"), "text")
    return seeded.mapInArrow(tokenize_partition, "seed long, tokens binary")


def _train_phase(
    shards: DataFrame,
    shape: NetworkConfig,
    parameters: np.ndarray,
    draws: tuple[float, float],
) -> np.ndarray:
    """Train one network per partition and average the parameters, weighted by window count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(shape, parameters)
        if num_windows := network.train(_masked_windows(batches, shape, *draws)):
            param_idx = np.arange(len(parameters))
            weights = np.full(len(parameters), num_windows)
            yield pa.record_batch(
                {"slot": param_idx, "value": network.parameters, "seen": weights}
            )

    means = (
        shards.mapInArrow(train_partition, "slot long, value float, seen long")
        .groupBy("slot")
        .agg(
            (
                F.sum(F.col("value").cast("double") * F.col("seen")) / F.sum("seen")
            ).alias("value")
        )
        .toArrow()
    )
    updated_parameters = parameters.copy()
    updated_parameters[means["slot"].to_numpy()] = means["value"].to_numpy()
    return updated_parameters


def _masked_windows(
    batches: Iterable[pa.RecordBatch], shape: NetworkConfig, low: float, high: float
) -> Iterator[np.ndarray]:
    """Yield shuffled windows for the positions whose draw from [0, 1) lies in [`low`, `high`)."""
    rng = np.random.default_rng(0)
    for batch in batches:
        (packed, offsets), seeds = (
            to_byte_buffer(batch["tokens"]),
            batch["seed"].to_numpy(),
        )
        for start, stop in chunk_by_size(np.diff(offsets), _SHUFFLE_BUFFER_BYTES):
            tokens = np.frombuffer(
                packed[offsets[start] : offsets[stop]].tobytes(), np.uint16
            )
            doc_lengths = np.diff(offsets[start : stop + 1]) // tokens.itemsize
            draws = (
                mix64(concat_ranges(seeds[start:stop], doc_lengths).view(np.uint64))
                >> 40
            ) / 2**24
            masked_idx = np.flatnonzero((low <= draws) & (draws < high))
            yield _context_windows(
                tokens, doc_lengths, rng.permutation(masked_idx), shape
            )
