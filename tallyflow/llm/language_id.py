"""Nearest-centroid language identification, with multiple TF-IDF centroids per language.

Each text is represented as a unit vector of hashed letter n-grams. Document frequencies come from
all labelled documents. Each language's centroids are fitted by spherical k-means on a bounded
sample, so different scripts and genres can have their own centroids. Model size depends only on the
number of languages.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyflow.llm.arrays import to_list_array, lengths_to_offsets, run_starts
from tallyflow.llm.documents import split_batches, spread, select_texts, sanitize_text
from tallyflow.llm.shared import PortableBroadcast
from tallyflow.llm.sparse import SparseRows
from tallyflow.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_FEATURE_BITS = 15
_FEATURES = 2**_FEATURE_BITS
_NGRAM_LENGTHS = (2, 3)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_LANGUAGES = 512
_BATCH_BYTES = 2**18
_KMEANS_ITERATIONS = 6
# The n-gram count at which a text's sampling noise equals its signal.
_NOISE_NGRAMS = 1500
_SPACE = ord(" ")
_CENTROID_SCHEMA = "lang string, centroid array<float>, usual double"
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


class LanguageModel(NamedTuple):
    """Unit `centroids` as columns, each with a language and baseline cosine similarity (`usual`)."""

    languages: list[str]
    centroids: np.ndarray
    usual: np.ndarray
    idf: np.ndarray
    letters: np.ndarray


def fit(
    docs: DataFrame, max_centroids: int = 4, sample_per_language: int = 1000
) -> LanguageModel:
    """Train a model on the `text` of the rows in `docs` that have a non-null `lang`.

    Fits up to `max_centroids` centroids per language on at most `sample_per_language` distinct
    texts. Texts with no letters add no features. Raises `ValueError` for more than 512 languages.
    """
    spark = docs.sparkSession
    labelled_df = docs.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    lowercase_table = _build_lowercase_table()
    idf = _compute_idf(labelled_df, PortableBroadcast(spark, lowercase_table))
    untrained_model = LanguageModel(
        [], np.zeros((_FEATURES, 0)), np.zeros(0), idf, lowercase_table
    )
    model_broadcast = PortableBroadcast(spark, untrained_model)

    def cluster_language(key: tuple[pa.Scalar], sample: pa.Table) -> pa.Table:
        batches = split_batches(sample.sort_by("draw").to_batches(), _BATCH_BYTES)
        vectors, num_ngrams = zip(
            *(_vectors(batch["text"], model_broadcast.value) for batch in batches)
        )
        centroids, similarities = _spherical_k_means(
            SparseRows.stack(vectors), max_centroids
        )
        discount_sum = _noise_discount(np.concatenate(num_ngrams)).sum()
        return pa.table(
            {
                "lang": pa.repeat(key[0], len(centroids)),
                "centroid": to_list_array(
                    centroids.ravel(), np.arange(len(centroids) + 1) * _FEATURES
                ),
                "usual": np.full(len(centroids), similarities.sum()) / discount_sum,
            }
        )

    with scratch_scope():
        samples = _sample_per_language(labelled_df, sample_per_language).groupBy("lang")
        clusters = (
            samples.applyInArrow(cluster_language, _CENTROID_SCHEMA)
            .toArrow()
            .sort_by("lang")
        )
    matrix = (
        clusters["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _FEATURES)
    )
    baseline = clusters["usual"].to_numpy()
    return LanguageModel(
        clusters["lang"].to_pylist(), matrix.T.copy(), baseline, idf, lowercase_table
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_ratio: float = 0.4
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `rejected` for each row, including duplicates.

    `score` is the cosine similarity to the nearest centroid; ties are broken by language name. A
    text is rejected if its score is below `min_ratio` times the baseline for that language and text
    length. Texts with no letters get `und` and a score of 0, and are rejected. A model with no
    languages has no centroids to compare against: it predicts `und` with a score of 0, and rejects
    only texts with no letters.
    """
    predict = _make_prediction_udf(
        PortableBroadcast(docs.sparkSession, model), min_ratio
    )
    predictions = spread(select_texts(docs)).select(
        "doc_id", predict("text").alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def drop_rejected(
    docs: DataFrame, model: LanguageModel, min_ratio: float = 0.4
) -> DataFrame:
    """Return the rows that `identify_languages` accepts, unchanged. The filter needs no shuffle."""
    predict = _make_prediction_udf(
        PortableBroadcast(docs.sparkSession, model), min_ratio
    )
    return spread(docs).where(~predict(sanitize_text())["rejected"])


def _make_prediction_udf(
    model: PortableBroadcast, min_ratio: float
) -> Callable[[Column | str], Column]:
    @F.arrow_udf(StructType.fromDDL(_PREDICTION_SCHEMA))
    def predict(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], _BATCH_BYTES)
        predictions = [
            _predict_batch(batch["text"], model.value, min_ratio) for batch in batches
        ]
        return pa.concat_arrays(predictions)

    # Prevent the optimizer from duplicating the call or pushing it below the `spread` repartition.
    return predict.asNondeterministic()


def _predict_batch(
    texts: pa.Array, model: LanguageModel, min_ratio: float
) -> pa.StructArray:
    vectors, num_ngrams = _vectors(texts, model)
    similarities = np.column_stack(
        [vectors.times(model.centroids), np.zeros(len(texts))]
    )
    nearest = np.where(num_ngrams > 0, similarities.argmax(axis=1), -1)
    score = similarities.max(axis=1).clip(0, 1)
    baseline = np.append(model.usual, 0).clip(0, 1)[nearest] * _noise_discount(
        num_ngrams
    )
    is_outlier = (score < min_ratio * baseline) | (score == 0)
    predictions = {
        "lang_pred": np.array([*model.languages, UNDETERMINED])[nearest],
        "score": score,
        "rejected": is_outlier if model.languages else num_ngrams == 0,
    }
    return pa.record_batch(predictions).to_struct_array()


def _noise_discount(num_ngrams: np.ndarray) -> np.ndarray:
    """Return the factor by which sampling noise lowers cosine similarity at each n-gram count."""
    return np.sqrt(num_ngrams / (num_ngrams + _NOISE_NGRAMS))


def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and all else to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    letters = np.flatnonzero(np.strings.isalpha(code_points.view("U1")))
    table = np.full(len(code_points), _SPACE, dtype=np.uint32)
    table[letters] = [
        ord(chr(code_point).lower()[0]) for code_point in letters.tolist()
    ]
    return table[: letters[-1] + 2]


def _count_ngrams(texts: pa.Array, lowercase_table: np.ndarray) -> SparseRows:
    """Count the hashed n-grams in each text. A run of non-letters is treated as one space."""
    padded = [f" {text} " for text in texts.to_pylist()]
    starts = lengths_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    code_points = lowercase_table.take(code_points, mode="clip")
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= code_points[:-1] != _SPACE
    keep_mask[starts[:-1]] = True
    lengths = np.add.reduceat(keep_mask, starts[:-1], dtype=np.int32)
    code_points = code_points[keep_mask]
    row_start_keys = np.arange(len(padded) + 1, dtype=np.uint32) << _FEATURE_BITS
    row_prefixes = np.repeat(row_start_keys[:-1], lengths)

    hashes, keys = code_points * _HASH_MULTIPLIER, []
    for shift in range(1, max(_NGRAM_LENGTHS)):
        hashes = (hashes[:-1] + code_points[shift:]) * _HASH_MULTIPLIER
        if shift + 1 in _NGRAM_LENGTHS:
            ngram_keys = row_prefixes[shift:] | hashes >> (32 - _FEATURE_BITS)
            keys.append(ngram_keys[row_prefixes[shift:] == row_prefixes[:-shift]])
    keys = np.sort(np.concatenate(keys))
    first_indices = run_starts(keys)
    unique_keys = keys[first_indices]
    offsets = np.searchsorted(unique_keys, row_start_keys)
    counts = np.diff(first_indices, append=len(keys)).astype(np.float32)
    return SparseRows(offsets, (unique_keys & (_FEATURES - 1)).astype(np.intp), counts)


def _vectors(texts: pa.Array, model: LanguageModel) -> tuple[SparseRows, np.ndarray]:
    """Return each text's unit TF-IDF vector, using square-root TF, and its total n-gram count."""
    counts = _count_ngrams(texts, model.letters)
    weights = np.sqrt(counts.values) * model.idf[counts.columns]
    return counts._replace(values=weights).normalised(), counts.sums(counts.values)


def _compute_idf(
    labelled_df: DataFrame, lowercase_table: PortableBroadcast
) -> np.ndarray:
    """Compute smoothed IDF weights. The slot after the last n-gram holds the document count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_FEATURES + 1, dtype=np.int64)
        for batch in split_batches(batches, _BATCH_BYTES):
            feature_ids = _count_ngrams(batch["text"], lowercase_table.value).columns
            counts += np.append(
                np.bincount(feature_ids, minlength=_FEATURES), batch.num_rows
            )
        slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": slots, "count": counts[slots]})

    partial_counts = spread(labelled_df.select("text")).mapInArrow(
        count_partition, "slot long, count long"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_FEATURES + 1)
    counts[totals["slot"].to_numpy()] = totals["count"].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _sample_per_language(labelled_df: DataFrame, size: int) -> DataFrame:
    """Sample the `size` lowest-hash distinct texts per language, before shuffling any text."""
    hashed_df = labelled_df.withColumn("draw", F.xxhash64("text"))
    distinct_hashes = materialize(hashed_df.select("lang", "draw").distinct())
    totals = materialize(
        distinct_hashes.groupBy("lang").agg(F.count("*").alias("total"))
    )
    if totals.count() > _MAX_LANGUAGES:
        raise ValueError(f"lang has over {_MAX_LANGUAGES} values")
    # Hashes are uniform, so only the lowest few per language need to be shuffled and ranked.
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("total")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled_keys = (
        distinct_hashes.join(F.broadcast(totals), "lang")
        .where(expected_rank <= 2 * size + 50)
        .select("lang", "draw", rank.alias("rank"))
        .where(F.col("rank") <= size)
    )
    return hashed_df.join(
        F.broadcast(sampled_keys), ["lang", "draw"], "left_semi"
    ).distinct()


def _spherical_k_means(vectors: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `k` unit centroids and each vector's cosine similarity to the nearest one.

    `vectors` must already be in random order.
    """
    assignments = np.arange(vectors.height) % k
    for _ in range(_KMEANS_ITERATIONS):
        flat_indices = vectors.spread(assignments) * _FEATURES + vectors.columns
        sums = np.bincount(flat_indices, vectors.values, k * _FEATURES).reshape(
            k, _FEATURES
        )
        sums = sums[sums.any(axis=1)].astype(np.float32)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        similarities = vectors.times(centroids.T.copy())
        if len(centroids) < 2:
            break
        assignments = similarities.argmax(axis=1)
    return centroids, similarities.max(axis=1, initial=0)
