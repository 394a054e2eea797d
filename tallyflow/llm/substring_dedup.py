"""Cross-document passage deduplication using MinHash LSH on paragraphs.

Distinct paragraphs that collide in a band are verified by exact Jaccard similarity and clustered
into connected components. Each component is kept only in the earliest document it appears in.

Paragraph similarity misses passages pasted into the middle of a paragraph or across several. To
catch these, every sliding window of words is also treated as a paragraph, with a threshold of 1.

The first pass over the texts shuffles only keys. The second pass revisits only the documents with
a collision and extracts only the colliding passages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyflow.llm.arrays import to_list_array, concat_ranges
from tallyflow.llm.documents import (
    IDENTITY_COLUMNS,
    wrap_rows,
    identity_columns,
    skew_safe_join,
    split_batches,
    spread,
    sanitize_text,
)
from tallyflow.llm.linking import filter_colliding_members, similar_components
from tallyflow.llm.minhash import (
    Passages,
    Spans,
    required_bands,
    make_jaccard_predicate,
)
from tallyflow.llm.words import Words, split_words
from tallyflow.operators.skew import semi_join
from tallyflow.session import session_settings
from tallyflow.sources.scratch import materialize, releases_scratch

_BLOCK_PARAGRAPHS = 1024
_BLOCK_WORDS = 2**19
_TEXT_END = 2**31 - 1

# Every step is materialized, so its shuffle files can be deleted without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SKETCH_SCHEMA = """place long, version long, digest binary, window_keys array<long>,
    paragraphs array<struct<item: long, start: int, stop: int, buckets: array<long>>>"""
_CANDIDATES_SCHEMA = """place long, version long, windows array<struct<key: int, hash: long, start: int>>,
    paragraphs array<struct<item: long, payload: array<long>>>"""
_SPAN_TYPE = pa.struct({"start": pa.int32(), "stop": pa.int32()})
_REMOVAL_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


class DedupConfig(NamedTuple):
    """Deduplication settings. `recall` is the probability of finding a pair exactly at `threshold`."""

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999

    def passages(self, texts: pa.Array) -> Passages:
        """Return the passages of `texts` that are eligible for deduplication."""
        return Passages(texts, self.min_words, min(self.shingle_words, self.min_words))


def find_duplicate_passages(
    docs: DataFrame, repeats: DedupConfig = DedupConfig()
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `removed_words` and `removed_spans` for each row.

    Words are split on ASCII whitespace and paragraphs on line feeds. A paragraph of at least
    `min_words` is removed if its component appears in an earlier document, as is any sequence of
    `min_words` words found in an earlier document. Spans are zero-based word ranges excluding `stop`.

    "Earlier" means a strictly lower id, so duplicates within a document are kept, and rows with the
    same id (including null) are not deduplicated against each other. A null text stays null.
    """
    deduplicated = _deduplicate_passages(docs.select("doc_id", "text"), repeats)
    removed_words = F.aggregate(
        "spans", F.lit(0), lambda total, span: total + span.stop - span.start
    )
    return deduplicated.select(
        F.col("row.doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", "row.text").alias("text"),
        removed_words.cast("long").alias("removed_words"),
        F.col("spans").alias("removed_spans"),
    )


def drop_duplicate_passages(
    docs: DataFrame, repeats: DedupConfig = DedupConfig()
) -> DataFrame:
    """Remove the passages found by `find_duplicate_passages`, dropping rows that lose every word.

    If `docs` has an `n_chars` column, it is recomputed for rows whose text changed.
    """
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        _deduplicate_passages(docs, repeats)
        .where(~F.col("text").eqNullSafe(""))
        .select(
            F.when(F.col("text").isNull(), F.col("row"))
            .otherwise(updated_row)
            .alias("row")
        )
        .select("row.*")
    )


def _deduplicate_passages(docs: DataFrame, repeats: DedupConfig) -> DataFrame:
    """Return each original `row`, its removed `spans` and its new `text` (null if unchanged)."""
    with session_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        spans = _find_duplicate_spans(
            docs.select(*identity_columns(), sanitize_text().alias("text")), repeats
        )

    @F.arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts, "spans": spans})])
        return pa.concat_arrays(
            [_remove_spans(batch, repeats.min_words) for batch in batches]
        )

    affected_text = F.when(
        F.col("spans").isNotNull(), sanitize_text("row.text")
    ).otherwise("")
    rows = wrap_rows(docs).join(spans, list(IDENTITY_COLUMNS), "left")
    return rows.select(
        "row", F.inline(F.array(remove_spans_udf(affected_text, "spans")))
    )


@releases_scratch
def _find_duplicate_spans(texts: DataFrame, repeats: DedupConfig) -> DataFrame:
    """Return the identity columns and duplicate `spans` of affected documents. Spans may overlap."""
    sketches = materialize(_compute_sketches(texts, repeats))
    exact_duplicates = materialize(
        _filter_later_occurrences(sketches, ["digest"])
        .select(*IDENTITY_COLUMNS)
        .distinct()
    )

    paragraphs = sketches.select(*IDENTITY_COLUMNS, F.inline("paragraphs"))
    colliding_members = filter_colliding_members(_band_members(paragraphs))
    candidate_paragraphs = materialize(
        semi_join(paragraphs.drop("buckets"), colliding_members.select("item"))
    )
    keys = _shared_window_keys(sketches).union(
        candidate_paragraphs.select(*IDENTITY_COLUMNS, "item")
    )
    # Exact duplicate documents are removed in full, so their passages need no comparison.
    keys_by_doc = keys.groupBy(*IDENTITY_COLUMNS).agg(
        F.collect_set("key").alias("keys")
    )
    keys_by_doc = materialize(
        keys_by_doc.join(exact_duplicates, list(IDENTITY_COLUMNS), "left_anti")
    )
    candidates = materialize(
        _extract_candidates(texts.join(keys_by_doc, list(IDENTITY_COLUMNS)), repeats)
    )

    shingled = candidates.select(F.inline("paragraphs")).dropDuplicates(["item"])
    payloads = shingled.withColumn("payload", F.array_distinct("payload"))
    components = similar_components(
        colliding_members,
        payloads,
        lambda shingles: make_jaccard_predicate(shingles, repeats.threshold),
    )
    paragraph_matches = _filter_later_occurrences(
        skew_safe_join(candidate_paragraphs, components, ["item"]), ["component"]
    )
    window_matches = _filter_later_occurrences(
        candidates.select(*IDENTITY_COLUMNS, F.inline("windows")), ["key", "hash"]
    )
    spans = (
        paragraph_matches.select(*IDENTITY_COLUMNS, "start", "stop")
        .union(
            window_matches.select(
                *IDENTITY_COLUMNS, "start", F.col("start") + repeats.min_words
            )
        )
        .union(exact_duplicates.select(*IDENTITY_COLUMNS, F.lit(0), F.lit(_TEXT_END)))
    )
    return materialize(
        spans.groupBy(*IDENTITY_COLUMNS).agg(
            F.collect_set(F.struct("start", "stop")).alias("spans")
        )
    )


def _filter_later_occurrences(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose `keys` also occur in a row with a lower `place`."""
    bounds = df.groupBy(*keys).agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    duplicate_keys = bounds.where(F.col("first") < F.col("last")).drop("last")
    return (
        skew_safe_join(df, duplicate_keys, keys)
        .where(F.col("place") > F.col("first"))
        .drop("first")
    )


def _band_members(paragraphs: DataFrame) -> DataFrame:
    load = F.greatest(
        (F.col("stop") - F.col("start")) / _BLOCK_WORDS, F.lit(1 / _BLOCK_PARAGRAPHS)
    )
    distinct_paragraphs = paragraphs.select(
        "item", load.alias("load"), "buckets"
    ).distinct()
    return distinct_paragraphs.select(
        F.explode("buckets").alias("bucket"), "item", "load"
    )


def _shared_window_keys(sketches: DataFrame) -> DataFrame:
    """Return each document's identity columns with every window `key` it shares with a different text."""
    keys = sketches.select(*IDENTITY_COLUMNS, F.explode("window_keys").alias("key"))
    versions = keys.groupBy("key").agg(
        (F.min("version") < F.max("version")).alias("differ")
    )
    return skew_safe_join(keys, versions.where("differ").select("key"), ["key"]).select(
        *IDENTITY_COLUMNS, "key"
    )


def _compute_sketches(texts: DataFrame, repeats: DedupConfig) -> DataFrame:
    """Compute each row's text digest, window MinHash keys and paragraph LSH buckets."""
    num_bands = required_bands(repeats.threshold, repeats.recall)

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            passages = repeats.passages(batch["text"])
            (runs, keys), spans = passages.window_runs(), passages.paragraphs()
            start = _start_in_text(spans, passages.words)
            buckets = passages.band_keys(spans, num_bands).ravel()
            paragraphs = _to_struct_array(
                item=passages.content_ids(spans),
                start=start.astype(np.int32),
                stop=(start + spans.length).astype(np.int32),
                buckets=to_list_array(
                    buckets, np.arange(0, len(buckets) + 1, num_bands)
                ),
            )
            yield (
                batch.drop_columns("text")
                .append_column("window_keys", _group_by_text(keys, runs.text, batch))
                .append_column(
                    "paragraphs", _group_by_text(paragraphs, spans.text, batch)
                )
            )

    texts_with_digest = spread(texts).withColumn("digest", F.unhex(F.md5("text")))
    return texts_with_digest.mapInArrow(sketch_partition, _SKETCH_SCHEMA)


def _extract_candidates(texts: DataFrame, repeats: DedupConfig) -> DataFrame:
    """Extract the windows and shingled paragraphs that match each row's `keys`."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            passages = repeats.passages(batch["text"])
            candidate_keys = batch["keys"].flatten().to_numpy()
            yield (
                batch.select(list(IDENTITY_COLUMNS))
                .append_column(
                    "windows",
                    _group_by_text(
                        *_candidate_windows(passages, candidate_keys), batch
                    ),
                )
                .append_column(
                    "paragraphs",
                    _group_by_text(
                        *_candidate_paragraphs(passages, candidate_keys), batch
                    ),
                )
            )

    return texts.mapInArrow(extract_partition, _CANDIDATES_SCHEMA)


def _candidate_windows(
    passages: Passages, candidate_keys: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    runs, keys = passages.window_runs()
    is_candidate = np.isin(keys, candidate_keys)
    runs = runs.where(is_candidate)
    keys = keys[is_candidate]
    windows = _to_struct_array(
        key=np.repeat(keys.astype(np.int32), runs.length),
        hash=passages.window_hashes()[concat_ranges(runs.first, runs.length)],
        start=concat_ranges(_start_in_text(runs, passages.words), runs.length).astype(
            np.int32
        ),
    )
    return windows, np.repeat(runs.text, runs.length)


def _candidate_paragraphs(
    passages: Passages, candidate_keys: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    spans = passages.paragraphs()
    spans = spans.where(np.isin(passages.content_ids(spans), candidate_keys))
    shingles, offsets = passages.shingles(spans)
    payload = to_list_array(shingles.view(np.int64), offsets)
    return (
        _to_struct_array(item=passages.content_ids(spans), payload=payload),
        spans.text,
    )


def _start_in_text(spans: Spans, words: Words) -> np.ndarray:
    return spans.first - words.offsets[spans.text]


def _to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def _group_by_text(
    values: pa.Array, text_indices: np.ndarray, batch: pa.RecordBatch
) -> pa.ListArray:
    return to_list_array(
        values, np.searchsorted(text_indices, np.arange(batch.num_rows + 1))
    )


def _remove_spans(batch: pa.RecordBatch, min_words: int) -> pa.StructArray:
    """Merge each row's spans and remove them from its text. Rows without spans get a null text."""
    words = split_words(batch["text"])
    results = [{"text": None, "spans": []}] * batch.num_rows
    for row in np.flatnonzero(np.diff(words.offsets) >= min_words):
        text_start, text_stop = words.offsets[row : row + 2]
        starts, stops = (
            field.to_numpy() for field in batch["spans"][row].values.flatten()
        )
        coverage_deltas = np.bincount(starts, minlength=text_stop - text_start + 1)
        coverage_deltas -= np.bincount(
            np.minimum(stops, text_stop - text_start), minlength=len(coverage_deltas)
        )
        boundaries = np.flatnonzero(
            np.diff(coverage_deltas.cumsum() > 0, prepend=False)
        )
        results[row] = {
            "text": _join_word_ranges(
                words,
                np.array([text_start, *(text_start + boundaries), text_stop]).reshape(
                    -1, 2
                ),
            ),
            "spans": [
                {"start": start, "stop": stop}
                for start, stop in boundaries.reshape(-1, 2)
            ],
        }
    return pa.array(results, _REMOVAL_RESULT_TYPE)


def _join_word_ranges(words: Words, ranges: np.ndarray) -> bytes:
    """Join word ranges with a line feed if the removed gap contained one, otherwise a space."""
    parts, end_byte = [], None
    for start, stop in ranges[ranges[:, 0] < ranges[:, 1]]:
        if end_byte is not None:
            parts.append(
                b"\n"
                if ord("\n") in words.utf8[end_byte : words.starts[start]]
                else b" "
            )
        end_byte = words.stops[stop - 1]
        parts.append(words.utf8[words.starts[start] : end_byte].tobytes())
    return b"".join(parts)
