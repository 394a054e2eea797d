"""Corpus jobs. Each applies one operator to a full input table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm import (
    byte_bpe,
    exact_dedup,
    impact_search,
    language_id,
    line_dedup,
    packing,
    pseudo_likelihood,
    simhash,
    substring_dedup,
    toxicity,
)
from tallyflow.llm.token_cache import resolve_tokenizer_path
from tallyflow.sources.parquet import table_path

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_input(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels` or `embeddings` table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split, based on the CRC-32 of its id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document to count tokens and verify that tokenization is lossless.

    Returns `doc_id`, `n_tokens`, `ids_sha256` (of the comma-separated ids) and `decoded_sha256`.
    """
    vocabulary = byte_bpe.load_vocabulary(
        resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir)
    )
    return byte_bpe.encode(
        read_input(spark, data_dir), vocabulary, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone, training on 80% of the documents.

    Returns `doc_id`, `held_out`, `lang_pred`, the cosine similarity `score` and `rejected`.
    """
    docs = read_input(spark, data_dir)
    predictions = language_id.identify_languages(
        docs, language_id.fit(docs.where(~is_held_out()))
    )
    held_out = is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few 4,096-token training sequences as possible."""
    return build_packing_plan(read_input(spark, data_dir), tokenizer_dir)


def tokenized_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents, append the end-of-document id and split to fit a training sequence."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return packing.tokenize_and_split(docs, tokenizer_path, END_OF_DOCUMENT_ID)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return `doc_id`, `piece`, `start`, `length`, `ids_crc32`, `sequence_id`, `offset` per piece."""
    pieces = tokenized_pieces(docs, tokenizer_dir)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag toxic documents with a cascade trained on `labels`: junk first, then toxic given junk.

    Returns `doc_id`, `toxic`, `toxic_probability` and `junk_probability`.
    """
    docs = read_input(spark, data_dir)
    labels = read_input(spark, data_dir, "labels").withColumn(
        "junk", F.col("quality") == 0
    )
    scored_df = toxicity.score(docs, toxicity.fit(docs, labels, ["junk", "toxic"]))
    is_toxic = (F.col("toxic_probability") > 0.5).alias("toxic")
    return scored_df.select("doc_id", is_toxic, "toxic_probability", "junk_probability")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by a SimHash Hamming distance of at most 4.

    Returns `doc_id`, `fingerprint` (16 hex digits) and `component_id` (the component's lowest id).
    """
    hex_digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return simhash.near_duplicates(read_input(spark, data_dir)).withColumn(
        "fingerprint", hex_digits
    )


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's fluency with a masked language model trained on the full corpus.

    Returns `doc_id`, `n_tokens`, `log_likelihood` and `pseudo_perplexity`.
    """
    docs = read_input(spark, data_dir)
    return pseudo_likelihood.score(docs, pseudo_likelihood.fit(docs))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Find the exact top 10 inner-product matches for each id divisible by `query_every`.

    Returns `query_id`, `rank`, `vec_id` and `score`, with components quantised to units of 1/1024.
    """
    vectors = impact_search.quantise_embeddings(
        read_input(spark, data_dir, "embeddings")
    )
    return impact_search.top_k(
        vectors.where(F.col("vec_id") % query_every == 0), vectors
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that also appear in an earlier document.

    Returns `doc_id`, the remaining `text`, `removed_lines` and their `source_ids`.
    """
    return line_dedup.remove_common_blocks(read_input(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after normalising whitespace, and mark which document to keep.

    Returns `doc_id`, `keep_id`, `group_size`, `kept` and the normalised text's `text_sha256`.
    """
    groups = exact_dedup.group_copies(
        read_input(spark, data_dir).select("doc_id", "text"),
        lambda row: F.sha2(exact_dedup.normalised(row["text"]), 256),
    )
    return groups.withColumnRenamed("payload", "text_sha256")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document.

    Returns `doc_id`, the remaining `text`, `removed_words` and `removed_spans`.
    """
    return substring_dedup.find_duplicate_passages(read_input(spark, data_dir))
