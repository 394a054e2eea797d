"""Cluster similar errors into families using MinHash LSH and connected components.

Masking numbers does not group messages that differ by a name. Here two signatures are linked if
they share most of their words, or if their stack traces share most of their lines. A family is a
connected component of the resulting graph and can span services.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.measures import row_count
from tallyflow.functions.text import mask_numbers, signature, words
from tallyflow.functions.times import WEEK, add_interval
from tallyflow.operators.components import connected_components
from tallyflow.operators.ordered import MergeableAggregate, with_group_aggregates
from tallyflow.operators.ranking import first_per_group
from tallyflow.operators.reliability import service_errors
from tallyflow.sources.scratch import materialize

MIN_SIMILARITY = 0.6

# With two hashes per band, texts at the similarity threshold share a bucket 99.9% of the time.
_BANDS = 16
_TEXTS_PER_BLOCK = 1024


def cluster_errors(
    events: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return the error count and `family` for each signature and service.

    A family is named after its most frequent signature. Timestamps use broker ingestion time,
    since a single skewed clock would make a new family look years old.
    """
    errors = service_errors(events).withColumn("signature", signature("message"))
    signature_stats = materialize(
        errors.groupBy("signature", "service").agg(
            row_count().alias("errors"),
            F.min("ingest_ts").alias("first_seen"),
            F.max("ingest_ts").alias("last_seen"),
        )
    )
    members = _with_component(
        signature_stats,
        _find_components(_token_sets(signature_stats, errors), min_similarity),
    )
    signature_counts = members.groupBy(
        "component", F.col("signature").alias("family")
    ).agg(F.sum("errors").alias("size"))
    family_names = first_per_group(
        signature_counts, ["component"], [F.desc("size"), "family"]
    )
    return members.join(family_names.hint("rebalance"), "component").select(
        "family", *signature_stats.columns
    )


def describe_families(members: DataFrame, new_within: timedelta = WEEK) -> DataFrame:
    """Return one summary row per family.

    `is_new` flags families first seen less than `new_within` before the latest error overall.
    """
    new_cutoff = add_interval(members.agg(F.max("last_seen")).scalar(), -new_within)
    return (
        members.groupBy("family")
        .agg(
            F.count_distinct("signature").alias("signature_count"),
            F.count_distinct("service").alias("service_count"),
            F.sum("errors").alias("error_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("is_new", F.col("first_seen") > new_cutoff)
    )


def _token_sets(signature_stats: DataFrame, errors: DataFrame) -> DataFrame:
    """Build hashed token sets from each signature's words and each distinct stack trace's lines."""

    def hash_tokens(tokens: Column) -> Column:
        distinct_tokens = F.array_distinct(F.array_remove(tokens, ""))
        return F.transform(distinct_tokens, lambda token: F.xxhash64(token)).alias(
            "tokens"
        )

    signature_tokens = signature_stats.select(
        "signature", hash_tokens(words("signature"))
    )
    masked_lines = F.transform(F.split("message", "\n"), mask_numbers)
    trace_tokens = errors.where(F.col("message").contains("\n")).select(
        "signature", hash_tokens(masked_lines)
    )
    return materialize(signature_tokens.unionByName(trace_tokens).distinct()).where(
        F.size("tokens") > 0
    )


def _find_components(token_sets: DataFrame, min_similarity: float) -> DataFrame:
    """Find the connected components of similar texts that share a MinHash bucket.

    The first pass compares each text with one representative of its bucket, which is linear and
    merges nearly all similar texts. Only texts still in different components are compared pairwise.
    """
    band = F.col("band")

    def minhash(hash_index: int) -> Column:
        return F.array_min(
            F.transform(
                "tokens", lambda token: F.xxhash64(token, band, F.lit(hash_index))
            )
        )

    bucketed = token_sets.withColumn(
        "band", F.explode(F.lit(list(range(_BANDS))))
    ).withColumn("bucket", F.xxhash64(minhash(0), minhash(1)))
    candidate = F.struct(
        F.xxhash64("tokens", band).alias("draw"), "signature", "tokens"
    )
    representative_pairs = with_group_aggregates(
        bucketed, ["bucket"], ["tokens"], other=MergeableAggregate(F.min, candidate)
    )
    initial_components = connected_components(
        _find_similarity_edges(representative_pairs, min_similarity)
    )
    cross_component_pairs = _pairs_across_components(
        materialize(_with_component(bucketed, initial_components))
    )
    missed_edges = materialize(
        _find_similarity_edges(cross_component_pairs, min_similarity)
    )
    return (
        initial_components
        if missed_edges.isEmpty()
        else connected_components(initial_components.union(missed_edges))
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("signature", "component"), "signature", "left")
    return joined.withColumn("component", F.coalesce("component", "signature"))


def _pairs_across_components(texts: DataFrame) -> DataFrame:
    """Generate candidate pairs of texts that share a bucket but not a component.

    Each bucket is salted into blocks of bounded size. Texts outside the bucket's largest component
    are replicated to every block and paired with each `other` text from a different component.
    """
    component_sizes = texts.groupBy("bucket", "component").agg(
        row_count().alias("texts")
    )
    bucket_stats = component_sizes.groupBy("bucket").agg(
        row_count().alias("components"),
        F.max(F.struct("texts", "component"))["component"].alias("largest"),
        F.ceil(F.sum("texts") / _TEXTS_PER_BLOCK).alias("lots"),
    )
    candidates = texts.join(
        bucket_stats.where(F.col("components") > 1).hint("rebalance"), "bucket"
    )
    salted = candidates.select(
        "bucket",
        F.pmod(F.xxhash64("tokens"), "lots").alias("lot"),
        F.struct("signature", "tokens", "component").alias("other"),
    )
    return (
        candidates.where(F.col("component") != F.col("largest"))
        .withColumn("lot", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)))
        .join(salted, ["bucket", "lot"])
        .where(F.col("component") != F.col("other.component"))
    )


def _find_similarity_edges(pairs: DataFrame, min_similarity: float) -> DataFrame:
    intersection_size = F.size(F.array_intersect("tokens", "other.tokens"))
    is_similar = (
        intersection_size / F.size(F.array_union("tokens", "other.tokens"))
        >= min_similarity
    )
    return pairs.where(is_similar).select(
        "signature", F.col("other.signature").alias("similar")
    )
