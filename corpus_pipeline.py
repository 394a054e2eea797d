"""Convert raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the data directory. Its result
is written to the shared checkpoint directory and read back, so losing an executor only reruns
tasks from the current stage. All stages except the last preserve their input columns, regardless
of name. Each processes full texts of any length and returns no rows for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyflow.llm import (
    exact_dedup,
    jobs,
    language_id,
    packing,
    simhash,
    substring_dedup,
)
from tallyflow.session import build_session
from tallyflow.sources.parquet import write_folder
from tallyflow.sources.scratch import Iterations, materialize, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that do not match any of the corpus's labelled languages.

    Texts with no letters, including null and empty texts, are also dropped. Duplicate rows and rows
    with a null id or `lang` are classified normally. If the corpus has no labels, every text that
    contains a letter is kept.
    """
    return language_id.drop_rejected(
        docs, language_id.fit(docs.where(~jobs.is_held_out()))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences.

    Keeps the lowest id, with nulls ordered last. Null and empty texts are treated as equal, and
    duplicate rows are reduced to one.
    """
    return exact_dedup.drop_duplicate_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of SimHash near-duplicates.

    Keeps the lowest id, with nulls ordered last and ties broken by text hash. Null, empty and blank
    texts form a single cluster, and duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents that become empty.

    Null and empty texts pass through unchanged. Null ids are ordered last. Rows with the same id,
    including duplicate rows, are not deduplicated against each other.
    """
    return substring_dedup.drop_duplicate_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields
    only the end token. A text is split only if it exceeds the sequence length.
    """
    return jobs.build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`."""
    return _apply_stages(STAGES, spark, sf_dir)


def export(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Write the full training dataset; `run` returns only the packing layout and checksums.

    `documents/` contains the cleaned texts, `sequences/` contains the tokens from
    `packing.assemble_sequences`, and `pieces/` maps each span of a sequence to its source document.
    """
    with scratch_scope():
        docs = write_folder(
            _apply_stages(STAGES[:-1], spark, sf_dir), f"{output_dir}/documents"
        )
        packed_df = materialize(packing.pack(jobs.tokenized_pieces(docs)))
        write_folder(packed_df.drop("ids"), f"{output_dir}/pieces")
        write_folder(packing.assemble_sequences(packed_df), f"{output_dir}/sequences")


def _apply_stages(
    stages: Sequence[tuple[str, Stage]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = jobs.read_input(spark, sf_dir)
    checkpointer = Iterations(spark, "corpus")
    for _, stage in stages:
        with scratch_scope():
            docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="the folder for the cleaned documents and their sequences"
    )
    args = parser.parse_args()
    export(build_session("corpus-pipeline"), args.data, args.output)


if __name__ == "__main__":
    main()
