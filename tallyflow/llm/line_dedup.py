"""Line deduplication by aligning overlapping documents with patience diff.

Every common block consists of minimal runs of lines that reach the minimum block size, so only
documents that share a run are candidates for alignment. A document is first aligned with the
earliest document containing each of its runs, which usually removes the run. For lines that remain,
the candidate set grows until it covers every document sharing their runs. This removes the same
lines as an all-pairs alignment.

Pairs are aligned on line digests alone; texts are shuffled once, to delete the common blocks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.arrays import (
    chain_hashes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from tallyflow.llm.documents import (
    IDENTITY_COLUMNS,
    identity_columns,
    skew_safe_join,
    select_texts,
)
from tallyflow.operators.skew import semi_join
from tallyflow.sources.scratch import materialize, releases_scratch

_CANDIDATE_GROWTH_FACTOR = 8


@releases_scratch
def remove_common_blocks(docs: DataFrame, min_block_bytes: int = 24) -> DataFrame:
    """Remove every block of at least `min_block_bytes` that aligns with an earlier document.

    Returns `doc_id`, the remaining `text`, `removed_lines` and `source_ids` for each row of `docs`.
    Lines are split on line feeds, numbered from 0, and compared after trimming spaces, tabs and
    carriage returns. `source_ids` covers all removed lines, but other documents may contain them too.

    "Earlier" means a strictly smaller id, so rows with the same id, null or not, are never
    deduplicated against each other. Null and empty texts are returned as empty strings.
    """
    lines_df = select_texts(docs).select(
        "doc_id", *identity_columns(), F.split("text", "\n").alias("lines")
    )
    signatures = lines_df.select(
        *IDENTITY_COLUMNS, F.transform("lines", _line_signature).alias("outline")
    )
    signatures = materialize(signatures.dropDuplicates(list(IDENTITY_COLUMNS)))
    runs = _shortest_runs(signatures, min_block_bytes).union(
        _whole_text_runs(signatures, min_block_bytes)
    )
    duplicate_runs = materialize(_find_duplicate_runs(materialize(runs)))
    removals = materialize(
        _find_common_lines(duplicate_runs, signatures, min_block_bytes)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            F.sort_array(F.collect_set("line")).alias("removed_lines"),
            F.sort_array(F.collect_set("source_id")).alias("source_ids"),
        )
    )

    removed = F.coalesce("removed_lines", F.array().cast("array<int>"))
    remaining = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), removed)
    # Force a sort-merge join: removals grow with the corpus but compress enough to look broadcastable.
    return lines_df.join(removals.hint("merge"), list(IDENTITY_COLUMNS), "left").select(
        "doc_id",
        F.array_join(
            F.transform(remaining, lambda line: F.get("lines", line)), "\n"
        ).alias("text"),
        removed.alias("removed_lines"),
        F.coalesce("source_ids", F.array().cast("array<long>")).alias("source_ids"),
    )


def patience_diff(
    earlier: Sequence[Hashable], later: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the index pairs of aligned lines, in ascending order on both sides.

    The common prefix and suffix are matched first. Between them, the longest common subsequence of
    lines that are unique on both sides provides anchors, and each gap is aligned the same way.
    """
    matches = []
    gaps = [(0, len(earlier), 0, len(later))]
    while gaps:
        a_lo, a_hi, b_lo, b_hi = gaps.pop()
        while a_lo < a_hi and b_lo < b_hi and earlier[a_lo] == later[b_lo]:
            matches.append((a_lo, b_lo))
            a_lo, b_lo = a_lo + 1, b_lo + 1
        while a_lo < a_hi and b_lo < b_hi and earlier[a_hi - 1] == later[b_hi - 1]:
            a_hi, b_hi = a_hi - 1, b_hi - 1
            matches.append((a_hi, b_hi))
        unique = _unique_matches(earlier[a_lo:a_hi], later[b_lo:b_hi])
        if anchors := [
            (a_lo + i, b_lo + j) for i, j in _longest_increasing_subsequence(unique)
        ]:
            matches += anchors
            gap_bounds = pairwise([(a_lo - 1, b_lo - 1), *anchors, (a_hi, b_hi)])
            gaps += [
                (start[0] + 1, stop[0], start[1] + 1, stop[1])
                for start, stop in gap_bounds
            ]
    return sorted(matches)


def _unique_matches(earlier: Sequence, later: Sequence) -> list[tuple[int, int]]:
    earlier_counts = Counter(earlier)
    later_counts = Counter(later)
    later_positions = {line: j for j, line in enumerate(later)}
    return [
        (i, later_positions[line])
        for i, line in enumerate(earlier)
        if earlier_counts[line] == later_counts[line] == 1
    ]


def _longest_increasing_subsequence(
    matches: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find the longest subsequence of `matches` with increasing second index, by patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = []
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        chains[pile : pile + 1] = [(match, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        match, chain = chain
        subsequence.append(match)
    return subsequence[::-1]


def _line_signature(line: Column) -> Column:
    content = F.btrim(line, F.lit(" \t\r"))
    return F.struct(
        F.unhex(F.md5(content)).alias("digest"), F.octet_length(content).alias("size")
    )


def _shortest_runs(signatures: DataFrame, min_bytes: int) -> DataFrame:
    """Pair each `line` with the hash of each minimal `run` that contains it and reaches `min_bytes`.

    Any block containing the line includes one of these runs, so only documents that share one of
    them can cause its removal.
    """

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line_counts = batch["size"].value_lengths().to_numpy()
            hashes = batch["hash"].flatten().to_numpy().view(np.uint64)
            line, first, last = _minimal_run_bounds(
                batch["size"].flatten().to_numpy(), line_counts, min_bytes
            )
            prefix_sums = np.cumsum(chain_hashes(np.roll(hashes, 1), hashes))
            run_hashes = hashes[first] + prefix_sums[last] - prefix_sums[first]
            doc_idx = parent_indices(line_counts)[line]
            yield (
                batch.select(list(IDENTITY_COLUMNS))
                .take(doc_idx)
                .append_column("run", pa.array(run_hashes.view(np.int64)))
                .append_column(
                    "line",
                    pa.array(
                        line - lengths_to_offsets(line_counts)[doc_idx], pa.int32()
                    ),
                )
            )

    line_hashes = F.transform(
        "outline.digest", lambda digest: F.xxhash64(digest)
    ).alias("hash")
    return signatures.select(*IDENTITY_COLUMNS, line_hashes, "outline.size").mapInArrow(
        hash_runs, "place long, version long, run long, line int"
    )


def _minimal_run_bounds(
    line_sizes: np.ndarray, line_counts: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return three rows: a line index, and the first and last line of a minimal run containing it.

    `line_counts` is the number of lines per document. A minimal run reaches `min_bytes` with no
    other line to spare: it starts or ends at the line, or needs both of its end lines.
    """
    lines = np.arange(len(line_sizes))
    byte_offsets = lengths_to_offsets(line_sizes)
    doc_idx = parent_indices(line_counts)
    last = np.maximum(
        np.searchsorted(byte_offsets, byte_offsets[:-1] + min_bytes) - 1, lines
    )
    first = np.minimum(
        np.searchsorted(byte_offsets, byte_offsets[1:] - min_bytes, side="right") - 1,
        lines,
    )
    doc_offsets = lengths_to_offsets(line_counts)
    start_lines = lines[last < doc_offsets[doc_idx + 1]]
    end_lines = lines[(first >= doc_offsets[doc_idx]) & (first < lines)]
    minimal_starts = start_lines[first[last[start_lines]] == start_lines]
    interior_counts = (last[minimal_starts] - minimal_starts - 1).clip(0)
    enclosing_starts = np.repeat(minimal_starts, interior_counts)
    return np.hstack(
        [
            (start_lines, start_lines, last[start_lines]),
            (end_lines, first[end_lines], end_lines),
            (
                concat_ranges(minimal_starts + 1, interior_counts),
                enclosing_starts,
                last[enclosing_starts],
            ),
        ]
    )


def _whole_text_runs(signatures: DataFrame, min_bytes: int) -> DataFrame:
    """Emit each text of at least `min_bytes` as an extra `run` for its first `line`."""
    total_bytes = F.aggregate("outline.size", F.lit(0), lambda acc, line: acc + line)
    run = F.col("version").alias("run")
    line = F.lit(0).alias("line")
    return signatures.where(total_bytes >= min_bytes).select(
        *IDENTITY_COLUMNS, run, line
    )


def _find_duplicate_runs(runs: DataFrame) -> DataFrame:
    """Return runs shared across document ids, with their count (`mentions`) and earliest `source`."""
    run_stats = (
        runs.groupBy("run")
        .agg(
            F.min(F.struct(*IDENTITY_COLUMNS)).alias("source"),
            F.max("place").alias("last"),
            F.count("*").alias("mentions"),
        )
        .where(F.col("source.place") < F.col("last"))
    )
    # Force a sort-merge join: duplicate runs may look few enough to broadcast but grow with the corpus.
    return skew_safe_join(runs, run_stats.drop("last").hint("merge"), ["run"])


def _find_common_lines(
    duplicate_runs: DataFrame, signatures: DataFrame, min_block_bytes: int
) -> DataFrame:
    """Run `_align_lines` on growing candidate sets until no other pair could add a line."""
    pending = duplicate_runs.where(F.col("source.place") < F.col("place"))
    all_matches = new_matches = materialize(
        _align_lines(pending, signatures, min_block_bytes)
    )
    num_buckets = 1
    while True:
        pending = pending.where(F.col("mentions") > num_buckets).drop("source")
        pending = materialize(
            pending.join(
                new_matches.hint("merge"), [*IDENTITY_COLUMNS, "line"], "left_anti"
            )
        )
        if pending.isEmpty():
            return all_matches
        num_buckets *= _CANDIDATE_GROWTH_FACTOR
        sources = _earliest_source_per_bucket(
            semi_join(duplicate_runs, pending.select("run")), num_buckets
        )
        pairs = skew_safe_join(pending, sources, ["run"]).where(
            F.col("source.place") < F.col("place")
        )
        new_matches = materialize(_align_lines(pairs, signatures, min_block_bytes))
        all_matches = all_matches.union(new_matches)


def _earliest_source_per_bucket(
    duplicate_runs: DataFrame, num_buckets: int
) -> DataFrame:
    """Hash each run's documents into buckets and return the earliest per bucket as `source`.

    If a run occurs at most `num_buckets` times, all of its documents are returned.
    """
    doc_key = F.struct(*IDENTITY_COLUMNS)
    bucket = F.pmod(F.xxhash64(*IDENTITY_COLUMNS), F.lit(num_buckets))
    singleton_key = F.when(F.col("mentions") <= num_buckets, doc_key)
    earliest = duplicate_runs.groupBy("run", bucket, singleton_key).agg(
        F.min(doc_key).alias("source")
    )
    return earliest.select("run", "source")


def _align_lines(
    pairs: DataFrame, signatures: DataFrame, min_block_bytes: int
) -> DataFrame:
    """Return each `line` in a block that a document shares with its `source`, plus the `source_id`."""

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [
                _matching_block_lines(
                    earlier.as_py(), later.as_py(), line_sizes.as_py(), min_block_bytes
                )
                for earlier, later, line_sizes in zip(
                    batch["earlier"], batch["digest"], batch["size"]
                )
            ]
            keys = batch.select([*IDENTITY_COLUMNS, "source_id"])
            yield keys.append_column("lines", pa.array(lines, pa.list_(pa.int32())))

    sources = signatures.select(
        F.struct(*IDENTITY_COLUMNS).alias("source"),
        F.col("place").alias("source_id"),
        F.col("outline.digest").alias("earlier"),
    )
    return (
        pairs.select(*IDENTITY_COLUMNS, "source")
        .distinct()
        .join(signatures.hint("merge"), list(IDENTITY_COLUMNS))
        .join(sources.hint("merge"), "source")
        .select(
            *IDENTITY_COLUMNS, "source_id", "earlier", "outline.digest", "outline.size"
        )
        .mapInArrow(
            align_partition,
            "place long, version long, source_id long, lines array<int>",
        )
        .select(*IDENTITY_COLUMNS, "source_id", F.explode("lines").alias("line"))
    )


def _matching_block_lines(
    earlier: list, later: list, line_sizes: list[int], min_bytes: int
) -> list[int]:
    """Return the line indices of `later` in contiguous matching blocks of at least `min_bytes`."""
    matches = enumerate(patience_diff(earlier, later))
    runs = groupby(
        matches, lambda entry: (entry[1][0] - entry[0], entry[1][1] - entry[0])
    )
    blocks = ([line for _, (_, line) in run] for _, run in runs)
    large_blocks = (
        block
        for block in blocks
        if sum(line_sizes[line] for line in block) >= min_bytes
    )
    return [line for block in large_blocks for line in block]
