"""Packing tokenized documents into training sequences by best-two-fit (Friesen and Langston, 1991).

A sequence is filled greedily with the longest pieces that fit. Its smallest piece is then swapped
for two unpacked pieces if they leave less unused space. Pieces are randomly assigned to shards of
bounded size, which all have the same length distribution and are packed in parallel.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from tallyflow.llm.documents import split_batches, spread, select_texts
from tallyflow.llm.shared import PortableBroadcast
from tallyflow.llm.word_tokenizer import WordTokenizer
from tallyflow.sources.scratch import materialize

SEQUENCE_TOKENS = 4096

_SHARD_PIECES = 2**16
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each row of `docs`, append `end_id`, and split into pieces of up to `capacity` tokens.

    Returns `doc_id`, `piece` (from 0), `start`, `length` and `ids` as little-endian 32-bit integers.
    A null or empty text yields only `end_id`, and duplicate rows yield duplicate pieces. The
    tokenizer must meet the requirements described in `WordTokenizer`.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    WordTokenizer(definition).verify()
    definition_bc = PortableBroadcast(docs.sparkSession, definition)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition_bc.value)
        for batch in split_batches(batches, 2**21):
            yield _build_pieces_batch(
                batch["doc_id"], tokenizer.encode(batch["text"]), end_id, capacity
            )

    return spread(select_texts(docs)).mapInArrow(tokenize_partition, _PIECES_SCHEMA)


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_shard: int = _SHARD_PIECES,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, filling each sequence contiguously from 0.

    Only `doc_id`, `piece` and `length` are sent to the packing tasks, about `pieces_per_shard` rows
    each. A length that is null or outside [1, `capacity`] raises an error.
    """
    row_id = F.monotonically_increasing_id().alias("serial")
    indexed = materialize(pieces.select(F.struct("*").alias("row"), row_id))
    num_shards = max(math.ceil(indexed.count() / pieces_per_shard), 1)

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in ("doc_id", "piece", "serial")]
        )
        lengths = shard["length"].to_pylist()
        sequence_ids, offsets = np.empty((2, len(lengths)), dtype=np.int64)
        for bin_idx, bin_pieces in enumerate(best_two_fit(lengths, capacity)):
            offset = 0
            for piece in bin_pieces:
                sequence_ids[piece], offsets[piece] = bin_idx, offset
                offset += lengths[piece]
        sequence_ids = sequence_ids * num_shards + key[0].as_py()
        return pa.table(
            {"serial": shard["serial"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        indexed.select("serial", "row.doc_id", "row.piece", "row.length")
        .withColumn("shard", F.pmod(F.xxhash64("serial"), F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(pack_shard, "serial long, sequence_id long, offset long")
    )
    row = F.col("row").withField("sequence_id", F.col("sequence_id"))
    packed = indexed.join(assignments, "serial").select(
        row.withField("offset", F.col("offset"))
    )
    return packed.toDF("row").select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the output of `pack` into training sequences.

    Returns `sequence_id`, `length`, `ids` and the start `offsets` of the pieces.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", "length", ids.alias("ids"), offsets)


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Pack pieces into bins of size `capacity`, yielding each as a list of indices into `lengths`."""
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    pending = _PendingPieces(lengths)
    while pending.lengths:
        bin_pieces, free_space = [], capacity
        while length := pending.longest_within(free_space):
            bin_pieces.append(pending.take(length))
            free_space -= length
        while free_space:
            smallest = min(bin_pieces, key=lengths.__getitem__)
            pair_capacity = free_space + lengths[smallest]
            pair = pending.best_pair_within(pair_capacity)
            if sum(pair) <= lengths[smallest]:
                break
            bin_pieces.remove(smallest)
            bin_pieces.extend(map(pending.take, pair))
            pending.put(smallest, lengths[smallest])
            free_space = pair_capacity - sum(pair)
        yield bin_pieces


class _PendingPieces:
    """Unpacked pieces indexed by length, with their distinct `lengths` in ascending order."""

    def __init__(self, lengths: Sequence[int]) -> None:
        self.lengths: list[int] = []
        self._waiting: dict[int, list[int]] = defaultdict(list)
        for piece in reversed(range(len(lengths))):
            self.put(piece, lengths[piece])

    def put(self, piece: int, length: int) -> None:
        if not self._waiting[length]:
            insort(self.lengths, length)
        self._waiting[length].append(piece)

    def take(self, length: int) -> int:
        if len(self._waiting[length]) == 1:
            del self.lengths[bisect_left(self.lengths, length)]
        return self._waiting[length].pop()

    def longest_within(self, capacity: int) -> int:
        """Return the largest pending length that fits in `capacity`, or 0 if none does."""
        num_fitting = bisect_right(self.lengths, capacity)
        return self.lengths[num_fitting - 1] if num_fitting else 0

    def best_pair_within(self, capacity: int) -> tuple[int, ...]:
        """Return the lengths of the two pieces that best fill `capacity`, or `()` if no pair fits.

        Ties go to the most balanced pair, which saves short pieces for later gaps.
        """
        best: tuple[int, ...] = ()
        for shorter in reversed(
            self.lengths[: bisect_right(self.lengths, capacity // 2)]
        ):
            longer = self.longest_within(capacity - shorter)
            if shorter + longer > sum(best) and len(self._waiting[longer]) > (
                longer == shorter
            ):
                best = (longer, shorter)
                if shorter + longer == capacity:
                    break
        return best


def _build_pieces_batch(
    doc_ids: pa.Array, token_ids: pa.ListArray, end_id: int, capacity: int
) -> pa.RecordBatch:
    doc_offsets = token_ids.offsets.to_numpy()
    tokens = np.insert(token_ids.values.to_numpy(), doc_offsets[1:], end_id).astype(
        "<u4"
    )
    doc_lengths = np.diff(doc_offsets).astype(np.int64) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = parent_indices(piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * tokens.itemsize),
        pa.py_buffer(tokens),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(piece_idx), buffers
            ).cast(pa.binary()),
        }
    )
