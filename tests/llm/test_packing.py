"""Pieces match the tokenizer's output, and packed sequences are contiguous and nearly full."""

from __future__ import annotations

import math
import struct
import zlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyflow.llm import jobs, packing
from tallyflow.llm.token_cache import resolve_tokenizer_path
from tests.llm.samples import (
    as_multiset,
    documents,
    make_edge_case_documents,
    collect_rows,
)


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.PACKING_TOKENIZER))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), struct.pack(
                f"<{len(piece)}I", *piece
            )


def sequence_lengths(placements):
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


def test_job_packs_sample_into_near_minimal_sequence_count(
    spark, sample_dir, sample_texts
):
    actual = collect_rows(jobs.packed_sequences(spark, sample_dir))
    pieces = expected_pieces(sample_texts.items(), 4096)
    assert as_multiset(row[:5] for row in actual) == as_multiset(
        (*row, zlib.crc32(token_ids)) for *row, token_ids in pieces
    )
    lengths = sequence_lengths((row[5], row[6], row[3]) for row in actual)
    assert max(lengths) <= 4096
    assert len(lengths) <= math.ceil(sum(lengths) / 4096) + 1


def test_edge_case_texts_are_split_packed_in_shards_and_assembled():
    texts = [
        "a ~ b ~~ c~d",
        "<|endoftext|> <|ENDOFTEXT|> x<|startoftext|>.",
        "It'S Done., a.b,c ... ΟΔΟΣ İ J̌ a.́ end.'s next\x1cone",
        ", starts with a comma",
        "word " * 255,
        "word " * 256,
    ]
    rows = [*make_edge_case_documents(), *enumerate(texts)]
    tokenizer_path = resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
    packed_df = packing.pack(
        packing.tokenize_and_split(documents(rows), tokenizer_path, 1, 256), 256, 100
    )
    actual = collect_rows(packed_df)
    assert as_multiset(row[:5] for row in actual) == as_multiset(
        expected_pieces(rows, 256)
    )
    assert max(sequence_lengths((row[5], row[6], row[3]) for row in actual)) <= 256

    sequences = dict(
        collect_rows(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for *_, token_ids, sequence_id, offset in actual:
        assert sequences[sequence_id][4 * offset :].startswith(token_ids)


def test_best_two_fit_swaps_smallest_piece_for_pair_to_save_a_bin():
    lengths = [5, 4, 4, 3, 2, 2]
    bins = [
        sorted(lengths[i] for i in indices)
        for indices in packing.best_two_fit(lengths, 10)
    ]
    assert bins == [[2, 3, 5], [2, 4, 4]]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)))
def test_best_two_fit_assigns_each_piece_to_one_bin_within_capacity(lengths):
    bins = list(packing.best_two_fit(lengths, 20))
    assert sorted(i for indices in bins for i in indices) == list(range(len(lengths)))
    assert all(0 < sum(lengths[i] for i in indices) <= 20 for indices in bins)


def test_rejects_oversized_pieces_and_unsupported_tokenizers():
    with pytest.raises(ValueError, match="from 1 to 10"):
        list(packing.best_two_fit([11], 10))
    with pytest.raises(ValueError, match="white space"):
        packing.tokenize_and_split(
            documents([]), resolve_tokenizer_path("byte_bpe_50k.json"), 1
        )


def test_empty_input_returns_no_pieces():
    assert jobs.build_packing_plan(documents([])).isEmpty()
