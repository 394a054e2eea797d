"""Test that the relational BPE encoder matches tiktoken and that decoding restores the bytes."""

from __future__ import annotations

import base64
import random
import sys
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken

from tallyflow.llm import byte_bpe, jobs
from tallyflow.llm.token_cache import resolve_tokenizer_path
from tests.llm.samples import (
    as_multiset,
    documents,
    make_edge_case_documents,
    collect_rows,
)


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.load_vocabulary(resolve_tokenizer_path(jobs.BYTE_RANKS))


def make_tiktoken_encoder(vocabulary):
    return tiktoken.Encoding(
        "check",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


def test_job_digests_match_tiktoken(spark, sample_dir, sample_texts, vocabulary):
    encode = make_tiktoken_encoder(vocabulary)

    def compute_digests(text):
        token_ids = encode(text)
        serialized_ids = ",".join(map(str, token_ids))
        return (
            len(token_ids),
            sha256(serialized_ids.encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(text)) for doc_id, text in sample_texts.items()
    ]
    assert as_multiset(
        collect_rows(jobs.bpe_round_trip(spark, sample_dir))
    ) == as_multiset(expected)


def test_round_trips_edge_case_texts_and_very_long_words(vocabulary):
    texts = [
        "a" * 100_001,
        " " + "ab" * 5000,
        "x" + " " * 3000 + "y",
        " " + "-" * 7001,
        "".join(random.Random(1).choices("etaoinshr", k=20_000)),
        "日本語の" * 900,
        "It's <|endoftext|> they'll\r\n\n  go \x1c\x85",
    ]
    rows = [*make_edge_case_documents(), *enumerate(texts)]
    encode = make_tiktoken_encoder(vocabulary)
    encoded_df = byte_bpe.encode(documents(rows), vocabulary)
    assert as_multiset(collect_rows(encoded_df)) == as_multiset(
        (doc_id, encode(text or "")) for doc_id, text in rows
    )
    decoded = collect_rows(byte_bpe.decode(encoded_df, vocabulary))
    assert as_multiset(decoded) == as_multiset(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )


def test_long_words_match_tiktoken_with_shuffled_merge_ranks(tmp_path):
    rng = random.Random(2)
    merged_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 7))) for _ in range(150)}
    )
    rng.shuffle(merged_tokens)
    tokens = [*(bytes([byte]) for byte in range(256)), *merged_tokens]
    lines = (
        b"%s %d\n" % (base64.b64encode(token), rank)
        for rank, token in enumerate(tokens)
    )
    (tmp_path / "ranks").write_bytes(b"".join(lines))
    shuffled_vocabulary = byte_bpe.load_vocabulary(str(tmp_path / "ranks"))

    patterns = (
        "".join(rng.choices("ab", k=size)) for size in (1, 2, 3, 5, 7, 64, 129, 700)
    )
    texts = ["b" + pattern * (700 // len(pattern)) for pattern in patterns] + [
        t.decode() for t in merged_tokens
    ]
    actual = dict(
        collect_rows(byte_bpe.encode(documents(enumerate(texts)), shuffled_vocabulary))
    )
    assert actual == dict(
        enumerate(map(make_tiktoken_encoder(shuffled_vocabulary), texts))
    )


def test_unknown_ids_decode_to_the_replacement_character(spark, vocabulary):
    rows = [(1, [vocabulary.ranks[b"a"], 999_999, None]), (2, None), (3, [])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1)
    decoded = dict(collect_rows(byte_bpe.decode(encoded_df, vocabulary)))
    assert decoded == {1: "a��".encode(), 2: b"", 3: b""}


def test_empty_input_returns_no_rows(vocabulary):
    assert byte_bpe.encode(documents([]), vocabulary, round_trip=True).isEmpty()


def test_character_classes_match_tiktoken_for_all_code_points(vocabulary):
    code_points = (cp for cp in range(sys.maxunicode + 1) if not 0xD800 <= cp < 0xE000)
    all_chars = "".join(map(chr, code_points))
    single_byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for char_class in (r"\p{L}", r"\p{N}", r"\s"):
        expected_ids = make_tiktoken_encoder(
            vocabulary._replace(pattern=char_class, ranks=single_byte_ranks)
        )(all_chars)
        words = byte_bpe.split_texts(pa.array([all_chars]), char_class)
        assert "".join(words[0].as_py()).encode() == bytes(expected_ids)


def test_letters_newer_than_tiktoken_unicode_version_are_treated_as_punctuation(
    vocabulary,
):
    texts = [
        "it\u088f's",
        "a \U00011de0'll do",
        "plain's",
        "\U000323b0\U000323b1'd 12\U00011de1!",
    ]
    actual = dict(
        collect_rows(byte_bpe.encode(documents(enumerate(texts)), vocabulary))
    )
    assert actual == dict(enumerate(map(make_tiktoken_encoder(vocabulary), texts)))
