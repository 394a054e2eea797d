"""Fast encoding for `tokenizers` vocabularies that use an end-of-word suffix.

The library spends most of its time normalising and pre-tokenizing text. This wrapper encodes each
distinct word only once per task and passes already normalised words straight to the model.
"""

from __future__ import annotations

import string
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tallyflow.llm.arrays import to_list_array
from tallyflow.llm.token_cache import TokenCache
from tallyflow.llm.words import to_byte_buffer, split_words

# Lowercase letters that are unaffected by case folding and Unicode composition.
_PLAIN_WORD = "^[a-zß-öø-ÿα-ωа-я]+$"
_WORDS_PER_CALL = 512

# UTF-8 sequences with a leading byte below this value are never combining marks.
_FIRST_MARK_BYTE = 0xCC


class WordTokenizer:
    """Wraps a byte-level BPE that uses an end-of-word suffix, folds case and drops whitespace."""

    def __init__(self, tokenizer_json: str) -> None:
        self._whole = Tokenizer.from_str(tokenizer_json)
        if not (suffix := getattr(self._whole.model, "end_of_word_suffix", None)):
            raise ValueError("the tokenizer must mark word ends and drop white space")
        self._bare = Tokenizer(self._whole.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._bare.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        vocab = self._whole.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, dtype=bool)
        self._ends_word[
            [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
        ] = True
        self._cache = TokenCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to the same token ids as the library, without adding special tokens."""
        words = split_words(self._simplified(texts)).strings()
        return self._cache.encode(words, self._encode_words)

    def verify(self) -> None:
        """Raise if the output differs from the library's on a text that exercises every fast path."""
        sample_text = "Two WORDS,\n  spaced; it's naïve. 1984"
        if self.encode(pa.array([sample_text])).to_pylist() != _ids(
            self._whole, [sample_text]
        ):
            raise ValueError(
                "the tokenizer must fold case, drop white space and split off marks"
            )

    def _simplified(self, texts: pa.Array) -> pa.Array:
        """Lowercase `texts` and split off punctuation, giving fewer distinct words but the same ids."""
        utf8, offsets = to_byte_buffer(texts)
        lowercased = utf8.tobytes().lower()
        added_tokens = self._whole.get_added_tokens_decoder().values()
        if any(token.content.lower().encode() in lowercased for token in added_tokens):
            return texts
        # Preserve case before a combining mark, which may compose with only the lowercase letter.
        text_bytes = np.where(
            np.roll(utf8, -1) < _FIRST_MARK_BYTE, np.frombuffer(lowercased, "u1"), utf8
        )
        punctuation_table = bytes(
            chr(byte) in string.punctuation for byte in range(256)
        )
        split_points = np.flatnonzero(
            np.frombuffer(lowercased.translate(punctuation_table), bool)
        )
        split_points = split_points[
            text_bytes[split_points - 1] - np.uint8(ord("a")) < 26
        ]
        spaced_bytes = np.insert(text_bytes, split_points, ord(" "))
        buffers = pa.py_buffer(
            offsets + np.searchsorted(split_points, offsets)
        ), pa.py_buffer(spaced_bytes)
        return pa.LargeStringArray.from_buffers(len(texts), *buffers)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        word_strings = words.to_numpy(zero_copy_only=False)
        plain_ids, other_ids = [], []
        for batch in batched(word_strings[is_plain], _WORDS_PER_CALL):
            plain_ids += _ids(self._bare, [" ".join(batch)])[0]
        for batch in batched(word_strings[~is_plain], _WORDS_PER_CALL):
            other_ids += _ids(self._whole, list(batch))
        token_ids = np.array(plain_ids, np.int32)
        plain_ids_by_word = to_list_array(
            token_ids, np.append(0, np.flatnonzero(self._ends_word[token_ids]) + 1)
        )
        combined_ids = pa.concat_arrays(
            [pa.array(other_ids, plain_ids_by_word.type), plain_ids_by_word]
        )
        return combined_ids.take(np.argsort(np.argsort(is_plain, kind="stable")))


def _ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
