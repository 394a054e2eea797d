"""Utilities shared by both tokenizers: vocabulary path resolution and a per-task token cache."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa

from tallyflow.llm.arrays import to_list_array

_CACHE_BYTES = 96 * 2**20
_ENTRY_BYTES = 140


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class TokenCache:
    """A cache of token ids by word, cleared when it exceeds 96 MB."""

    def __init__(self) -> None:
        self._forget()

    def encode(
        self, words: pa.ListArray, encode_words: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return token ids for texts given as lists of `words`, calling `encode_words` on cache misses."""
        if self._word_bytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        dict_encoded = words.values.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        rows = np.fromiter(
            map(self._rows.get, distinct_words, repeat(-1)),
            np.int64,
            len(distinct_words),
        )
        cache_misses = np.flatnonzero(rows < 0)
        if len(cache_misses):
            new_words = dict_encoded.dictionary.take(cache_misses)
            rows[cache_misses] = len(self._rows) + np.arange(len(new_words))
            self._rows.update(
                zip(distinct_words[cache_misses], rows[cache_misses].tolist())
            )
            self._ids = pa.concat_arrays([self._ids, encode_words(new_words)])
            self._word_bytes += new_words.nbytes + _ENTRY_BYTES * len(new_words)
        ids_by_word = self._ids.take(rows).take(dict_encoded.indices)
        return to_list_array(
            ids_by_word.values, ids_by_word.offsets.to_numpy()[words.offsets.to_numpy()]
        )

    def _forget(self) -> None:
        self._rows: dict[str, int] = {}
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._word_bytes = 0
