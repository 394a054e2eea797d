"""Vectorised word splitting for batches of texts, with words represented as byte offsets and hashes."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyflow.llm.arrays import chain_hashes, lengths_to_offsets, concat_ranges, mix64

_SPACE, _WORD, _MARK = 0, 1, 2


class Words(NamedTuple):
    """Word byte ranges in the `utf8` buffer. Text `i` contains words `offsets[i]:offsets[i + 1]`."""

    utf8: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    def strings(self) -> pa.ListArray:
        """Return the words of each text as a list of strings."""
        data_buffer = pa.py_buffer(
            self.utf8.tobytes().translate(None, string.whitespace.encode())
        )
        offsets_buffer = pa.py_buffer(lengths_to_offsets(self.stops - self.starts))
        words = pa.LargeStringArray.from_buffers(
            len(self.starts), offsets_buffer, data_buffer
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), words)

    def prefixes(self, size: int) -> np.ndarray:
        """Pack the first `size` bytes (at most 8) of each word into an integer."""
        return self._numbers(self.starts, np.minimum(self.stops - self.starts, size))

    def hashes(self) -> np.ndarray:
        """Compute an unsigned 64-bit hash of each word, in 8-byte chunks."""
        lengths = self.stops - self.starts
        hashes = chain_hashes(lengths.view(np.uint64), self.prefixes(8))
        long_words = np.flatnonzero(lengths > 8)
        num_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, num_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(num_chunks), num_chunks)
        chunks = self._numbers(
            self.starts[word_indices] + chunk_offsets,
            np.minimum(lengths[word_indices] - chunk_offsets, 8),
        )
        chunks = chain_hashes(mix64(chunk_offsets.view(np.uint64)), chunks)
        hashes[long_words] += np.add.reduceat(
            chunks, lengths_to_offsets(num_chunks)[:-1]
        )
        return hashes

    def _numbers(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.utf8, np.zeros(8, np.uint8)])
        sliding_view = np.ndarray(len(self.utf8), "<u8", padded, strides=(1,))
        masks = np.array([256**size - 1 for size in range(9)], np.uint64)
        return sliding_view[starts] & masks[sizes]


def split_words(texts: pa.Array) -> Words:
    """Split `texts` into words on ASCII whitespace."""
    return _split(texts, marks="")


def split_tokens(texts: pa.Array) -> Words:
    """Lowercase and split `texts`, treating each run of ASCII punctuation as a separate token."""
    return _split(pc.utf8_lower(texts), marks=string.punctuation)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _split(texts: pa.Array, marks: str) -> Words:
    class_lookup = np.full(256, _WORD, dtype=np.uint8)
    class_lookup[list(string.whitespace.encode())] = _SPACE
    class_lookup[list(marks.encode())] = _MARK

    utf8, text_offsets = to_byte_buffer(texts)
    byte_classes = np.frombuffer(
        utf8.tobytes().translate(class_lookup.tobytes()), np.uint8
    )
    is_boundary = np.ones(len(utf8) + 1, dtype=bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != _SPACE)
    starts = boundaries[word_runs]
    return Words(
        utf8, starts, boundaries[word_runs + 1], np.searchsorted(starts, text_offsets)
    )
