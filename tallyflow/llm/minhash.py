"""MinHash keys for the paragraphs and sliding word windows in a batch of texts."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyflow.llm.arrays import (
    chain_hashes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    mix64,
    sliding_reduce,
)
from tallyflow.llm.words import split_words

_BAND_ROWS = 4


class Spans(NamedTuple):
    """Word spans in a batch, each given by its `text` index, `first` word index and `length`."""

    text: np.ndarray
    first: np.ndarray
    length: np.ndarray

    def where(self, selector: np.ndarray) -> Spans:
        """Select spans by boolean mask or index array."""
        return Spans(*(field[selector] for field in self))


def required_bands(threshold: float, recall: float) -> int:
    """Return the number of four-row LSH bands needed to reach `recall` at similarity `threshold`."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    miss_probability = 1 - threshold**_BAND_ROWS
    return math.ceil(math.log(1 - recall, miss_probability)) if miss_probability else 1


class Passages:
    """The paragraphs and windows of at least `min_words` words in a batch of `texts`."""

    def __init__(self, texts: pa.Array, min_words: int, shingle_words: int) -> None:
        self.words = split_words(texts)
        self._hashes = self.words.hashes()
        self._min_words = min_words
        self._shingle_words = shingle_words
        self._shingles = sliding_reduce(chain_hashes, self._hashes, shingle_words)

    def paragraphs(self) -> Spans:
        """Return the newline-delimited spans of at least `min_words` words."""
        words = self.words
        line_breaks = np.searchsorted(
            words.starts, np.flatnonzero(words.utf8 == ord("\n"))
        )
        boundaries = np.union1d(line_breaks, words.offsets)
        doc_idx = np.searchsorted(words.offsets, boundaries[:-1], side="right") - 1
        spans = Spans(doc_idx, boundaries[:-1], np.diff(boundaries))
        return spans.where(spans.length >= self._min_words)

    def shingles(self, spans: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened shingle hashes of `spans` and the per-span offsets."""
        counts = spans.length - self._shingle_words + 1
        return self._shingles[concat_ranges(spans.first, counts)], lengths_to_offsets(
            counts
        )

    def content_ids(self, spans: Spans) -> np.ndarray:
        """Return a content hash per span, equal for spans with the same shingles."""
        shingles, offsets = self.shingles(spans)
        return np.add.reduceat(shingles, offsets[:-1]).view(np.int64)

    def band_keys(self, spans: Spans, num_bands: int) -> np.ndarray:
        """Return LSH bucket keys, with one row per span and one column per band."""
        shingles, offsets = self.shingles(spans)
        shingles = shingles.astype(np.uint32)
        seeds = mix64(np.arange(num_bands * _BAND_ROWS, dtype=np.uint64)).reshape(
            num_bands, -1
        )
        keys = np.repeat(seeds[:, :1], len(spans.first), axis=1)
        for band, multipliers in enumerate(seeds.astype(np.uint32) | 1):
            for multiplier in multipliers:
                minhashes = np.minimum.reduceat(shingles * multiplier, offsets[:-1])
                keys[band] = chain_hashes(keys[band], minhashes)
        return keys.T.view(np.int64)

    def window_runs(self) -> tuple[Spans, np.ndarray]:
        """Return runs of consecutive windows that share a MinHash, and the hash of each run.

        Each run spans the first words of its windows. Windows must match exactly, so one band of one
        hash has full recall. With shingles of half a window, accidental collisions are rare and a
        run is about a quarter of a window long.
        """
        half_window = (self._min_words + 1) // 2
        shingles = sliding_reduce(chain_hashes, self._hashes, half_window)
        counts = (np.diff(self.words.offsets) - self._min_words + 1).clip(0)
        window_starts = concat_ranges(self.words.offsets[:-1], counts)
        doc_idx = parent_indices(counts)
        minhashes = sliding_reduce(
            np.minimum, shingles, self._min_words - half_window + 1
        )[window_starts]
        starts = run_starts(minhashes + doc_idx.view(np.uint64))
        runs = Spans(
            doc_idx[starts],
            window_starts[starts],
            np.diff(starts, append=len(window_starts)),
        )
        return runs, minhashes[starts].view(np.int64)

    def window_hashes(self) -> np.ndarray:
        """Return the hash of the window that starts at each word."""
        return sliding_reduce(chain_hashes, self._hashes, self._min_words).view(
            np.int64
        )


def make_jaccard_predicate(
    shingle_sets: pa.ListArray, threshold: float
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a predicate that tests candidates for exact Jaccard similarity >= `threshold` to a set."""
    sizes = shingle_sets.value_lengths().to_numpy()
    offsets = lengths_to_offsets(sizes)
    unique_shingles, codes = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True
    )
    in_query = np.zeros(len(unique_shingles), dtype=bool)

    def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
        query_codes = codes[offsets[query] : offsets[query + 1]]
        in_query[query_codes] = True
        hits = in_query[codes[concat_ranges(offsets[candidates], sizes[candidates])]]
        in_query[query_codes] = False
        intersection = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        return (
            intersection / (sizes[query] + sizes[candidates] - intersection)
            >= threshold
        )

    return is_similar
