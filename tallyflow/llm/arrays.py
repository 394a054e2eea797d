"""NumPy helpers for ragged arrays, stored as a flat values array plus offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list `lengths` to start offsets in the flat array, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list `lengths`."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow ListArray from flat `values` and their `offsets`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal `values`."""
    is_run_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split `sizes` into chunks totalling about `target_size`, as (start, end) index ranges.

    A chunk may exceed the target, but by less than the size of its last element.
    """
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // target_size)
    return pairwise([*starts.tolist(), len(sizes)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit `values` with the bijective SplitMix64 mixing function."""
    values = values + _GOLDEN_GAMMA
    values ^= values >> np.uint64(30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise; the result depends on argument order."""
    return mix64(first * _GOLDEN_GAMMA + second)


def sliding_reduce(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Reduce each sliding window by applying `combine` to two halves that may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values
