"""Sparse feature vectors, with the few operations that the linear models need."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyflow.llm.arrays import lengths_to_offsets


class SparseRows(NamedTuple):
    """A compressed sparse row (CSR) matrix. Row `i` holds entries `offsets[i]:offsets[i + 1]`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def stack(cls, matrices: Sequence[SparseRows]) -> SparseRows:
        """Stack `matrices` vertically, in order."""
        offsets, columns, values = zip(*matrices)
        lengths = np.concatenate([np.diff(row_offsets) for row_offsets in offsets])
        return cls(
            lengths_to_offsets(lengths), np.concatenate(columns), np.concatenate(values)
        )

    @property
    def height(self) -> int:
        """The number of rows."""
        return len(self.offsets) - 1

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each element of `row_values` once per stored entry in its row."""
        return np.repeat(row_values, np.diff(self.offsets))

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum `entry_values`, which has one element per stored entry, by row."""
        sums = np.zeros(self.height, dtype=entry_values.dtype)
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        sums[nonempty_rows] = np.add.reduceat(entry_values, self.offsets[nonempty_rows])
        return sums

    def normalised(self) -> SparseRows:
        """Return the matrix with each row scaled to unit L2 norm."""
        norms = np.sqrt(self.sums(np.square(self.values)))
        return self._replace(values=self.values / self.spread(norms))

    def where(self, mask: np.ndarray) -> SparseRows:
        """Filter the stored entries by `mask`, preserving the number of rows."""
        offsets = np.searchsorted(np.flatnonzero(mask), self.offsets)
        return SparseRows(offsets, self.columns[mask], self.values[mask])

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense `matrix`."""
        product = np.empty((self.height, matrix.shape[1]))
        for row, (start, stop) in enumerate(pairwise(self.offsets.tolist())):
            product[row] = self.values[start:stop] @ matrix.take(
                self.columns[start:stop], axis=0
            )
        return product
