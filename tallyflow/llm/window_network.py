"""A small neural network that predicts a masked token from its left and right context.

The context embeddings feed one tanh layer. The vocabulary is arranged in a square table, so a token
is predicted as a row and then as a column within that row (Li et al., 2016). The two small
softmaxes give an exactly normalised distribution over the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

_BATCH_SIZE = 1024
_LEARNING_RATE = 0.004
_MOMENTUM_DECAY = 0.9
_VARIANCE_DECAY = 0.999
_MAX_LOGIT = 60


class NetworkConfig(NamedTuple):
    """Network dimensions: vocabulary table `side`, context tokens per side (`reach`) and layer widths."""

    side: int = 64
    reach: int = 2
    embedding: int = 12
    hidden: int = 24

    @property
    def cells(self) -> int:
        """The vocabulary size, which is also the padding token id for positions outside a text."""
        return self.side**2

    def layers(self) -> list[tuple[int, int]]:
        """Return the parameter matrix shapes, in the order of `Network`'s attributes."""
        return [
            (self.cells + 1, self.embedding),
            (2 * self.reach * self.embedding, self.hidden),
            (self.hidden, self.side),
            (self.hidden, self.side),
            (1, self.side),
            (self.side, self.side),
        ]


class Network:
    """A network whose layers are views of one flat `parameters` vector that Spark ships and averages.

    Each input window is a row of token ids: the masked token followed by its context tokens.
    """

    def __init__(
        self, config: NetworkConfig, parameters: np.ndarray | None = None
    ) -> None:
        end_offsets = np.cumsum([height * width for height, width in config.layers()])
        self.shape = config
        self.parameters = np.zeros(end_offsets[-1], np.float32)
        if parameters is not None:
            self.parameters[:] = parameters
        views = list(
            map(
                np.reshape, np.split(self.parameters, end_offsets[:-1]), config.layers()
            )
        )
        self.embedding, self.mixing, self.to_row, self.to_column = views[:4]
        self.row_bias, self.cell_bias = views[4:]

    @classmethod
    def from_counts(cls, config: NetworkConfig, counts: np.ndarray) -> Network:
        """Initialise a network that predicts smoothed unigram frequencies regardless of context."""
        network = cls(config)
        rng = np.random.default_rng(0)
        network.embedding[:] = rng.normal(0, 0.1, network.embedding.shape)
        network.mixing[:] = rng.normal(
            0, len(network.mixing) ** -0.5, network.mixing.shape
        )
        smoothed_counts = counts.reshape(config.side, config.side) + 1.0
        network.row_bias[:] = np.log(
            smoothed_counts.sum(axis=1) / smoothed_counts.sum()
        )
        network.cell_bias[:] = np.log(
            smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
        )
        return network

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the log-probability of each window's masked token."""
        result = np.empty(len(windows))
        for start in range(0, len(windows), _BATCH_SIZE):
            batch_slice = slice(start, start + _BATCH_SIZE)
            _, _, heads = self._forward(windows[batch_slice])
            result[batch_slice] = sum(
                np.log(scores[np.arange(len(targets)), targets]) - np.log(totals)
                for scores, totals, targets in heads
            )
        return result

    def train(self, batches: Iterable[np.ndarray]) -> int:
        """Train with Adam on batches of windows and return the number of windows processed."""
        momentum, variance = np.zeros((2, len(self.parameters)), np.float32)
        steps = num_windows = 0
        for windows in batches:
            num_windows += len(windows)
            for start in range(0, len(windows), _BATCH_SIZE):
                gradient = self.gradient(windows[start : start + _BATCH_SIZE])
                steps += 1
                # The epsilon keeps the momentum of unused tokens out of the slow subnormal range.
                momentum += (1 - _MOMENTUM_DECAY) * (gradient - momentum + 1e-12)
                variance += (1 - _VARIANCE_DECAY) * (gradient * gradient - variance)
                bias_correction = (1 - _VARIANCE_DECAY**steps) ** 0.5 / (
                    1 - _MOMENTUM_DECAY**steps
                )
                self.parameters -= (
                    _LEARNING_RATE
                    * bias_correction
                    * momentum
                    / (np.sqrt(variance) + 1e-4)
                )
        return num_windows

    def gradient(self, windows: np.ndarray) -> np.ndarray:
        """Compute the gradient of the negative log-likelihood summed over `windows`."""
        inputs, hidden, heads = self._forward(windows)
        for scores, totals, targets in heads:
            scores /= totals[:, None]
            scores[np.arange(len(targets)), targets] -= 1
        (row_errors, _, rows), (column_errors, _, _) = heads
        hidden_errors = (
            row_errors @ self.to_row.T + column_errors @ self.to_column.T
        ) * (1 - hidden**2)

        gradients = Network(self.shape)
        gradients.to_row[:] = hidden.T @ row_errors
        gradients.to_column[:] = hidden.T @ column_errors
        gradients.row_bias[:] = row_errors.sum(axis=0)
        gradients.mixing[:] = inputs.T @ hidden_errors
        _scatter_add_rows(gradients.cell_bias, rows, column_errors)
        _scatter_add_rows(
            gradients.embedding, windows[:, 1:].ravel(), hidden_errors @ self.mixing.T
        )
        return gradients.parameters

    def _forward(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
        """Return the input and hidden activations, and each head's exp(logits), their sums and targets."""
        rows, columns = np.divmod(windows[:, 0], self.shape.side)
        inputs = self.embedding.take(windows[:, 1:], axis=0).reshape(len(windows), -1)
        hidden = np.tanh(inputs @ self.mixing)
        heads = []
        for layer, bias, targets in (
            (self.to_row, self.row_bias, rows),
            (self.to_column, self.cell_bias.take(rows, axis=0), columns),
        ):
            scores = hidden @ layer
            scores += bias
            np.exp(scores.clip(-_MAX_LOGIT, _MAX_LOGIT, out=scores), out=scores)
            heads.append(
                (scores, scores @ np.ones(self.shape.side, np.float32), targets)
            )
        return inputs, hidden, heads


def _scatter_add_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    flat_indices = rows.astype(np.intp)[:, None] * matrix.shape[1] + np.arange(
        matrix.shape[1]
    )
    np.add.at(matrix.ravel(), flat_indices.ravel(), values.ravel())
