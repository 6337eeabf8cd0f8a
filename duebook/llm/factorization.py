"""A second-order factorization machine for binary classification (Rendle, 2010).

Spark ML's implementation has no L1 penalty, so it overfits when terms far outnumber labelled examples.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, pairwise
from typing import BinaryIO, NamedTuple

import numpy as np

STEPS = 200
ROWS_PER_STEP = 2000
STEP_SIZE = 0.15
MOMENTUM = 0.9
FACTOR_INIT_SCALE = 0.05
ENTRIES_PER_BLOCK = 1 << 17
_ENTRY_DTYPE = np.dtype([("column", np.int32), ("value", np.float32)])


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format with ``height`` rows and ``width`` columns, sorted by row."""

    height: int
    width: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray


class DiskBackedMatrix:
    """A sparse matrix spilled to an initially empty binary file, so only one block of rows is in memory at a time."""

    def __init__(self, spool: BinaryIO, width: int):
        self.width = width
        self.sum_of_squares = 0.0
        self._spool = spool
        self._starts = np.zeros(1, np.int64)

    @property
    def height(self) -> int:
        return len(self._starts) - 1

    def append(
        self, row_sizes: np.ndarray, column: np.ndarray, value: np.ndarray
    ) -> None:
        """Append rows, where ``row_sizes`` gives the number of entries in each row."""
        entries = np.empty(len(column), _ENTRY_DTYPE)
        entries["column"], entries["value"] = column, value
        self._spool.seek(0, os.SEEK_END)
        self._spool.write(entries.view(np.uint8))
        self._starts = np.concatenate(
            [self._starts, self._starts[-1] + np.cumsum(row_sizes)]
        )
        self.sum_of_squares += float(value @ value)

    def blocks(self, start: int, end: int) -> Iterator[tuple[slice, SparseMatrix]]:
        """Yield ``(row_slice, block)`` for rows ``[start, end)``, with about ``ENTRIES_PER_BLOCK`` entries each."""
        boundaries = (
            start
            + 1
            + np.flatnonzero(np.diff(self._starts[start:end] // ENTRIES_PER_BLOCK))
        )
        for low, high in pairwise([start, *boundaries, end]):
            row = np.repeat(
                np.arange(high - low), np.diff(self._starts[low : high + 1])
            )
            self._spool.seek(self._starts[low] * _ENTRY_DTYPE.itemsize)
            entries = np.frombuffer(
                self._spool.read(len(row) * _ENTRY_DTYPE.itemsize), _ENTRY_DTYPE
            )
            column = entries["column"].astype(np.intp)
            value = entries["value"].astype(float)
            yield slice(low, high), SparseMatrix(
                high - low, self.width, row, column, value
            )


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log-odds as a bias, linear feature weights, and pairwise interactions given by factor dot products."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: SparseMatrix) -> np.ndarray:
        return self.forward(features)[0]

    def forward(self, features: SparseMatrix) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each row's predicted probability and per-factor sums.

        Pairwise interactions are computed as (square of the sum - sum of the squares) / 2.
        """
        height, _, row, column, value = features
        factor_sums = [
            np.bincount(row, factor[column] * value, height) for factor in self.factors
        ]
        unary_terms = (
            self.weights[column] - (self.factors**2).sum(axis=0)[column] * value / 2
        ) * value
        log_odds = (
            self.bias
            + np.bincount(row, unary_terms, height)
            + sum(row_sums**2 for row_sums in factor_sums) / 2
        )
        return (1 + np.tanh(log_odds / 2)) / 2, factor_sums


def fit_factorization_machine(
    features: DiskBackedMatrix,
    labels: np.ndarray,
    weight_scales: np.ndarray,
    rank: int,
    weight_penalty: float,
    factor_penalty: float | np.ndarray,
    seed: int,
) -> FactorizationMachine:
    """Minimise the summed log loss, with an L1 penalty on the weights and an L2 penalty on the factors.

    Each weight is scaled by its entry in ``weight_scales``, so a rare but informative feature is penalised less than
    an uninformative one. Factors skip this scaling: features with no signal alone may still interact strongly.

    Each Adam step is followed by soft thresholding of the weights. Steps cycle through consecutive mini-batches, so
    the rows should be shuffled. The learning rate decays over the second half of training to reduce gradient noise.
    Factor initialisation and updates are scaled by the inverse of the typical row norm; otherwise the many
    interactions in long rows would make training diverge.
    """
    height, width = features.height, features.width
    num_batches = height // ROWS_PER_STEP + 1
    batch_bounds = cycle(
        pairwise(height * batch // num_batches for batch in range(num_batches + 1))
    )
    factor_scale = max(features.sum_of_squares / max(height, 1), 1) ** -0.5
    factors = np.random.default_rng(seed).normal(
        0, FACTOR_INIT_SCALE * factor_scale, rank * width
    )
    prior_log_odds = np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 1))
    parameters = np.concatenate([[prior_log_odds], np.zeros(width), factors])
    thresholds = np.concatenate(
        [[0], np.full(width, weight_penalty), np.zeros_like(factors)]
    )
    step_sizes = STEP_SIZE * np.concatenate(
        [np.ones(1 + width), np.full_like(factors, factor_scale)]
    )

    def build_model() -> FactorizationMachine:
        bias, weights, flat_factors = np.split(parameters, [1, 1 + width])
        return FactorizationMachine(
            float(bias[0]), weight_scales * weights, flat_factors.reshape(rank, width)
        )

    def compute_gradient(
        model: FactorizationMachine, start: int, end: int
    ) -> np.ndarray:
        errors = np.zeros(height)
        factor_grads = np.zeros((rank, width))
        weight_grads, square_grads = np.zeros((2, width))
        for row_slice, block in features.blocks(start, end):
            _, _, row, column, value = block
            probabilities, factor_sums = model.forward(block)
            errors[row_slice] = num_batches * (probabilities - labels[row_slice])
            entry_grads = errors[row_slice][row] * value
            np.add.at(weight_grads, column, entry_grads)
            np.add.at(square_grads, column, entry_grads * value)
            for factor_grad, row_sums in zip(factor_grads, factor_sums):
                np.add.at(factor_grad, column, entry_grads * row_sums[row])
        factor_grads += (factor_penalty - square_grads) * model.factors
        return np.concatenate(
            [
                [errors[start:end].sum()],
                weight_scales * weight_grads,
                factor_grads.ravel(),
            ]
        )

    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        gradient = compute_gradient(build_model(), *next(batch_bounds))
        first_moment += (1 - MOMENTUM) * (gradient - first_moment)
        second_moment += (gradient**2 - second_moment) / step
        learning_rates = (
            step_sizes * min(2 - 2 * step / STEPS, 1) / (np.sqrt(second_moment) + 1e-8)
        )
        updated = parameters - learning_rates * first_moment
        parameters = np.sign(updated) * np.maximum(
            np.abs(updated) - learning_rates * thresholds, 0
        )
    return build_model()
