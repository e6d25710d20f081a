"""L2-regularised logistic regression on sparse rows, fitted with L-BFGS. Rows may be distributed across tasks."""

from collections import deque
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np

from signalyard.llm.arrays import row_sums

_HISTORY_SIZE = 8
_MAX_STEPS = 40
_TOLERANCE = 1e-6


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


class SparseRows(NamedTuple):
    """Feature rows in CSR format (``columns``, ``values`` and row ``offsets``), with ``targets`` in [0, 1]."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray
    targets: np.ndarray


def log_loss(parts: Iterable[SparseRows], weights: np.ndarray) -> np.ndarray:
    """Return the gradient of the summed log loss with the loss appended. Results are additive across partitions."""
    total = np.zeros(len(weights) + 1)
    for columns, values, offsets, targets in parts:
        margins = row_sums(weights.take(columns) * values, offsets)
        total += np.bincount(
            columns,
            np.repeat(sigmoid(margins) - targets, np.diff(offsets)) * values,
            len(total),
        )
        total[-1] += np.sum(np.logaddexp(0, margins) - targets * margins)
    return total


def fit_logistic(
    loss_at: Callable[[np.ndarray], np.ndarray],
    n_rows: int,
    prior: np.ndarray,
    l2: float,
) -> np.ndarray:
    """Return the weights that minimise the mean log loss plus ``l2 / 2`` times their squared distance from ``prior``.

    ``loss_at`` computes :func:`log_loss` over all ``n_rows`` rows for the given weights.
    """

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        mean = loss_at(weights) / n_rows
        delta = weights - prior
        return mean[-1] + l2 / 2 * (delta @ delta), mean[:-1] + l2 * delta

    return _minimise(objective, prior) if n_rows else prior


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    loss, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        step = -_inverse_hessian_times(gradient, history)
        # Backtracking line search: halve the step until it meets the Armijo sufficient-decrease condition.
        while (trial := objective(point + step))[0] > loss + 1e-4 * (
            gradient @ step
        ) and gradient @ step < -1e-15:
            step /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        point, (loss, gradient) = point + step, trial
        if improvement <= _TOLERANCE * loss or step @ grad_delta <= 0:
            break
        history.append((step, grad_delta))
    return point


def _inverse_hessian_times(
    vector: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion to ``vector``, using the recent steps and gradient differences."""
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ vector / (step @ grad_delta))
        vector = vector - alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        vector = vector * (step @ grad_delta / (grad_delta @ grad_delta))
    for step, grad_delta in history:
        vector = (
            vector + (alphas.pop() - grad_delta @ vector / (step @ grad_delta)) * step
        )
    return vector
