"""Logistic regression on a collected sample, supporting the soft labels, bounds and custom penalties MLlib lacks."""

from __future__ import annotations

import warnings
from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

LBFGS_HISTORY_SIZE = 10

# L2 penalty on the bias in the summed loss: just enough to keep the bias finite when all targets are the same.
BIAS_RIDGE = 1e-4


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    height: int
    width: int

    @classmethod
    def of_lists(
        cls, columns: pa.ChunkedArray, values: pa.ChunkedArray, width: int
    ) -> SparseMatrix:
        """Build a matrix from per-row lists of column indices and values."""
        row = np.repeat(
            np.arange(len(columns)), pc.list_value_length(columns).to_numpy()
        )
        column = pc.list_flatten(columns).to_numpy().astype(np.intp)
        return cls(row, column, pc.list_flatten(values).to_numpy(), len(columns), width)

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * vector[self.column], self.height)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * vector[self.row], self.width)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: SparseMatrix,
    targets: np.ndarray,
    penalty: Objective,
    lowest_weight: float = -np.inf,
    max_steps: int = 1_000,
    tolerance: float = 1e-5,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize mean cross-entropy with ``targets`` (0 to 1) plus ``penalty(weights)``.

    ``penalty`` returns its value and gradient. Fitting stops when the total relative improvement over recent steps
    falls below ``tolerance``, and warns if ``max_steps`` is reached first.
    """

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        logits = features.times(weights) + bias
        n_samples = max(1, len(targets))
        loss = np.sum(np.logaddexp(0, logits) - targets * logits) + BIAS_RIDGE * bias**2
        errors = sigmoid(logits) - targets
        gradient = np.append(
            features.transposed_times(errors), errors.sum() + 2 * BIAS_RIDGE * bias
        )
        penalty_value, penalty_gradient = penalty(weights)
        return loss / n_samples + penalty_value, gradient / n_samples + np.append(
            penalty_gradient, 0
        )

    solution = _minimize(
        objective,
        np.append(np.full(features.width, lowest_weight), -np.inf),
        max_steps,
        tolerance,
    )
    return solution[:-1], float(solution[-1])


def _minimize(
    objective: Objective, lower_bounds: np.ndarray, max_steps: int, tolerance: float
) -> np.ndarray:
    """Minimize ``objective`` with projected L-BFGS from zero, skipping coordinates whose lower bound is active."""
    params = np.zeros(len(lower_bounds))
    loss, gradient = objective(params)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    recent_losses = deque([np.inf], maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        free = np.flatnonzero((params > lower_bounds) | (gradient < 0))
        direction = np.zeros_like(params)
        direction[free] = -_apply_inverse_hessian(
            gradient[free], ((s[free], y[free]) for s, y in history)
        )
        for n_backtracks in range(40):
            trial = np.maximum(params + direction / 2**n_backtracks, lower_bounds)
            trial_loss, trial_gradient = objective(trial)
            if trial_loss < loss + 1e-4 * min(0, gradient @ (trial - params)):
                break
        else:
            if not history:
                return params
            history.clear()
            continue
        history.append((trial - params, trial_gradient - gradient))
        params = trial
        loss = trial_loss
        gradient = trial_gradient
        if recent_losses[0] - loss <= tolerance * loss:
            return params
        recent_losses.append(loss)
    warnings.warn(
        f"the classifier's fit didn't converge in {max_steps} steps",
        RuntimeWarning,
        stacklevel=3,
    )
    return params


def _apply_inverse_hessian(
    vector: np.ndarray, history: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over pairs of parameter difference ``s`` and gradient difference ``y``."""
    curvature_pairs = [(s, y, 1 / (s @ y)) for s, y in history if s @ y > 1e-18]
    alphas = []
    for s, y, rho in reversed(curvature_pairs):
        alphas.append(rho * (s @ vector))
        vector = vector - alphas[-1] * y
    if curvature_pairs:
        _, y, rho = curvature_pairs[-1]
        vector = vector / (rho * (y @ y))
    for (s, y, rho), alpha in zip(curvature_pairs, reversed(alphas)):
        vector = vector + (alpha - rho * (y @ vector)) * s
    return vector
