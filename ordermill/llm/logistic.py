"""Logistic regression on a sparse sample that fits in memory."""

from collections import deque
from collections.abc import Callable

import numpy as np

from ordermill.llm.ragged import Ragged

MAX_ITERATIONS = 100
TOLERANCE = 1e-6

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    indices: Ragged,
    values: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised weights and a bias to sparse rows of feature indices and values.

    A pseudo-count of 0.5 for each class keeps the bias finite, even if all labels are the same.
    """

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        logits = (
            indices.with_values(values * weights[indices.values]).reduce(np.add) + bias
        )
        errors = sigmoid(logits) - labels
        loss = np.sum(np.logaddexp(0, logits) - labels * logits)
        loss += penalty / 2 * weights @ weights + np.logaddexp(0, bias) - bias / 2
        weight_grad = np.bincount(
            indices.values, values * np.repeat(errors, indices.lengths), n_features
        )
        return loss, np.append(
            weight_grad + penalty * weights, errors.sum() + sigmoid(bias) - 0.5
        )

    initial_params = np.zeros(n_features + 1)
    initial_params[-1] = np.log(
        (labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)
    )
    fitted_params = _minimise_lbfgs(objective, initial_params)
    return fitted_params[:-1], float(fitted_params[-1])


def _minimise_lbfgs(objective: Objective, params: np.ndarray) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS (Nocedal, 1980) with backtracking."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    loss, gradient = objective(params)
    for _ in range(MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        if -step @ gradient <= TOLERANCE * loss:
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * step @ gradient:
            step /= 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
