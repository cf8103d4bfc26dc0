"""L-BFGS optimizer for fitting the weights of small models."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

HISTORY_SIZE = 10
SUFFICIENT_DECREASE = 1e-4
MIN_STEP_SIZE = 1e-10


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_weights: int,
    penalty: float,
    max_iterations: int = 150,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Return the weights that minimize the loss plus an L2 `penalty`, using L-BFGS from zero.

    `objective` returns a convex loss and its gradient.
    """

    def evaluate_with_penalty(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = objective(weights)
        return loss + penalty * (weights @ weights) / 2, gradient + penalty * weights

    weights = np.zeros(num_weights)
    loss, gradient = evaluate_with_penalty(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=HISTORY_SIZE)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, history)
        while np.abs(step).max() > MIN_STEP_SIZE:
            new_loss, new_gradient = evaluate_with_penalty(weights + step)
            if new_loss <= loss + SUFFICIENT_DECREASE * (gradient @ step):
                break
            step /= 2
        else:
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        weights, improvement, loss, gradient = (
            weights + step,
            loss - new_loss,
            new_loss,
            new_gradient,
        )
        if improvement <= tolerance * abs(loss):
            break
    return weights


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Approximate the inverse Hessian times the gradient with the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    estimate, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ estimate) / (step @ grad_diff))
        estimate -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    estimate *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        estimate += step * (alpha - (grad_diff @ estimate) / (step @ grad_diff))
    return estimate
