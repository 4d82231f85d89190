"""Minimise a smooth function using limited-memory BFGS (L-BFGS)."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 8
_MAX_BACKTRACKS = 40
_TOLERANCE = 1e-7


def minimize(objective: Objective, params: np.ndarray, iterations: int) -> np.ndarray:
    """Minimise `objective` starting from `params`. It must return the loss and its gradient."""
    loss, gradient = objective(params)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(iterations):
        step = -_newton_step(gradient, history)
        for _ in range(_MAX_BACKTRACKS):
            next_loss, next_gradient = objective(params + step)
            if next_loss <= loss + 1e-4 * _dot(gradient, step):
                break
            step /= 2
        else:
            return params
        grad_delta = next_gradient - gradient
        if (curvature := _dot(step, grad_delta)) > 1e-12:
            history.append((step, grad_delta, curvature))
        improvement = loss - next_loss
        params = params + step
        loss = next_loss
        gradient = next_gradient
        if improvement <= _TOLERANCE * max(1, abs(loss)):
            break
    return params


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1, np.sqrt(_dot(gradient, gradient)))
    direction, alphas = gradient.copy(), []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    direction *= curvature / _dot(grad_delta, grad_delta)
    for (step, grad_delta, curvature), alpha in zip(history, reversed(alphas)):
        direction += (alpha - _dot(grad_delta, direction) / curvature) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product whose rounding is independent of the thread count."""
    return float(np.einsum("i,i", left, right))
