"""Limited-memory BFGS (L-BFGS) for smooth objectives where each evaluation is a Spark job."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_HISTORY_SIZE = 30
_SUFFICIENT_DECREASE = 1e-4
_MAX_HALVINGS = 30
_TOLERANCE = 1e-5


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Return the best point found. ``objective`` must return the value and gradient at a point."""
    point = initial_point
    value, gradient = objective(point)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_steps):
        step = _newton_step(gradient, history)
        for _ in range(_MAX_HALVINGS):
            new_value, new_gradient = objective(point + step)
            if new_value <= value + _SUFFICIENT_DECREASE * _dot(gradient, step):
                break
            step = step / 2
        else:
            return point
        if _dot(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        converged = value - new_value <= _TOLERANCE * abs(value)
        point = point + step
        value = new_value
        gradient = new_gradient
        if converged:
            break
    return point


def _newton_step(gradient: np.ndarray, history: Sequence[tuple]) -> np.ndarray:
    """Compute the quasi-Newton descent direction using the L-BFGS two-loop recursion."""
    if not history:
        return -gradient / max(np.sqrt(_dot(gradient, gradient)), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction = (
            direction
            + (alphas.pop() - _dot(grad_diff, direction) / _dot(step, grad_diff)) * step
        )
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    return float((left * right).sum())
