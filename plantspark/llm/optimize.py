"""Gradient descent for small models fitted on bounded samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def minimize(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) with linear learning rate decay and parameters bounded below by `lowest`."""
    params = initial_params.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        grad = grad_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        params = np.maximum(
            params - rate * (1 - (step - 1) / steps) * direction, lowest
        )
    return params
