"""The Adam optimizer (Kingma and Ba, 2015), used to train the small models in this package."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

_BETA1 = 0.9
_BETA2 = 0.999


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimizer that updates `weights` in place, matching gradients to weights by name."""

    def __init__(self, weights: Mapping[str, np.ndarray], rate: float) -> None:
        self.weights, self.rate = weights, rate
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        self._steps += 1
        step_size = (
            self.rate * (1 - _BETA2**self._steps) ** 0.5 / (1 - _BETA1**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            weights = self.weights[name]
            first_moment += (1 - _BETA1) * (gradient - first_moment)
            second_moment += (1 - _BETA2) * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
