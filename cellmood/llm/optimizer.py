"""Gradient descent for small models trained in NumPy."""

from collections.abc import Mapping

import numpy as np

_BETA1 = 0.9
_BETA2 = 0.99


class Adam:
    """Adam optimizer (Kingma and Ba, 2015).

    The learning rate decays linearly to zero over the second half of ``n_steps``.
    """

    def __init__(
        self, weights: Mapping[str, np.ndarray], rate: float, n_steps: int
    ) -> None:
        self._weights = weights
        self._rate = rate
        self._n_steps = n_steps
        self._step = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        """Update the weights in place."""
        learning_rate = self._rate * min(1.0, 2 * (1 - self._step / self._n_steps))
        self._step += 1
        for name, gradient in gradients.items():
            self._means[name] += (1 - _BETA1) * (gradient - self._means[name])
            self._squares[name] += (1 - _BETA2) * (gradient**2 - self._squares[name])
            first_moment = self._means[name] / (1 - _BETA1**self._step)
            second_moment = self._squares[name] / (1 - _BETA2**self._step)
            self._weights[name][...] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
