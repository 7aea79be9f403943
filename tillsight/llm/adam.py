"""Adam optimizer for training the small neural models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with a learning rate that decays to zero over ``steps``."""

    def __init__(
        self, weights: Sequence[np.ndarray], learning_rate: float, steps: int
    ) -> None:
        self._state = [
            (weight, np.zeros_like(weight), np.zeros_like(weight)) for weight in weights
        ]
        self._rate = learning_rate
        self._steps = steps
        self._done = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimization step, updating the weights in place."""
        step_size = self._rate * min(1.0, 2 * (1 - self._done / self._steps))
        self._done += 1
        step_size *= (1 - SQUARE_DECAY**self._done) ** 0.5 / (
            1 - MEAN_DECAY**self._done
        )
        for (weight, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (gradient * gradient - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
