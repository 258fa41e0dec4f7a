"""Adam optimiser shared by the small models."""

from collections.abc import Sequence

import numpy as np


class Adam:
    """In-place Adam (Kingma and Ba, 2015) with linear learning rate decay to 0 over `n_steps`."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float, n_steps: int):
        self._state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._rates = enumerate(np.linspace(rate, 0, n_steps, endpoint=False), start=1)

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one gradient update to each parameter."""
        t, lr = next(self._rates)
        for (param, exp_avg, exp_avg_sq), grad in zip(
            self._state, gradients, strict=True
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            param -= (
                lr
                * (exp_avg / (1 - 0.9**t))
                / (np.sqrt(exp_avg_sq / (1 - 0.99**t)) + 1e-9)
            )
