"""The Adam optimiser (Kingma and Ba, 2015) for the small models trained in this package."""

from collections.abc import Callable, Sequence

import numpy as np


def minimise[Batch](
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[Batch], Sequence[np.ndarray]],
    batches: Sequence[Batch],
    epochs: int,
    learning_rate: float,
) -> None:
    """Update the parameters in place, decaying the learning rate towards zero. Results are deterministic."""
    rng = np.random.default_rng(0)
    order = [
        batch_idx for _ in range(epochs) for batch_idx in rng.permutation(len(batches))
    ]
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step, batch_idx in enumerate(order, 1):
        step_size = (
            learning_rate
            * min(1, 2 * (1 - (step - 1) / len(order)))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for parameter, gradient, first_moment, second_moment in zip(
            parameters,
            gradient_fn(batches[batch_idx]),
            first_moments,
            second_moments,
            strict=True,
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
