"""Gradient descent utilities for this package's small models, which are trained on samples of bounded size."""

import math
from collections.abc import Callable, Iterator

import numpy as np

Weights = dict[str, np.ndarray]

# Recommended Adam decay rates (beta1, beta2) for the first and second moment estimates.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * (1 + np.tanh(0.5 * values))


def init_layer_weights(
    fan_in: int, fan_out: int, rng: np.random.Generator
) -> np.ndarray:
    """Return LeCun normal initial weights, which preserve the variance of the inputs."""
    return (rng.normal(size=(fan_in, fan_out)) / math.sqrt(fan_in)).astype(np.float32)


def minibatches(
    num_samples: int, batch_size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Return ``steps`` batches of indices below ``num_samples``, covering all of them and reshuffling each epoch."""
    batch_size = min(batch_size, num_samples)
    indices = np.concatenate(
        [
            rng.permutation(num_samples)
            for _ in range(math.ceil(steps * batch_size / num_samples))
        ]
    )
    return iter(indices[: steps * batch_size].reshape(steps, batch_size))


def optimise_adam(
    weights: Weights,
    gradient_fn: Callable[[np.ndarray], Weights],
    batches: Iterator[np.ndarray],
    rate: float,
    decay: float = 0.0,
) -> None:
    """Update ``weights`` in place using Adam with decoupled weight decay, one step per batch."""
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step, batch in enumerate(batches, start=1):
        bias_corrected_rate = (
            rate * math.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
        )
        for name, grad in gradient_fn(batch).items():
            first_moments[name] += (1 - _MEAN_DECAY) * (grad - first_moments[name])
            second_moments[name] += (1 - _SQUARE_DECAY) * (
                grad**2 - second_moments[name]
            )
            weights[name] *= 1 - rate * decay
            weights[name] -= (
                bias_corrected_rate
                * first_moments[name]
                / (np.sqrt(second_moments[name]) + 1e-8)
            )
