"""Sparse multinomial logistic regression trained with FTRL, calibrated by temperature scaling."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Search grid for temperature scaling.
TEMPERATURES = np.geomspace(0.02, 50, 400)


class Example(NamedTuple):
    """A sparse training example: unique feature indices, their values, and the class index."""

    features: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal (McMahan et al., 2013) with an elastic-net penalty.

    `alpha` and `beta` control the per-coordinate learning rate. `l1` keeps a weight at exactly zero
    until its accumulated gradient is large enough, and `l2` shrinks the non-zero weights.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.05
    epochs: int = 3
    min_steps: int = 2000
    seed: int = 0

    def fit(
        self, examples: Sequence[Example], num_features: int, num_classes: int
    ) -> np.ndarray:
        """Train the model and return weights of shape (num_features, num_classes).

        Small datasets are trained for extra epochs, up to `min_steps` updates.
        """
        z, grad_sq_sum = np.zeros((2, num_features, num_classes), np.float32)
        rng = np.random.default_rng(self.seed)
        for _ in range(max(self.epochs, self.min_steps // len(examples))):
            for example_idx in rng.permutation(len(examples)):
                indices, values, label = examples[example_idx]
                active_z = z[indices]
                active_sq_sum = grad_sq_sum[indices]
                weights = self._weights(active_z, active_sq_sum)
                error = np.exp(log_softmax(values @ weights))
                error[label] -= 1
                gradient = np.outer(values, error)
                grad_sq_sum[indices] = new_sq_sum = active_sq_sum + gradient**2
                sigma = (np.sqrt(new_sq_sum) - np.sqrt(active_sq_sum)) / self.alpha
                z[indices] = active_z + gradient - sigma * weights
        return self._weights(z, grad_sq_sum)

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        thresholded_z = z - z.clip(-self.l1, self.l1)
        return -thresholded_z / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def fit_temperature(logits: np.ndarray, labels: Sequence[int]) -> float:
    """Return the temperature that maximises held-out likelihood, or 1 if there are no examples.

    Label smoothing assumes one more error than was observed, so that perfect held-out accuracy
    does not produce overconfident probabilities.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    num_classes = logits.shape[1]
    targets = np.eye(num_classes)[labels] * (1 - smoothing) + smoothing / num_classes
    scores = [
        (targets * log_softmax(logits / temperature)).sum()
        for temperature in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmax(scores)])
