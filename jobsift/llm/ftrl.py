"""Sparse multinomial logistic regression trained with FTRL-Proximal (McMahan et al., 2013)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A row's unique feature indices and their values.
SparseRow = tuple[np.ndarray, np.ndarray]

_TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class Ftrl:
    """Learning rate (``alpha``, ``beta``) and elastic-net penalties. ``l1`` induces sparsity."""

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self, rows: Sequence[SparseRow], labels: Sequence[int], classes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train and return the sorted features with nonzero weight and their per-class weights."""
        features = np.unique(np.concatenate([indices for indices, _ in rows]))
        feature_positions = [
            np.searchsorted(features, indices).astype(np.int32) for indices, _ in rows
        ]
        linear, squared_grads = np.zeros((2, len(features), classes), np.float32)
        for _ in range(self.epochs):
            for positions, (_, values), label in zip(feature_positions, rows, labels):
                old_squared = squared_grads[positions]
                weights = self._leader(linear[positions], old_squared)
                error = softmax(values @ weights)
                error[label] -= 1
                gradient = np.outer(values, error)
                new_squared = squared_grads[positions] = old_squared + gradient**2
                linear[positions] += (
                    gradient
                    - (np.sqrt(new_squared) - np.sqrt(old_squared))
                    / self.alpha
                    * weights
                )
        weights = self._leader(linear, squared_grads)
        is_nonzero = weights.any(axis=1)
        return features[is_nonzero], weights[is_nonzero]

    def _leader(self, linear: np.ndarray, squared_grads: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus regularisation."""
        soft_thresholded = np.clip(linear, -self.l1, self.l1) - linear
        return soft_thresholded / (
            (self.beta + np.sqrt(squared_grads)) / self.alpha + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: Sequence[int]) -> float:
    """Return the temperature that minimises cross-entropy on held-out logits, or 1 if empty.

    Labels are smoothed with one pseudo-observation, so error-free data does not cause overconfidence.
    """
    if not len(labels):
        return 1.0
    num_rows, classes = logits.shape
    targets = (num_rows * np.eye(classes)[labels] + 1 / classes) / (num_rows + 1)

    def loss(temperature: float) -> float:
        return -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()

    return float(min(_TEMPERATURES, key=loss))
