"""A sparse linear scorer over hashed features, as plain arrays that travel with a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FILTER_BITS = 20


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class SparseWeights:
    """Weights of the features that have any, by sorted 32-bit hash."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self.features & np.uint32((1 << FILTER_BITS) - 1)] = True

    def score(self, features: np.ndarray) -> float:
        """Probability of label 1; a feature counts once however often it occurs."""
        near = features[self.seen[features & np.uint32((1 << FILTER_BITS) - 1)]]
        at = np.searchsorted(self.features, near)
        at = np.unique(at[self.features[np.minimum(at, len(self.features) - 1)] == near]) if len(self.features) else at[:0]
        return float(sigmoid(self.bias + self.weights[at].sum()))


def fit_ftrl(
    rows: list[np.ndarray], labels: np.ndarray, *, alpha: float, l1: float, l2: float, passes: int, least_rows: int
) -> SparseWeights:
    """Logistic regression by FTRL-proximal over rows of distinct hashed features.

    Every feature has a learning rate of its own, which falls with the gradients it has
    seen, and a weight only once their sum exceeds ``l1``.  Features in fewer than
    ``least_rows`` rows are left out.  ``labels`` are probabilities; without rows the
    result scores everything near 0.1.
    """
    prior = (labels.sum() + 0.1) / (len(labels) + 1)
    features, at, counts = np.unique(np.concatenate([*rows, np.empty(0, np.uint32)]), return_inverse=True, return_counts=True)
    bounds = np.cumsum([0, *map(len, rows)])
    used = [own[counts[own] >= least_rows] for own in (at[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True))]
    z, n = np.zeros(len(features)), np.zeros(len(features))
    bias = float(np.log(prior / (1 - prior)))
    bias_n = 0.0

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / alpha + l2), 0.0)

    random = np.random.default_rng(5)
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            own = used[i]
            z_own, n_own = z[own], n[own]
            w = weights(z_own, n_own)
            gradient = float(sigmoid(bias + w.sum())) - labels[i]
            n_new = n_own + gradient**2
            z[own] = z_own + gradient - (np.sqrt(n_new) - np.sqrt(n_own)) / alpha * w
            n[own] = n_new
            bias_n += gradient**2
            bias -= alpha * gradient / (1 + np.sqrt(bias_n))
    w = weights(z, n)
    return SparseWeights(features[w != 0].astype(np.uint32), w[w != 0], bias)
