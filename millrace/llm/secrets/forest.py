"""A random forest for binary classification (Breiman, 2001), stored as flat arrays."""

import math
from typing import NamedTuple, Self

import numpy as np

LEAF = -1
NUM_THRESHOLDS = 32


class Forest(NamedTuple):
    """A random forest. Samples go to child ``left``, or ``left + 1`` if above the threshold."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    share: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        trees: int = 48,
        max_depth: int = 14,
        seed: int = 0,
    ) -> Self:
        """Fit each tree on a bootstrap sample, considering a random feature subset per split."""
        rng = np.random.default_rng(seed)
        thresholds = np.array(
            [_compute_bin_thresholds(np.unique(column)) for column in rows.T]
        )
        bins = np.array([np.searchsorted(*pair) for pair in zip(thresholds, rows.T)]).T
        max_features = min(rows.shape[1], 2 * math.isqrt(rows.shape[1]))
        queue = [(rng.integers(len(rows), size=len(rows)), 0) for _ in range(trees)]
        nodes = []
        for node_id, (indices, depth) in enumerate(queue):
            queue[node_id], positive_rate, split = None, labels[indices].mean(), None
            if 0 < positive_rate < 1 and depth < max_depth:
                features = rng.choice(rows.shape[1], max_features, replace=False)
                split = _find_best_split(
                    bins[np.ix_(indices, features)], labels[indices]
                )
            if split is None:
                nodes.append((0, 0.0, LEAF, positive_rate))
                continue
            feature, split_bin = features[split[0]], split[1]
            nodes.append(
                (feature, thresholds[feature, split_bin], len(queue), positive_rate)
            )
            goes_left = bins[indices, feature] <= split_bin
            queue += [(indices[goes_left], depth + 1), (indices[~goes_left], depth + 1)]
        return cls(np.arange(trees), *map(np.array, zip(*nodes)))

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict each row's positive class probability by averaging its leaf values over trees."""
        nodes = np.tile(self.roots, (len(rows), 1))
        while (is_internal := self.left[nodes] != LEAF).any():
            goes_right = (
                np.take_along_axis(rows, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = np.where(is_internal, self.left[nodes] + goes_right, nodes)
        return self.share[nodes].mean(axis=1)


def _compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return evenly spaced quantiles of a feature's distinct values, ending at the maximum."""
    return np.quantile(values, np.linspace(0, 1, NUM_THRESHOLDS))


def _find_best_split(bins: np.ndarray, labels: np.ndarray) -> tuple[int, int] | None:
    """Return the (column, last left bin) with the lowest Gini impurity, or None if unsplittable."""
    flat_bins = bins + NUM_THRESHOLDS * np.arange(bins.shape[1])
    n_left, left_positives = (
        np.bincount(subset.ravel(), minlength=NUM_THRESHOLDS * bins.shape[1])
        .reshape(-1, NUM_THRESHOLDS)
        .cumsum(axis=1)
        for subset in (flat_bins, flat_bins[labels])
    )
    n_right = len(labels) - n_left
    right_positives = labels.sum() - left_positives
    purity = left_positives**2 / np.maximum(
        n_left, 1
    ) + right_positives**2 / np.maximum(n_right, 1)
    purity[(n_left == 0) | (n_right == 0)] = -1
    return (
        np.unravel_index(purity.argmax(), purity.shape) if purity.max() >= 0 else None
    )
