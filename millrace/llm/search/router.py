"""Learned space partitions (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a sample is split into balanced partitions with a small edge cut. A small
classifier is then trained to predict which partitions contain a vector's neighbours.
"""

import math
from typing import NamedTuple, Self

import numpy as np

from millrace.llm.arrays import softmax
from millrace.llm.search.vectors import SCORE_BATCH_SIZE

GRAPH_NEIGHBOURS = 16
MAX_IMBALANCE = 1.1
REFINEMENT_ROUNDS = 40

HIDDEN_UNITS = 128
STEPS, BATCH_SIZE, LEARNING_RATE = 800, 256, 0.01


class Router(NamedTuple):
    """A softmax classifier over partitions, fed by the normalized vector and one hidden layer."""

    hidden: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_partitions: int, seed: int = 0) -> Self:
        """Partition the sample's k-NN graph and train with Adam on each neighbourhood's labels."""
        rng = np.random.default_rng(seed)
        graph = build_knn_graph(sample, GRAPH_NEIGHBOURS)
        labels = balanced_partition(
            graph, _seed_affinities(sample, num_partitions, rng), rng
        )
        inputs = _build_input_features(sample)
        hidden = rng.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN_UNITS))
        router = cls(hidden, np.zeros((inputs.shape[1] + HIDDEN_UNITS, num_partitions)))
        first_moments, second_moments = (
            [np.zeros_like(w) for w in router] for _ in range(2)
        )
        for step in range(1, STEPS + 1):
            batch = rng.integers(len(sample), size=BATCH_SIZE)
            targets = _count_votes(
                np.arange(BATCH_SIZE)[:, None], labels[graph[batch]], num_partitions
            )
            features = router._features(inputs[batch])
            error = softmax(features @ router.output) - targets / graph.shape[1]
            hidden_error = (error @ router.output[-HIDDEN_UNITS:].T) * (
                features[:, -HIDDEN_UNITS:] > 0
            )
            gradients = inputs[batch].T @ hidden_error, features.T @ error
            lr = (
                LEARNING_RATE
                * (1 - step / STEPS)
                * math.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for weights, gradient, m, v in zip(
                router, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                weights -= lr * m / (np.sqrt(v) + 1e-8)
        return router

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Return unnormalized log probabilities that each partition holds a vector's neighbours."""
        return self._features(_build_input_features(vectors)) @ self.output

    def preferences(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")

    def _features(self, inputs: np.ndarray) -> np.ndarray:
        return np.hstack([inputs, np.maximum(inputs @ self.hidden, 0)])


def build_knn_graph(sample: np.ndarray, num_neighbours: int) -> np.ndarray:
    """Return the indices of each point and its nearest neighbours by inner product."""
    size = min(num_neighbours + 1, len(sample))
    neighbours = []
    points = (sample / np.abs(sample).max()).astype(np.float32)
    for rows in np.array_split(
        np.arange(len(sample)), 1 + len(sample) ** 2 // SCORE_BATCH_SIZE
    ):
        scores = points[rows] @ points.T
        scores[np.arange(len(rows)), rows] = np.inf
        neighbours.append(np.argpartition(scores, -size, axis=1)[:, -size:].copy())
    return np.vstack(neighbours)


def balanced_partition(
    graph: np.ndarray, affinities: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Partition the graph by label propagation, capping sizes at ``MAX_IMBALANCE`` times the mean.

    Labels are initialized from ``affinities``. Each round reassigns a random half of the points
    based on their neighbours' labels, subject to partition capacity.
    """
    count, num_partitions = affinities.shape
    capacity = math.ceil(MAX_IMBALANCE * count / num_partitions)
    points = np.arange(count)[:, None]
    labels = _assign_with_capacity(affinities, np.full(num_partitions, capacity))
    for _ in range(REFINEMENT_ROUNDS):
        votes = _count_votes(points, labels[graph], num_partitions) + _count_votes(
            graph, labels[points], num_partitions
        )
        votes[points[:, 0], labels] -= 2
        active = rng.random(count) < 0.5
        sizes = np.bincount(labels[~active], minlength=num_partitions)
        labels[active] = _assign_with_capacity(
            votes[active] + affinities[active] - sizes / capacity, capacity - sizes
        )
    return labels


def _assign_with_capacity(affinities: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Assign each point to its best partition with spare capacity, highest affinity first."""
    labels = np.full(len(affinities), -1)
    while len(unassigned := np.flatnonzero(labels < 0)):
        scores = np.where(capacity > 0, affinities[unassigned], -np.inf)
        order = np.lexsort((-scores.max(axis=1), scores.argmax(axis=1)))
        preferred = scores.argmax(axis=1)[order]
        fits = (
            np.arange(len(order)) - np.searchsorted(preferred, preferred)
            < capacity[preferred]
        )
        labels[unassigned[order[fits]]] = preferred[fits]
        capacity = capacity - np.bincount(preferred[fits], minlength=len(capacity))
    return labels


def _seed_affinities(
    sample: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Compute each point's cosine similarity to one random seed point per partition."""
    normalized = _l2_normalize(sample)
    return (
        normalized
        @ normalized[rng.choice(len(sample), num_partitions, replace=False)].T
    )


def _count_votes(points: np.ndarray, labels: np.ndarray, num_labels: int) -> np.ndarray:
    """Count the occurrences of each (point, label) pair."""
    size = (points.max() + 1) * num_labels
    return np.bincount((points * num_labels + labels).ravel(), minlength=size).reshape(
        -1, num_labels
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    tiny = np.finfo(np.float64).tiny
    scaled = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), tiny)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), tiny)


def _build_input_features(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit root mean square and append a constant bias feature."""
    scaled = _l2_normalize(vectors) * math.sqrt(vectors.shape[1])
    return np.hstack([scaled, np.ones((len(vectors), 1))])
