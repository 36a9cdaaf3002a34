"""Learned partitioning of a vector space.

The k-NN graph of a sample is split into balanced partitions with a small edge cut, and a
lightweight classifier extends the partitioning to the whole space (Dong, Indyk, Razenshteyn and
Wagner, "Learning Space Partitions for Nearest Neighbor Search", 2020).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from winback.defaults import SEED
from winback.llm.tasks import ragged_offsets
from winback.llm.vectors import normalize_rows

GRAPH_DEGREE = 10
SMOOTHING_ITERATIONS = 20
TRAINING_STEPS = 300
TRAINING_BATCH_SIZE = 1_024
LEARNING_RATE = 0.05

_GRAPH_BLOCK_SIZE = 256


@dataclass(frozen=True)
class PartitionRouter:
    """Softmax classifier that predicts which partitions hold a normalized vector's neighbours."""

    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, levels: int) -> Self:
        """Learn ``2 ** levels`` partitions from a sample of vectors."""
        if levels == 0:
            return cls(np.zeros((sample.shape[1], 1)), np.zeros(1))
        points = normalize_rows(sample).astype(np.float32)
        graph = build_knn_graph(points)
        labels = partition_graph(points, graph, levels)
        mean = points.mean(axis=0)
        scale = max((points - mean).std(), 1e-6)
        inputs = np.column_stack([(points - mean) / scale, np.ones(len(points))])
        coefficients = _fit_softmax(
            inputs, np.column_stack([labels, labels[graph]]), 1 << levels
        )
        weights = coefficients[:-1] / scale
        return cls(weights, coefficients[-1] - mean @ weights)

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's partition logits (unnormalized log-probabilities)."""
        return normalize_rows(vectors) @ self.weights + self.biases

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        return np.argsort(-self.scores(vectors), axis=1, kind="stable")


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return each point's nearest-neighbour indices by cosine similarity, excluding itself."""
    degree = min(GRAPH_DEGREE, len(points) - 1)
    blocks = []
    for start in range(0, len(points), _GRAPH_BLOCK_SIZE):
        similarities = points[start : start + _GRAPH_BLOCK_SIZE] @ points.T
        np.fill_diagonal(similarities[:, start:], -np.inf)
        blocks.append(
            np.argpartition(similarities, -degree, axis=1)[:, -degree:].copy()
        )
    return np.vstack(blocks)


def partition_graph(points: np.ndarray, graph: np.ndarray, levels: int) -> np.ndarray:
    """Apply ``levels`` rounds of spectral bisection; partition sizes differ by at most one.

    A signal is smoothed over the edges within each partition, so splitting at its median cuts few
    edges. Rank-normalizing it each iteration stops it from concentrating on small, dense clusters.
    """
    node_ids = np.repeat(np.arange(len(points)), graph.shape[1])
    src = np.append(node_ids, graph)
    dst = np.append(graph, node_ids)
    labels = np.zeros(len(points), np.int64)
    rng = np.random.default_rng(SEED)
    for _ in range(levels):
        same_partition = labels[src] == labels[dst]
        src = src[same_partition]
        dst = dst[same_partition]
        degrees = np.bincount(src, minlength=len(points))
        sizes = np.bincount(labels)
        signal = points @ rng.normal(size=points.shape[1])
        for _ in range(SMOOTHING_ITERATIONS):
            smoothed = (signal + np.bincount(src, signal[dst], len(points))) / (
                degrees + 1
            )
            signal[np.lexsort((smoothed, labels))] = np.arange(len(points))
            signal = (signal - ragged_offsets(sizes)[labels]) / sizes[labels]
        labels = 2 * labels + (signal >= 0.5)
    return labels


def _fit_softmax(inputs: np.ndarray, labels: np.ndarray, n_classes: int) -> np.ndarray:
    """Minimize cross-entropy over multiple labels per row, using RMSProp with linear LR decay."""
    weights, mean_sq_grad = np.zeros((2, inputs.shape[1], n_classes))
    rng = np.random.default_rng(SEED)
    for step in range(TRAINING_STEPS):
        batch_indices = rng.integers(len(inputs), size=TRAINING_BATCH_SIZE)
        logits = inputs[batch_indices] @ weights
        errors = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors /= errors.sum(axis=1, keepdims=True)
        for targets in labels[batch_indices].T:
            errors[np.arange(len(batch_indices)), targets] -= 1 / labels.shape[1]
        grad = inputs[batch_indices].T @ errors
        mean_sq_grad += (grad**2 - mean_sq_grad) / min(step + 1, 20)
        weights -= (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * grad
            / np.sqrt(mean_sq_grad + 1e-12)
        )
    return weights
