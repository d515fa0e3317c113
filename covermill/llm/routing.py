"""Learn a partitioning of a vector space from a bounded sample.

Based on Dong, Indyk, Razenshteyn and Wagner, "Learning Space Partitions for Nearest Neighbor
Search" (2020): split the sample's k-NN graph into balanced partitions, then train a classifier to
predict which partitions contain a vector's neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_GRAPH_DEGREE = 12
_ROWS_PER_MATMUL = 512
_POWER_ITERATIONS = 30
_REFINEMENT_ROUNDS = 12
_MAX_IMBALANCE = 0.1

_TRAINING_STEPS = 150
_BATCH_ROWS = 2048
_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class Router:
    """Softmax classifier over unit vectors; a query's magnitude does not affect its neighbours."""

    weights: np.ndarray
    bias: np.ndarray

    @property
    def partitions(self) -> int:
        return len(self.bias)

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return normalise_vectors(vectors) @ self.weights + self.bias

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions by descending probability for each vector."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero vectors, scaling them first to avoid overflow when squaring."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_router(sample: np.ndarray, num_partitions: int, seed: int = 0) -> Router:
    if num_partitions == 1:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1))
    rng = np.random.default_rng(seed)
    points = normalise_vectors(sample).astype(np.float32)
    neighbours = build_knn_graph(points)
    labels = partition_graph(neighbours, num_partitions, rng)
    nodes = np.arange(len(points))[:, None]
    votes = _count_votes(nodes, labels[np.hstack((nodes, neighbours))], num_partitions)
    return _train(
        points, (votes / votes.sum(axis=1, keepdims=True)).astype(np.float32), rng
    )


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return each point's exact nearest neighbours, excluding the point itself."""
    degree = min(_GRAPH_DEGREE, len(points) - 1)
    neighbours = np.empty((len(points), degree), np.int64)
    for start in range(0, len(points), _ROWS_PER_MATMUL):
        rows = np.arange(start, min(start + _ROWS_PER_MATMUL, len(points)))
        scores = points[rows] @ points.T
        scores[rows - start, rows] = -np.inf
        neighbours[rows] = np.argpartition(scores, -degree, axis=1)[:, -degree:]
    return neighbours


def partition_graph(
    neighbours: np.ndarray, num_parts: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node to a partition, keeping sizes nearly equal and the edge cut small.

    Recursive spectral bisection produces equal-sized partitions. Refinement then moves nodes to
    the most common partition among their neighbours, subject to the balance constraint.
    """
    nodes = np.arange(len(neighbours))
    edges = np.stack((np.repeat(nodes, neighbours.shape[1]), neighbours.ravel()))
    edges = np.hstack((edges, edges[::-1]))
    labels = _bisect(len(nodes), edges, num_parts, rng)
    for _ in range(_REFINEMENT_ROUNDS):
        _refine(labels, edges, num_parts, rng)
    return labels


def _bisect(
    size: int, edges: np.ndarray, num_parts: int, rng: np.random.Generator
) -> np.ndarray:
    labels = np.zeros(size, np.int64)
    if num_parts == 1:
        return labels
    order = np.argsort(_approximate_fiedler_vector(size, edges, rng))
    low, high = np.split(order, [size * (num_parts // 2) // num_parts])
    for nodes, offset, count in (
        (low, 0, num_parts // 2),
        (high, num_parts // 2, num_parts - num_parts // 2),
    ):
        local_ids = np.full(size, -1)
        local_ids[nodes] = np.arange(len(nodes))
        local_edges = local_ids[edges]
        labels[nodes] = offset + _bisect(
            len(nodes), local_edges[:, local_edges.min(axis=0) >= 0], count, rng
        )
    return labels


def _approximate_fiedler_vector(
    size: int, edges: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Approximate the Fiedler vector by power iteration of a lazy random walk on random noise."""
    degrees = np.bincount(edges[0], minlength=size) + 1
    vector = rng.standard_normal(size)
    for _ in range(_POWER_ITERATIONS):
        vector = (vector + np.bincount(edges[0], vector[edges[1]], size)) / degrees
        vector -= vector.mean()
        vector /= np.abs(vector).max() or 1
    return vector


def _refine(
    labels: np.ndarray, edges: np.ndarray, num_parts: int, rng: np.random.Generator
) -> None:
    votes = _count_votes(edges[0], labels[edges[1]], num_parts)
    targets = votes.argmax(axis=1)
    gain = votes.max(axis=1) - votes[np.arange(len(labels)), labels]
    # Move only a random subset per round so neighbours do not oscillate between partitions.
    candidates = np.flatnonzero((gain > 0) & (rng.random(len(labels)) < 0.7))
    sizes = np.bincount(labels, minlength=num_parts)
    mean_size = len(labels) / num_parts
    for node in candidates[np.argsort(-gain[candidates], kind="stable")]:
        src_size = sizes[labels[node]] - 1
        dst_size = sizes[targets[node]] + 1
        if src_size >= mean_size * (1 - _MAX_IMBALANCE) and dst_size <= mean_size * (
            1 + _MAX_IMBALANCE
        ):
            sizes[labels[node]], sizes[targets[node]], labels[node] = (
                src_size,
                dst_size,
                targets[node],
            )


def _count_votes(nodes: np.ndarray, labels: np.ndarray, num_parts: int) -> np.ndarray:
    flat_indices = (nodes * num_parts + labels).ravel()
    return np.bincount(flat_indices, minlength=(nodes.max() + 1) * num_parts).reshape(
        -1, num_parts
    )


def _train(points: np.ndarray, targets: np.ndarray, rng: np.random.Generator) -> Router:
    """Minimise cross-entropy with Adam on inputs standardised to zero mean and unit variance."""
    centre = points.mean(axis=0)
    scale = (points - centre).std() or np.float32(1)
    inputs = np.column_stack(
        ((points - centre) / scale, np.ones(len(points), np.float32))
    )
    parameters, moment1, moment2 = np.zeros(
        (3, inputs.shape[1], targets.shape[1]), np.float32
    )
    for step in range(1, _TRAINING_STEPS + 1):
        rows = rng.permutation(len(inputs))[:_BATCH_ROWS]
        logits = inputs[rows] @ parameters
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors = exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[rows]
        gradient = inputs[rows].T @ errors / len(rows)
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        parameters -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    weights = parameters[:-1].astype(np.float64) / scale
    return Router(weights, parameters[-1] - centre @ weights)
