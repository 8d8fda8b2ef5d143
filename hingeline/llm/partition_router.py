"""Learn a partitioning of vector space that keeps nearest neighbours in the same partition.

Based on Dong, Indyk, Razenshteyn and Wagner, "Learning space partitions for nearest neighbor
search", 2020: a sample's k-NN graph is split into balanced partitions with a small edge cut, and a
small neural network is trained to generalise that assignment to any vector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from hingeline.llm.batches import lengths_to_offsets
from hingeline.matrices import with_ones

GRAPH_DEGREE = 10

_GRAPH_BLOCK = 512
_REFINEMENTS = 15
_HIDDEN_UNITS = 128
_TRAINING_STEPS = 400
_BATCH_ROWS = 256
_RATE, _DECAY = 0.01, 1e-4
_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.999


@dataclass(frozen=True)
class Router:
    """A single-hidden-layer network that predicts which partitions hold a vector's neighbours."""

    hidden: np.ndarray
    output: np.ndarray

    @property
    def width(self) -> int:
        return len(self.hidden) - 1

    @property
    def partitions(self) -> int:
        return self.output.shape[1]

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        logits = (
            with_ones(np.maximum(_prepare_inputs(vectors) @ self.hidden, 0))
            @ self.output
        )
        return np.argsort(-logits, axis=1, kind="stable").astype(np.int32)


def fit_router(sample: np.ndarray, n_partitions: int, seed: int) -> Router:
    """Train a router for ``n_partitions`` partitions, which must not exceed the sample size."""
    if n_partitions == 1:
        return Router(np.zeros((sample.shape[1] + 1, 1)), np.zeros((2, 1)))
    rng = np.random.default_rng(seed)
    unit_vectors = _l2_normalise(sample)
    neighbours = neighbour_graph(unit_vectors)
    centres = unit_vectors[rng.choice(len(sample), n_partitions, replace=False)]
    labels = refine_partition(
        neighbours,
        _assign_balanced_partitions(unit_vectors @ centres.T),
        n_partitions,
        rng,
    )
    # Use soft labels from each row and its neighbours so the model also ranks secondary partitions.
    neighbourhood_labels = np.column_stack([labels, labels[neighbours]])
    targets = (
        _count_by_partition(
            np.indices(neighbourhood_labels.shape)[0],
            neighbourhood_labels,
            n_partitions,
        )
        / neighbourhood_labels.shape[1]
    )
    return _train_router(_prepare_inputs(sample), targets, rng)


def neighbour_graph(unit_vectors: np.ndarray) -> np.ndarray:
    """Return the indices of each row's nearest neighbours, in no particular order."""
    degree = min(GRAPH_DEGREE, len(unit_vectors) - 1)
    blocks = []
    unit_vectors = unit_vectors.astype(np.float32)
    for start in range(0, len(unit_vectors), _GRAPH_BLOCK):
        distances = -unit_vectors[start : start + _GRAPH_BLOCK] @ unit_vectors.T
        np.fill_diagonal(distances[:, start:], np.inf)
        blocks.append(np.argpartition(distances, degree - 1, axis=1)[:, :degree].copy())
    return np.concatenate(blocks)


def refine_partition(
    neighbours: np.ndarray,
    labels: np.ndarray,
    n_partitions: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Reduce the edge cut by label propagation while keeping partition sizes balanced."""
    row_indices = np.indices(neighbours.shape)[0]
    src = np.append(row_indices, neighbours)
    dst = np.append(neighbours, row_indices)
    best_labels = labels
    for _ in range(_REFINEMENTS):
        votes = (
            _count_by_partition(src, labels[dst], n_partitions)
            + rng.random((len(labels), n_partitions)) / 2
        )
        # Pin about half the rows; if all updated at once, neighbours would just swap labels.
        pinned = np.flatnonzero(rng.random(len(labels)) < 0.5)
        votes[pinned, labels[pinned]] = np.inf
        labels = _assign_balanced_partitions(votes)
        best_labels = min(
            best_labels,
            labels,
            key=lambda candidate: np.count_nonzero(candidate[src] != candidate[dst]),
        )
    return best_labels


def _assign_balanced_partitions(scores: np.ndarray) -> np.ndarray:
    """Greedily assign rows to their best partition with spare capacity, highest scores first."""
    n_rows, n_partitions = scores.shape
    capacity = n_rows // n_partitions + (
        np.arange(n_partitions) < n_rows % n_partitions
    )
    labels = np.empty(n_rows, np.int64)
    unassigned = np.arange(n_rows)
    while len(unassigned):
        masked_scores = np.where(capacity > 0, scores[unassigned], -np.inf)
        preferred = masked_scores.argmax(axis=1)
        order = np.lexsort([-masked_scores.max(axis=1), preferred])
        unassigned = unassigned[order]
        preferred = preferred[order]
        demand = np.bincount(preferred, minlength=n_partitions)
        accepted = (
            np.arange(len(unassigned)) - lengths_to_offsets(demand)[preferred]
            < capacity[preferred]
        )
        labels[unassigned[accepted]] = preferred[accepted]
        unassigned = unassigned[~accepted]
        capacity = np.maximum(capacity - demand, 0)
    return labels


def _train_router(
    inputs: np.ndarray, targets: np.ndarray, rng: np.random.Generator
) -> Router:
    """Minimise the cross-entropy loss with Adam."""
    hidden = rng.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], _HIDDEN_UNITS))
    output = np.zeros((_HIDDEN_UNITS + 1, targets.shape[1]))
    moments = [np.zeros((2, *layer.shape)) for layer in (hidden, output)]
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(len(inputs), size=_BATCH_ROWS)
        activations = with_ones(np.maximum(inputs[batch] @ hidden, 0))
        logits = activations @ output
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[batch]
        ) / _BATCH_ROWS
        gradients = (
            inputs[batch].T @ (errors @ output.T * (activations > 0))[:, :-1],
            activations.T @ errors,
        )
        learning_rate = _RATE * (1 - step / _TRAINING_STEPS)
        learning_rate *= (1 - _SCALE_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
        for layer, (first_moment, second_moment), gradient in zip(
            (hidden, output), moments, gradients
        ):
            gradient = gradient + _DECAY * layer
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SCALE_MOMENTUM) * (gradient**2 - second_moment)
            layer -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Router(hidden, output)


def _count_by_partition(
    row_indices: np.ndarray, labels: np.ndarray, n_partitions: int
) -> np.ndarray:
    flat_indices = (row_indices * n_partitions + labels).ravel()
    return np.bincount(
        flat_indices, minlength=(row_indices.max() + 1) * n_partitions
    ).reshape(-1, n_partitions)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _prepare_inputs(vectors: np.ndarray) -> np.ndarray:
    return with_ones(_l2_normalise(vectors) * vectors.shape[1] ** 0.5)
