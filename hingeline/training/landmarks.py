"""Select landmark points for a low-rank (Nystrom) approximation of a table's kernel matrix."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np

from hingeline.functions.kernels import Gaussian
from hingeline.matrices import mix64, with_ones
from hingeline.training.blocks import Block, RowBlocks

PIVOT_PASSES = 4
CANDIDATES_PER_PASS = 384
CLUSTERING_PASSES = 10

# A point is redundant once the landmarks approximate its k(x, x) within this tolerance.
_RESIDUAL_TOLERANCE = 1e-9
_MIN_EIGENVALUE_RATIO = 1e-13


def spanning_points(
    blocks: RowBlocks, kernel: Gaussian, limit: int, seed: int
) -> np.ndarray:
    """Select up to ``limit`` landmarks by pivoted Cholesky factorisation of the full Gram matrix.

    Each pass computes every row's residual under the current pivots and samples candidates in
    proportion to it (Chen, Epperly, Tropp and Webber, "Randomly pivoted Cholesky", 2022). Dense
    regions are therefore covered first, followed by any remaining cluster, however small. Each
    pass may use half of the remaining landmark budget; the final pass may use all of it.
    """
    pivots = np.empty((0, blocks.width))
    for pass_number in range(1, PIVOT_PASSES + 1):
        feature_map = partial(
            _compute_whitened_features,
            kernel.against(pivots, np.matmul),
            compute_whitening_matrix(kernel, pivots),
        )
        candidates, counts = _sample_candidates(
            blocks,
            lambda rows: compute_residuals(feature_map(rows)),
            seed + pass_number,
        )
        features = feature_map(candidates)
        remaining = limit - len(pivots)
        quota = remaining if pass_number == PIVOT_PASSES else (remaining + 1) // 2
        selected = _select_greedy_pivots(
            kernel.matrix(candidates, candidates) - features @ features.T, counts, quota
        )
        pivots = np.vstack([pivots, candidates[selected]])
        if not selected or len(pivots) == limit:
            break
    return pivots


def cluster_centres(
    blocks: RowBlocks, kernel: Gaussian, limit: int, seed: int
) -> np.ndarray:
    """Compute up to ``limit`` k-means centres over all rows (Zhang, Tsang and Kwok, 2008)."""
    centres, _ = _sample_candidates(
        blocks, lambda rows: np.ones(len(rows)), seed, limit
    )
    for _ in range(CLUSTERING_PASSES):
        sums = blocks.sum(
            partial(_compute_cluster_sums, kernel.against(centres, np.matmul))
        )
        non_empty = sums[:, -1] > 0
        centres[non_empty] = sums[non_empty, :-1] / sums[non_empty, -1:]
    return centres


def compute_whitening_matrix(kernel: Gaussian, landmarks: np.ndarray) -> np.ndarray:
    """Return the matrix mapping kernel rows to features whose dot products approximate the kernel."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
    is_significant = eigenvalues > _MIN_EIGENVALUE_RATIO * eigenvalues.max(initial=0)
    return np.ascontiguousarray(
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )


def compute_residuals(features: np.ndarray) -> np.ndarray:
    """Return each row's approximation residual: ``k(x, x)``, which is 1, minus its squared norm."""
    return np.maximum(1 - np.einsum("ij,ij->i", features, features), 0)


def _compute_whitened_features(
    kernel_rows: Callable, whitening: np.ndarray, points: np.ndarray
) -> np.ndarray:
    return kernel_rows(points) @ whitening


def _sample_candidates(
    blocks: RowBlocks,
    weight_fn: Callable,
    seed: int,
    sample_size: int = CANDIDATES_PER_PASS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a weighted priority sample of points and the estimated row count each represents."""

    def top_by_priority(*candidates: np.ndarray) -> np.ndarray:
        rows = np.vstack(candidates)
        return rows[np.argsort(-rows[:, 0])[: sample_size + 1]]

    def sample_block(block: Block) -> np.ndarray:
        weights = np.maximum(weight_fn(block["features"]), np.finfo(float).eps)
        uniform_draws = (
            mix64(mix64(block["id"].astype(np.uint64)) + seed % 2**64) + 1.0
        ) / 2**64
        return top_by_priority(
            np.column_stack([weights / uniform_draws, weights, block["features"]])
        )

    rows = blocks.reduce(sample_block, top_by_priority)
    threshold = rows[sample_size, 0] if len(rows) > sample_size else 0
    return rows[:sample_size, 2:].copy(), np.maximum(
        threshold / rows[:sample_size, 1], 1
    )


def _select_greedy_pivots(
    residual_gram: np.ndarray, counts: np.ndarray, limit: int
) -> list[int]:
    """Greedily select the candidates that most reduce the estimated residual over all rows."""
    pivots = []
    while (
        len(pivots) < limit
        and (diagonal := residual_gram.diagonal()).max() > _RESIDUAL_TOLERANCE
    ):
        gains = (
            (diagonal > _RESIDUAL_TOLERANCE)
            * (counts @ residual_gram**2)
            / np.maximum(diagonal, _RESIDUAL_TOLERANCE)
        )
        pivots.append(pivot := int(gains.argmax()))
        residual_gram = residual_gram - np.outer(
            residual_gram[pivot], residual_gram[pivot] / diagonal[pivot]
        )
    return pivots


def _compute_cluster_sums(kernel_rows: Callable, block: Block) -> np.ndarray:
    """Return one row per centre: the coordinate sums of its assigned points, then their count."""
    similarities = kernel_rows(block["features"])
    assignments = (
        similarities.argmax(axis=1) == np.arange(similarities.shape[1])[:, None]
    )
    return assignments @ with_ones(block["features"])
