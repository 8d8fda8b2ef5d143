"""Low-dimensional feature maps whose inner products approximate the Gaussian kernel."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from hingeline.functions.kernels import Gaussian
from hingeline.functions.randomness import DEFAULT_SEED
from hingeline.matrices import MatrixFunction, row_products
from hingeline.models.stage import FeatureStage, Stage
from hingeline.operators.vector_maps import map_features
from hingeline.training.blocks import RowBlocks, row_blocks
from hingeline.training.landmarks import (
    cluster_centres,
    compute_residuals,
    spanning_points,
    compute_whitening_matrix,
)

log = logging.getLogger(__name__)

LandmarkChoice = Literal["pivots", "centres"]


@dataclass(eq=False)
class NystroemModel(FeatureStage):
    """Maps a point to its kernel values against the landmarks, multiplied by ``whitening``.

    A point's residual is ``k(x, x) = 1`` minus the squared norm of its features. The approximation
    error for a pair of points is at most the geometric mean of their residuals.
    """

    kernel: Gaussian
    landmarks: np.ndarray
    whitening: np.ndarray
    mean_residual: float

    @property
    def width(self) -> int:
        return self.whitening.shape[1]

    def basis(self) -> MatrixFunction:
        kernel_fn = self.kernel.against(self.landmarks)
        whitening = self.whitening
        return lambda block: row_products(kernel_fn(block), whitening)

    def _transform(self, points: DataFrame) -> DataFrame:
        return map_features(points, self.basis(), self.width)


@dataclass(eq=False)
class Nystroem(Estimator, Stage):
    """Fits a low-rank kernel map (Williams and Seeger, 2001) with up to ``max_features`` features.

    Landmark selection uses all points. In low dimensions, a few ``"pivots"`` reproduce the kernel
    almost exactly. In high dimensions, no small subset can, and cluster ``"centres"`` work better.
    """

    kernel: Gaussian
    max_features: int = 64
    landmarks: LandmarkChoice = "pivots"
    seed: int = DEFAULT_SEED

    def fit_blocks(self, blocks: RowBlocks) -> NystroemModel:
        """Fit on row blocks, which must include an ``id`` column."""
        select_landmarks = {"pivots": spanning_points, "centres": cluster_centres}[
            self.landmarks
        ]
        landmarks = select_landmarks(blocks, self.kernel, self.max_features, self.seed)
        kernel_fn = self.kernel.against(landmarks, np.matmul)
        whitening = compute_whitening_matrix(self.kernel, landmarks)
        residual_sum = blocks.sum(
            lambda block: compute_residuals(
                kernel_fn(block["features"]) @ whitening
            ).sum()
        )
        log.info(
            "%d landmarks leave a mean residual of %.2g",
            len(landmarks),
            residual_sum / blocks.rows,
        )
        return NystroemModel(
            self.kernel, landmarks, whitening, float(residual_sum / blocks.rows)
        )

    def _fit(self, points: DataFrame) -> NystroemModel:
        with row_blocks(points.select("id", "features"), self.max_features) as blocks:
            return self.fit_blocks(blocks)


@dataclass(eq=False)
class RandomFourier(FeatureStage):
    """Maps a point to the cosines and sines of ``frequencies`` random projections.

    No fitting is required: random Fourier features depend only on the point and the seed (Rahimi
    and Recht, 2007). Their inner products approximate the kernel with a root mean square error of
    at most ``1 / sqrt(2 * frequencies)``.
    """

    kernel: Gaussian
    input_width: int
    frequencies: int = 256
    seed: int = DEFAULT_SEED

    @property
    def width(self) -> int:
        return 2 * self.frequencies

    def basis(self) -> MatrixFunction:
        shape = self.input_width, self.frequencies
        projection = np.random.default_rng(self.seed).normal(
            0, 1 / self.kernel.sigma, shape
        )

        def compute_fourier_features(block: np.ndarray) -> np.ndarray:
            angles = row_products(block, projection)
            return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
                angles.shape[1]
            )

        return compute_fourier_features

    def _transform(self, points: DataFrame) -> DataFrame:
        return map_features(points, self.basis(), self.width)
