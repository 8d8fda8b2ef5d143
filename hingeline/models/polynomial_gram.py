"""Linear-time SVM on standardised polynomial Gram rows, using every point as a landmark.

The kernel is an inner product of a few monomials (five for degree 2 in 2D). Regardless of their
length, the Gram rows lie in a subspace of that dimension, so gradient descent can run in an
orthonormal basis of that subspace. Weights, scores and costs match training on the full rows.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from hingeline.errors import NoTrainingRowsError
from hingeline.matrices import row_products, with_ones
from hingeline.models.stage import Stage, to_landmark_examples
from hingeline.operators.evaluation import with_prediction
from hingeline.operators.vector_maps import with_score
from hingeline.training.blocks import Block, RowBlocks, row_blocks
from hingeline.training.descent import (
    DescentConfig,
    TrainingProblem,
    run_gradient_descent,
)

# Treat a Gram column as constant if its standard deviation, relative to its terms, is below this.
_ROUNDING_TOLERANCE = 1e-13
_MIN_SCALE = 1e-100


@dataclass(eq=False)
class PolynomialGramModel(Model, Stage):
    """Adds ``score`` and ``prediction`` without requiring the landmarks.

    ``means`` and ``spread`` are the mean and covariance factor of the training rows' monomials. A
    landmark's weight is the dot product of its Gram column's monomial coefficients and ``mixture``.
    """

    degree: int
    landmark_count: int
    means: np.ndarray
    spread: np.ndarray
    mixture: np.ndarray
    slopes: np.ndarray
    bias: float
    costs: list[float]

    def with_weights(self, landmarks: DataFrame) -> DataFrame:
        """Add a ``weight`` column with the landmark weight of each point used in the fit."""
        gram_coefs = partial(
            _gram_column_coefficients,
            self.degree,
            self.means,
            self.spread,
            self.landmark_count,
        )
        mixture = self.mixture
        return with_score(
            landmarks, lambda block: row_products(gram_coefs(block), mixture), "weight"
        )

    def _transform(self, points: DataFrame) -> DataFrame:
        degree = self.degree
        means = self.means
        slopes = self.slopes
        bias = self.bias

        def score_block(block: np.ndarray) -> np.ndarray:
            return row_products(_monomials(degree, block) - means, slopes) + bias

        return with_prediction(with_score(points, score_block))


@dataclass(eq=False)
class PolynomialGramSvm(Estimator, Stage):
    """Learns a bias and one weight for each of the N points, including unlabelled points.

    The features of a point x are ``(1 + dot(x, z)) ** degree`` for every point z, each standardised
    over the labelled points and divided by the square root of N.
    """

    degree: int
    descent: DescentConfig

    def _fit(self, points: DataFrame) -> PolynomialGramModel:
        degree = self.degree

        def expand_labelled(block: Block) -> np.ndarray:
            return _monomials(degree, block["features"][block["y"] != 0])

        with row_blocks(to_landmark_examples(points).drop("id"), 16) as blocks:
            *sums, n = blocks.sum(
                lambda block: with_ones(expand_labelled(block)).sum(axis=0)
            )
            if not n:
                raise NoTrainingRowsError()
            means = np.array(sums) / n
            cov_factor = (
                _triangular_factor(blocks, lambda block: expand_labelled(block) - means)
                / n**0.5
            )
            gram_coefs = partial(
                _gram_column_coefficients, degree, means, cov_factor, blocks.rows
            )
            r_factor = _triangular_factor(
                blocks, lambda block: gram_coefs(block["features"])
            )
            _, singular_values, vt = np.linalg.svd(r_factor, full_matrices=False)
            singular_values = np.maximum(singular_values, _MIN_SCALE)

            def basis(block: np.ndarray) -> np.ndarray:
                return with_ones(
                    (_monomials(degree, block) - means) @ vt.T * singular_values
                )

            [history] = run_gradient_descent(
                blocks, [TrainingProblem(self.descent, basis)]
            )
        weights = history.weights[:-1]
        bias = float(history.weights[-1])
        mixture = weights / singular_values @ vt
        slopes = weights * singular_values @ vt
        return PolynomialGramModel(
            degree, blocks.rows, means, cov_factor, mixture, slopes, bias, history.costs
        )


def _monomial_indices(degree: int, n_features: int) -> list[tuple[int, ...]]:
    """Return the feature indices of each non-constant monomial; index ``n_features`` denotes 1."""
    return list(combinations_with_replacement(range(n_features + 1), degree))[:-1]


def _monomials(degree: int, points: np.ndarray) -> np.ndarray:
    return (
        with_ones(points)
        .T[np.array(_monomial_indices(degree, points.shape[1]))]
        .prod(axis=1)
        .T
    )


def _gram_column_coefficients(
    degree: int,
    means: np.ndarray,
    spread: np.ndarray,
    count: int,
    landmarks: np.ndarray,
) -> np.ndarray:
    """Express each landmark's scaled Gram column as coefficients of a point's centred monomials."""
    multinomial_coefs = [
        math.factorial(degree)
        // math.prod(map(math.factorial, Counter(indices).values()))
        for indices in _monomial_indices(degree, landmarks.shape[1])
    ]
    coefficients = _monomials(degree, landmarks) * multinomial_coefs
    stddevs = np.linalg.norm(row_products(coefficients, spread.T), axis=1)
    has_variance = stddevs > _ROUNDING_TOLERANCE * (
        np.abs(coefficients) @ np.abs(means)
    )
    return coefficients / (np.where(has_variance, stddevs, 1) * count**0.5)[:, None]


def _triangular_factor(blocks: RowBlocks, matrix_fn) -> np.ndarray:
    """Return the QR factor ``R`` of all blocks' rows; it retains twice the digits of ``A'A``."""
    compute_r = partial(np.linalg.qr, mode="r")
    return blocks.reduce(
        lambda block: compute_r(matrix_fn(block)),
        lambda *factors: compute_r(np.vstack(factors)),
    )
