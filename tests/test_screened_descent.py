"""Tests that FullGramSvm on large tables matches gradient descent with fewer kernel evaluations."""

import numpy as np
import pytest

from hingeline import models
from hingeline.functions.kernels import Gaussian
from hingeline.operators import kernel_sums
from hingeline.sources.tables import points_from_arrays
from tests.support import (
    collect_numpy_arrays,
    gaussian_kernel_matrix,
    reference_gradient_descent,
)

SIGMA = 5**0.5


@pytest.fixture(autouse=True)
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(models.kernel_svm, "MAX_LANDMARKS", 0)


def make_overlapping_classes(spark, size, num_features):
    """Generate two overlapping classes.

    Every seventh point is unlabelled, and the last 10% of vectors duplicate the first 10%.
    """
    rng = np.random.default_rng(3)
    signs = rng.choice([-1, 1], size)
    features = rng.normal(0, 0.9, (size, num_features)) + 0.3 * signs[:, None]
    features[size - size // 10 :] = features[: size // 10]
    y = signs * (np.arange(size) % 7 < 6)
    labels = [int(sign > 0) if sign else None for sign in y]
    return points_from_arrays(spark, features, labels), features, y


def assert_matches_reference_descent(svm, points, features, y):
    model = svm.fit(points)
    gram = gaussian_kernel_matrix(features, features, SIGMA)
    expected_weights, expected_costs = reference_gradient_descent(
        gram, y, svm.rate, svm.penalty, svm.iterations
    )
    np.testing.assert_allclose(model.costs, expected_costs, rtol=1e-9)
    weights, landmarks = collect_numpy_arrays(
        model.landmarks.select("weight", "features"), "weight", "features"
    )
    np.testing.assert_allclose(weights, np.sort(expected_weights), atol=1e-10)
    scores = gaussian_kernel_matrix(features, landmarks, SIGMA) @ weights
    np.testing.assert_allclose(scores, gram @ expected_weights, atol=1e-9)
    return scores


def test_fit_uses_fewer_kernel_evaluations_than_three_gram_matrices(spark):
    kernel_evals = spark.sparkContext.accumulator(0)

    class CountingGaussian(Gaussian):
        def against(self, landmarks, *args):
            kernel_fn = Gaussian.against(self, landmarks, *args)
            return lambda block: kernel_evals.add(
                len(block) * len(landmarks)
            ) or kernel_fn(block)

    points, features, y = make_overlapping_classes(spark, 1500, 32)
    svm = models.FullGramSvm(
        CountingGaussian(SIGMA), 0.003, 0.000001, 12, nominal_points=1500
    )
    scores = assert_matches_reference_descent(svm, points, features, y)
    assert np.count_nonzero(y * scores >= 1) > 150
    assert 0.5 * 1500**2 < kernel_evals.value < 3 * 1500**2


@pytest.mark.parametrize(
    ("size", "rate", "penalty"), [(4600, 0.002, 0.2), (2, 0.7, 0.1)]
)
def test_matches_reference_when_points_oscillate_across_margin(
    spark, size, rate, penalty
):
    svm = models.FullGramSvm(Gaussian(SIGMA), rate, penalty, 7, nominal_points=size)
    assert_matches_reference_descent(svm, *make_overlapping_classes(spark, size, 3))


def test_high_dimensional_landmarks_are_preprocessed_once(monkeypatch):
    rng = np.random.default_rng(0)
    landmark_counts = []
    original_against = Gaussian.against
    points = rng.normal(size=(700, 32))
    landmarks = rng.normal(size=(1100, 32))
    weights = rng.normal(size=1100)

    def spy_against(kernel, landmark_block):
        landmark_counts.append(len(landmark_block))
        return original_against(kernel, landmark_block)

    monkeypatch.setattr(Gaussian, "against", spy_against)
    sums = kernel_sums._pruned_sums(points, landmarks, weights, Gaussian(SIGMA))
    expected = gaussian_kernel_matrix(points, landmarks, SIGMA) @ weights
    np.testing.assert_allclose(sums, expected, atol=1e-12)
    assert sum(landmark_counts) == len(landmarks)
