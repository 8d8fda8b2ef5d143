"""Tests for column expressions, using values that can be checked by hand."""

from math import exp, inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import array, avg, col, kurtosis, lit, stddev

from hingeline.functions import feature_maps, margins, metrics, randomness, vectors
from hingeline.functions.kernels import Gaussian, Laplacian, Polynomial
from tests.support import gaussian_kernel_matrix


def vector_literal(*values):
    return array(*map(lit, values)).cast("array<double>")


def number(value):
    return lit(value).cast("double")


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


@pytest.mark.parametrize("width", [None, 2])
def test_vector_reductions_match_with_and_without_unrolling(evaluate, width):
    x = vector_literal(3, 4)
    z = vector_literal(-2, 16)
    assert evaluate(
        vectors.dot(x, z, width),
        vectors.norm(x, width),
        vectors.squared_distance(x, z, width),
        vectors.distance(x, z, width),
        vectors.manhattan_distance(x, z, width),
    ) == [58, 5, 169, 13, 17]


def test_element_wise_arithmetic(evaluate):
    x = vector_literal(3, 4)
    z = vector_literal(-2, 16)
    assert evaluate(
        vectors.add(x, z),
        vectors.subtract(x, z),
        vectors.multiply(x, z),
        vectors.scale(x, 0.5),
    ) == [[1, 20], [5, -12], [-6, 64], [1.5, 2]]


def test_selects_drops_and_appends_vector_elements(evaluate):
    x = vector_literal(1, 2, 3)
    assert evaluate(
        vectors.select_positions(x, [2, 0, 5]),
        vectors.drop_position(x, 1),
        vectors.drop_position(x, 0, width=3),
        vectors.with_bias(x),
    ) == [[3, 1, None], [1, 3], [2, 3], [1, 2, 3, 1]]


def test_is_vector_requires_expected_length_and_finite_values(evaluate):
    invalid = [
        vector_literal(),
        vector_literal(1),
        vector_literal(1, 2, 3),
        lit(None).cast("array<double>"),
    ]
    invalid += [vector_literal(1, value) for value in (None, nan, inf, -inf)]
    checks = [
        vectors.is_vector(vector, 2) for vector in (vector_literal(0, -1e308), *invalid)
    ]
    assert evaluate(*checks) == [True] + [False] * len(invalid)


@pytest.mark.parametrize(
    ("name", "terms"),
    [
        ("linear", [2, 3]),
        ("quadratic", [2, 3, 6, 4, 9]),
        ("cubic", [2, 3, 6, 12, 18, 8, 27]),
        ("radial", [2, 3, 13]),
    ],
)
def test_feature_map_terms_and_weight_slots(evaluate, name, terms):
    assert feature_maps.map_terms(name, 2, 3) == terms
    weights = list(range(1, len(terms) + 2))
    slots = feature_maps.weights_to_slots(lit(name), vector_literal(*weights))
    assert evaluate(
        feature_maps.weight_count(lit(name)),
        feature_maps.from_slots(lit(name), slots),
        feature_maps.slot_score(slots, number(2), number(3)),
    ) == [len(weights), weights, np.dot([*terms, 1], weights)]


def test_slot_score_ignores_overflow_in_unused_terms(evaluate):
    slots = feature_maps.weights_to_slots(lit("linear"), vector_literal(2, 0, 0))
    assert evaluate(feature_maps.slot_score(slots, number(1e200), number(1))) == [2e200]


def test_unknown_feature_maps(evaluate):
    assert evaluate(feature_maps.weight_count(lit("Cubic"))) == [None]
    with pytest.raises(ValueError, match="unknown feature map"):
        feature_maps.map_terms("quartic", 1, 2)


def test_label_prediction_and_loss_boundary_values(evaluate):
    def apply(function, values):
        return evaluate(*(function(number(value)) for value in values))

    assert apply(margins.signed, [-1, 0, 1, 7, None]) == [-1, -1, 1, 1, None]
    assert apply(lambda t: margins.threshold(t, 10), [9.9, 10, nan, None]) == [
        0,
        1,
        None,
        None,
    ]
    assert apply(margins.predicted_class, [0, 1e-300, inf, nan, None]) == [
        0,
        1,
        1,
        0,
        None,
    ]
    assert apply(margins.hinge, [-1, 1, 3, None]) == [2, 0, 0, None]


def test_f1_uses_positive_class_and_is_null_when_undefined(evaluate):
    scores = [
        metrics.f1(*map(lit, counts)) for counts in ((3, 1, 2), (0, 1, 0), (0, 0, 0))
    ]
    assert evaluate(*scores) == [2 / 3, 0, None]


def test_uniform_is_deterministic_per_seed_purpose_and_key(evaluate):
    first, second, other_purpose, other_seed = evaluate(
        randomness.uniform(lit(0), "split"),
        randomness.uniform(lit(1), "split"),
        randomness.uniform(lit(0), "fold"),
        randomness.uniform(lit(0), "split", seed=1),
    )
    assert (first, second) == (0.13272852819269787, 0.8824507520455097)
    assert len({first, other_purpose, other_seed}) == 3


def test_normal_samples_have_standard_normal_moments(spark):
    sample = randomness.normal(col("id"), "noise")
    moments = (
        spark.range(20_000).agg(avg(sample), stddev(sample), kurtosis(sample)).first()
    )
    assert tuple(moments) == pytest.approx((0, 1, 0), abs=0.08)


@pytest.mark.parametrize(
    ("kernel", "expected"),
    [(Gaussian(2.0), exp(-5 / 8)), (Polynomial(3), 27), (Laplacian(2.0), exp(-3 / 2))],
)
def test_kernel_column_expression_matches_numpy_matrix(evaluate, kernel, expected):
    assert evaluate(kernel(vector_literal(1, 2), vector_literal(2, 0))) == [
        pytest.approx(expected, rel=1e-12)
    ]
    matrix = kernel.matrix(np.array([[1.0, 2.0]]), np.array([[0.0, 0.0], [2.0, 0.0]]))
    assert matrix[0, 1] == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("width", [1, 2, 64])
@pytest.mark.parametrize("stray", [3.0, 1e6, 1e200])
def test_gaussian_matrix_is_numerically_stable_far_from_origin(width, stray):
    points = np.random.default_rng(0).normal(1000, 1, (200, width))
    points[-1] += stray
    matrix = Gaussian(1.0).matrix(points, points)
    np.testing.assert_allclose(
        matrix, gaussian_kernel_matrix(points, points, 1.0), 1e-10, 1e-300
    )
    assert (np.diag(matrix) == 1).all()


def test_gaussian_rejects_zero_sigma():
    with pytest.raises(ValueError, match="sigma"):
        Gaussian(0.0)
