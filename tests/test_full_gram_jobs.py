"""Tests for jobs that use every point as a landmark, against a materialised Gram matrix."""

import numpy as np
import pytest

from hingeline import models
from hingeline.errors import NoTrainingRowsError
from hingeline.matrices import with_ones
from hingeline.plans import training
from hingeline.sources import inputs
from hingeline.sources.tables import points_from_arrays
from hingeline.training.descent import DescentConfig
from tests.awkward_tables import write_rows
from tests.support import (
    collect_numpy_arrays,
    gaussian_kernel_matrix,
    reference_gradient_descent,
    trains,
)

DATA_DIR_FIXTURES = ["awkward_dir", "small_dir", "odd_dir"]


def standardise(values, is_train):
    train_values = values[is_train]
    stddevs = np.where(np.ptp(train_values, axis=0) > 0, train_values.std(axis=0), 1)
    return (values - train_values.mean(axis=0)) / stddevs


def build_polynomial_kernel_rows(features, is_train, degree):
    rows = standardise((1 + features @ features.T) ** degree, is_train)
    return with_ones(rows / len(features) ** 0.5)


def assert_reports_match(spark, output_dir, costs, labels, scores):
    np.testing.assert_allclose(
        collect_numpy_arrays(spark.read.parquet(f"{output_dir}/costs"), "cost")[0],
        costs,
    )
    outcomes = [
        (labels == label) & ((scores > 0) == pred)
        for pred in (1, 0)
        for label in (1, 0)
    ]
    counts = [outcome.sum() for outcome in outcomes]
    assert list(spark.read.parquet(f"{output_dir}/metrics").first()[:4]) == counts


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_polynomial_job_matches_reference(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    points = inputs.filter_labelled(
        inputs.load_plane_points(spark, data_dir, "circles")
    )
    ids, labels, features = collect_numpy_arrays(points, "id", "label", "features")
    is_train = np.array(list(map(trains, ids)))
    rows = build_polynomial_kernel_rows(features, is_train, 2)
    y = np.where(labels < 1, -1, 1) * is_train
    weights, costs = reference_gradient_descent(rows, y, 2 / is_train.sum(), 0.00005)
    scores = rows @ weights

    result = training.poly_svm_full_gram(spark, data_dir, str(tmp_path))
    expected = ids, is_train, weights[:-1], weights[-1], scores
    for actual_col, expected_col in zip(
        collect_numpy_arrays(result, *result.columns), expected
    ):
        np.testing.assert_allclose(actual_col, expected_col, rtol=1e-9, atol=1e-9)
    saved_model = models.load_model(spark, f"{tmp_path}/model")
    np.testing.assert_allclose(
        collect_numpy_arrays(saved_model.transform(points), "score")[0],
        scores,
        atol=1e-9,
    )
    assert_reports_match(spark, tmp_path, costs, labels[~is_train], scores[~is_train])


@pytest.mark.parametrize("degree", [1, 3])
@pytest.mark.parametrize("shape", ["cloud", "line", "one_place"])
def test_polynomial_svm_handles_other_degrees_and_constant_features(
    spark, degree, shape
):
    cloud = np.random.default_rng(0).normal(size=(40, 3))
    is_train = np.arange(40) < 30
    features = {
        "cloud": cloud,
        "line": cloud * [1, 0, 0],
        "one_place": np.where(is_train[:, None], 0.1, cloud),
    }[shape]
    y = np.sign(cloud[:, 0]) * is_train
    points = points_from_arrays(
        spark, features, [int(sign > 0) if sign else None for sign in y]
    )
    model = models.PolynomialGramSvm(degree, DescentConfig(0.5, 0.01, 4)).fit(points)

    rows = build_polynomial_kernel_rows(features, is_train, degree)
    weights, _ = reference_gradient_descent(rows, y, 0.5 / 30, 0.01, 4)
    actual = collect_numpy_arrays(
        model.with_weights(model.transform(points)), "weight", "score"
    )
    np.testing.assert_allclose(actual, [weights[:-1], rows @ weights], atol=1e-9)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_wide_gaussian_job_matches_reference(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    points = inputs.load_wide_points(spark, data_dir, keep_unlabelled=True)
    ids, labels, features = collect_numpy_arrays(points, "id", "label", "features")
    is_landmark = ~np.isnan(labels)
    is_train = is_landmark & np.array(list(map(trains, ids)))
    scaled = standardise(features, is_train)
    rows = gaussian_kernel_matrix(scaled, scaled[is_landmark], 5**0.5)
    y = np.where(labels < 1, -1, 1)
    learning_rate = 0.00025 * (2000 / is_landmark.sum()) ** 2
    weights, costs = reference_gradient_descent(rows, y * is_train, learning_rate, 1e-6)
    scores = (rows @ weights)[~is_train]
    held_out_labels = labels[~is_train]

    result = training.rbf_svm_full_gram_wide(spark, data_dir, str(tmp_path))
    expected = ids[~is_train], held_out_labels, scores, scores > 0
    for actual_col, expected_col in zip(
        collect_numpy_arrays(result, *result.columns), expected
    ):
        np.testing.assert_allclose(actual_col, expected_col, atol=1e-8)
    assert_reports_match(spark, tmp_path, costs, np.clip(held_out_labels, 0, 1), scores)


@pytest.mark.parametrize(
    "job", [training.poly_svm_full_gram, training.rbf_svm_full_gram_wide]
)
def test_empty_input_raises_no_training_rows_error(spark, tmp_path, job):
    for name in ("circles", "wide_vectors", "wide_labels"):
        write_rows(tmp_path / f"{name}.parquet", name, [])
    with pytest.raises(NoTrainingRowsError):
        job(spark, str(tmp_path))
