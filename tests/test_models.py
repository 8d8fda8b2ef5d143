"""Tests for fitted pipeline stages: approximation accuracy and model persistence."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql.functions import col, lit, transform, when

from hingeline import models
from hingeline.functions.kernels import Gaussian, Polynomial
from hingeline.operators.evaluation import confusion_counts
from hingeline.operators.splitting import split
from hingeline.plans import features, training, tuning
from hingeline.sources import generators, inputs
from hingeline.sources.tables import points_from_arrays
from hingeline.training.descent import DescentConfig
from tests.support import (
    collect_numpy_arrays,
    gaussian_kernel_matrix,
    collect_sorted_rows,
    trains,
)

SHORT_DESCENT = DescentConfig(0.5, 0.0001, iterations=8)


def build_pipelines(landmarks):
    return {
        "mapped": [
            models.LinearSvm(
                SHORT_DESCENT, [models.FeatureMap("radial"), models.Scaler()]
            )
        ],
        "polynomial": [
            models.KernelRows.of(landmarks, Polynomial(2)),
            models.ConvergedSvm(0.0001),
        ],
        "low_rank": [models.ConvergedSvm(0.0001, [models.Nystroem(Gaussian(1.0))])],
        "fourier": [
            models.ConvergedSvm(0.0001, [models.RandomFourier(Gaussian(0.5), 2, 32)])
        ],
        "landmarks": [models.LandmarkSvm(Gaussian(0.1), landmarks, SHORT_DESCENT)],
        "full_gram": [models.FullGramSvm(Gaussian(0.1), 0.00015, 0.000001)],
        "svc": [models.Scaler(), models.GaussianSvc(0.1)],
        "classes": [
            models.OneVsRestSvm(
                SHORT_DESCENT, [models.FeatureMap("radial"), models.Scaler()]
            )
        ],
    }


@pytest.mark.parametrize(
    "name",
    [
        "mapped",
        "polynomial",
        "low_rank",
        "fourier",
        "landmarks",
        "full_gram",
        "svc",
        "classes",
    ],
)
def test_model_fits_circles_and_round_trips_through_save_and_load(
    spark, tmp_path, name
):
    train_df, test_df = split(generators.circles(spark, 1500))
    landmarks = generators.circles(spark, 120, seed=1).withColumnRenamed(
        "id", "landmark_id"
    )
    model = Pipeline(stages=build_pipelines(landmarks)[name]).fit(train_df)
    models.save_model(spark, model, f"{tmp_path}/saved")
    moved_path = (tmp_path / "saved").rename(tmp_path / "moved")

    scored_df = models.load_model(spark, str(moved_path)).transform(test_df)
    assert collect_sorted_rows(scored_df) == collect_sorted_rows(
        model.transform(test_df)
    )
    assert confusion_counts(scored_df).first().f1 > 0.93


def test_scaler_uses_population_statistics_and_zeroes_constant_features(spark):
    points = points_from_arrays(
        spark, [[1, 0.1], [2, 0.1], [-1, 0.1], [0, 0.1]] * 5
    ).repartition(3)
    scaler = models.Scaler().fit(points)
    assert scaler.means == [pytest.approx(0.5), 0.1]
    assert scaler.deviations == [pytest.approx(1.25**0.5), 0]
    assert {row.features[1] for row in scaler.transform(points).collect()} == {0}


def test_kernel_rows_without_landmarks_are_empty(spark):
    points = points_from_arrays(spark, [[1, 2]])
    empty_df = points.withColumnRenamed("id", "landmark_id").filter("landmark_id < 0")
    assert (
        models.KernelRows.of(empty_df, Gaussian(1.0)).transform(points).first().features
        == []
    )


def test_kernel_rows_raises_when_landmark_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(models.features, "MAX_LANDMARKS", 3)
    landmarks = generators.moons(spark, 4).withColumnRenamed("id", "landmark_id")
    with pytest.raises(ValueError, match="at most 3 landmarks"):
        models.KernelRows.of(landmarks, Gaussian(1.0))


def assert_equal_inputs_give_equal_outputs(vectors, outputs):
    _, first_idx, inverse_idx = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True
    )
    assert (outputs == outputs[first_idx[inverse_idx]]).all()


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_low_rank_features_approximate_kernel(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    points = inputs.load_plane_points(spark, data_dir, "moons")
    ids, raw = collect_numpy_arrays(points, "id", "features")
    result_df = features.low_rank_kernel_features(spark, data_dir, str(tmp_path))
    [mapped] = collect_numpy_arrays(result_df, "features")

    scaled = raw / raw[list(map(trains, ids))].std(axis=0)
    errors = abs(mapped @ mapped.T - gaussian_kernel_matrix(scaled, scaled, 5**0.5))
    assert mapped.shape[1] <= 64
    assert (errors <= 0.001).mean() >= 0.999
    assert_equal_inputs_give_equal_outputs(raw, mapped)
    loaded_model = models.load_model(spark, f"{tmp_path}/model")
    assert (
        collect_numpy_arrays(loaded_model.transform(points.repartition(5)), "features")[
            0
        ]
        == mapped
    ).all()


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_random_features_approximate_kernel_for_any_batch_size(
    spark, request, tables, settings
):
    data_dir = request.getfixturevalue(tables)
    [raw] = collect_numpy_arrays(
        inputs.load_embedding_points(spark, data_dir), "features"
    )
    [mapped] = collect_numpy_arrays(
        features.random_kernel_features(spark, data_dir), "features"
    )
    assert mapped.shape == (len(raw), 512)
    assert (
        np.sqrt(
            np.mean((mapped @ mapped.T - gaussian_kernel_matrix(raw, raw, 1.0)) ** 2)
        )
        <= 0.06
    )
    assert_equal_inputs_give_equal_outputs(raw, mapped)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    assert (
        collect_numpy_arrays(
            features.random_kernel_features(spark, data_dir), "features"
        )
        == mapped
    ).all()


@pytest.mark.parametrize(
    ("tables", "floor"),
    [("awkward_dir", 0.82), ("medium_dir", 0.82), ("large_dir", 0.9)],
)
def test_svc_meets_f1_threshold_on_wide_vectors(spark, request, tables, floor):
    data_dir = request.getfixturevalue(tables)
    scored_df = training.svc_rbf_predict(spark, data_dir)
    points = inputs.load_wide_points(spark, data_dir, keep_unlabelled=True)
    ids, labels, raw = collect_numpy_arrays(points, "id", "label", "features")
    unseen_mask = np.isnan(labels) | ~np.array(list(map(trains, ids)))

    scored_ids, scores, predictions = collect_numpy_arrays(
        scored_df, "vector_id", "score", "prediction"
    )
    assert list(scored_ids) == list(ids[unseen_mask])
    assert np.isfinite(scores).all() and (predictions == (scores > 0)).all()
    assert_equal_inputs_give_equal_outputs(raw[unseen_mask], scores)
    assert confusion_counts(scored_df).first().f1 >= floor


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_support_vector_table_reproduces_model_scores(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    model_df = training.svc_rbf_fit(spark, data_dir, str(tmp_path))
    vectors, coefficients = collect_numpy_arrays(
        model_df, "support_vector", "coefficient"
    )
    params = model_df.first()
    points = inputs.load_plane_points(spark, data_dir, "moons")
    scaled = (
        collect_numpy_arrays(points, "features")[0] - params.means
    ) / params.deviations
    kernel_sums = (
        gaussian_kernel_matrix(scaled, vectors, (2 * params.gamma) ** -0.5)
        @ coefficients
    )
    [scores] = collect_numpy_arrays(
        models.load_model(spark, f"{tmp_path}/model").transform(points), "score"
    )
    np.testing.assert_allclose(kernel_sums + params.intercept, scores, atol=0.01)
    assert abs(coefficients).max() <= 1 and abs(coefficients.sum()) < 0.01


def solve_dual(gram, y, c):
    """Return the exact signed dual coefficients and intercept, using maximal violating pair SMO."""
    coef = np.zeros(len(y))
    lower = np.minimum(c * y, 0)
    upper = np.maximum(c * y, 0)
    while True:
        gradient = y - gram @ coef
        i = np.where(coef < upper, gradient, -np.inf).argmax()
        j = np.where(coef > lower, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-6:
            return coef, gradient[i]
        step = (gradient[i] - gradient[j]) / max(2 - 2 * gram[i, j], 1e-12)
        step = min(step, upper[i] - coef[i], coef[j] - lower[j])
        coef[[i, j]] += step, -step


def test_support_vectors_match_exact_dual_solution(spark, small_dir):
    points = inputs.load_training_points(spark, small_dir, "moons")
    ids, labels, raw = collect_numpy_arrays(points, "id", "label", "features")
    gram = gaussian_kernel_matrix(raw / raw.std(axis=0), raw / raw.std(axis=0), 5**0.5)
    expected, intercept = solve_dual(gram, np.where(labels < 1, -1.0, 1.0), 1.0)
    model_df = training.svc_rbf_fit(spark, small_dir)
    actual = dict(model_df.select("id", "coefficient").collect())
    assert set(actual) == set(ids[expected != 0])
    assert [actual.get(point_id, 0) for point_id in ids] == pytest.approx(
        expected, abs=0.02
    )
    assert model_df.first().intercept == pytest.approx(intercept, abs=0.01)


def test_nystroem_selects_landmark_in_rare_distant_cluster(spark):
    shift = when(col("id") % 10_000 == 7, 50).otherwise(0)
    shifted_features = transform("features", lambda x: x + shift)
    points = generators.moons(spark, 100_000).withColumn("features", shifted_features)
    model = models.Nystroem(Gaussian.from_gamma(0.1)).fit(points)
    assert (model.landmarks > 40).any() and model.mean_residual < 1e-7
    refitted_model = models.Nystroem(Gaussian.from_gamma(0.1)).fit(
        points.repartition(7)
    )
    assert refitted_model.mean_residual < 1e-7


def test_nystroem_covers_inliers_when_outliers_outnumber_landmarks(spark):
    scale = when(col("id") % 200 == 7, 1000).otherwise(1)
    points = generators.moons(spark, 40_000)
    points = points.withColumn("features", transform("features", lambda x: x * scale))
    assert models.Nystroem(Gaussian.from_gamma(0.1)).fit(points).mean_residual < 1 / 200


@pytest.mark.parametrize("job", [training.svm_fit_wide, training.poly_svm_fit])
def test_saved_model_matches_returned_weights(spark, small_dir, tmp_path, job):
    weights = [
        weight
        for _, weight in collect_sorted_rows(job(spark, small_dir, str(tmp_path)))
    ]
    [loaded_model] = models.load_model(spark, f"{tmp_path}/model").stages
    assert (
        loaded_model.weights == weights
        and loaded_model.features[-1].width == len(weights) - 1
    )


def test_saved_kernel_model_matches_returned_weights(spark, small_dir, tmp_path):
    expected = collect_sorted_rows(
        training.rbf_svm_fit(spark, small_dir, str(tmp_path))
    )
    [loaded_model] = models.load_model(spark, f"{tmp_path}/model").stages
    assert (
        collect_sorted_rows(loaded_model.landmarks.select("landmark_id", "weight"))
        == expected
    )


def test_saved_scaler_reproduces_returned_features(spark, small_dir, tmp_path):
    [expected] = collect_numpy_arrays(
        features.standard_scale(spark, small_dir, str(tmp_path)), "features"
    )
    loaded_model = models.load_model(spark, f"{tmp_path}/model")
    [scaled] = collect_numpy_arrays(
        loaded_model.transform(inputs.wide_vectors(spark, small_dir)), "features"
    )
    assert (scaled == expected).all()


def test_svc_matches_closed_form_two_point_solution(spark):
    """With two points, each coefficient is min(C, 1 / (1 - k)) and the intercept is 0."""
    points = points_from_arrays(spark, [[0, 0], [3, 0]], [0, 1])
    for c, margin in [(100.0, 1.0), (0.5, 0.5 * (1 - np.exp(-0.9)))]:
        model = models.GaussianSvc(gamma=0.1, c=c).fit(points)
        [scores] = collect_numpy_arrays(model.transform(points), "score")
        assert scores == pytest.approx([-margin, margin], rel=0.03)


def test_svc_handles_single_class(spark):
    points = generators.moons(spark, 40).withColumn("label", lit(1))
    model = models.GaussianSvc(gamma=0.1).fit(points)
    assert {row.prediction for row in model.transform(points).collect()} == {1}


def test_grid_search_saves_best_model(spark, small_dir, tmp_path):
    ranking_df = tuning.svm_grid_search(
        spark, small_dir, str(tmp_path), rates=(0.00001, 0.0025)
    )
    _, test_df = split(inputs.load_plane_points(spark, small_dir, "moons"))
    best_model = models.load_model(spark, f"{tmp_path}/model")
    expected_df = ranking_df.filter("place = 1").select("tp", "fp", "fn", "tn", "f1")
    assert collect_sorted_rows(
        confusion_counts(best_model.transform(test_df))
    ) == collect_sorted_rows(expected_df)
