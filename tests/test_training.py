"""Test the solvers against hand-computed values and NumPy reference implementations."""

from dataclasses import replace
from math import nan

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.ml import Pipeline
from pyspark.sql.functions import array, col, cos, lit, sin, transform, when

from hingeline import models
from hingeline.errors import NoTrainingRowsError, OtherRunError
from hingeline.functions.kernels import Gaussian
from hingeline.matrices import with_ones
from hingeline.models.linear_svm import linear_basis
from hingeline.models.stage import to_training_examples
from hingeline.plans import training
from hingeline.sources import generators, inputs
from hingeline.sources.stored_table import StoredTable
from hingeline.sources.tables import POINTS_SCHEMA, points_from_arrays
from hingeline.training import gram_descent
from hingeline.training.blocks import RowBlocks, row_blocks
from hingeline.training.descent import (
    DescentConfig,
    TrainingProblem,
    run_gradient_descent,
)
from hingeline.training.per_group import fit_per_group
from hingeline.training.resumable import run_resumable_descent
from hingeline.training.trials import Split, run_trials
from tests.support import (
    collect_numpy_arrays,
    gaussian_kernel_matrix,
    reference_gradient_descent,
    collect_sorted_rows,
    create_dataframe,
)

HAND_COMPUTED_DESCENT = DescentConfig(
    rate=0.125, penalty=0.25, iterations=3, nominal_rows=None
)
# After the first step the second point has a margin of exactly 1, so it adds no gradient.
HAND_COMPUTED_WEIGHTS = [
    [0.5, 0.625, 0],
    [0.4375, 0.546875, 0],
    [0.7578125, 0.603515625, 0],
]


@pytest.fixture
def four_points(spark):
    return points_from_arrays(spark, [[1, 2], [2, 0], [-1, -1], [0, -2]], [1, 1, 0, 0])


@pytest.mark.parametrize("partitions", [1, 2, 7])
def test_fit_matches_hand_computed_values_for_any_partitioning(four_points, partitions):
    model = models.LinearSvm(HAND_COMPUTED_DESCENT).fit(
        four_points.repartition(partitions)
    )
    assert model.weights == HAND_COMPUTED_WEIGHTS[-1]
    assert model.costs == pytest.approx([1, 0.200097632, 0.210241678])


@pytest.mark.usefixtures("tiny_limits")
@pytest.mark.parametrize("partitions", [1, 9])
def test_aggregates_partial_sums_across_tasks(four_points, partitions):
    model = models.LinearSvm(HAND_COMPUTED_DESCENT).fit(
        four_points.repartition(partitions)
    )
    assert model.weights == HAND_COMPUTED_WEIGHTS[-1]


def test_partition_count_scales_with_input_beyond_core_count(spark, monkeypatch):
    monkeypatch.setattr("hingeline.training.blocks.BYTES_PER_TASK", 17_000)
    for num_rows in (2000, 12_000):
        with row_blocks(
            to_training_examples(generators.moons(spark, num_rows))
        ) as blocks:
            assert blocks.blocks.getNumPartitions() == num_rows // 1000
            assert blocks.sum(lambda block: len(block["y"])) == num_rows
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_fit_recovers_from_cache_eviction(four_points):
    with row_blocks(to_training_examples(four_points)) as blocks:
        for cached_rdd in blocks.blocks.context._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        [trace] = run_gradient_descent(
            blocks, [TrainingProblem(HAND_COMPUTED_DESCENT, with_ones)]
        )
    assert trace.weights.tolist() == HAND_COMPUTED_WEIGHTS[-1]


def test_retried_tasks_are_counted_once(four_points):
    def fail_on_first_attempt(block):
        if (task_context := TaskContext.get()) and task_context.attemptNumber() == 0:
            raise OSError("made to fail")
        return with_ones(block)

    with row_blocks(to_training_examples(four_points.repartition(3))) as blocks:
        [trace] = run_gradient_descent(
            blocks, [TrainingProblem(HAND_COMPUTED_DESCENT, fail_on_first_attempt)]
        )
    assert trace.weights.tolist() == HAND_COMPUTED_WEIGHTS[-1]


def test_zero_iterations_yield_zero_weights_and_predict_class_zero(four_points):
    model = models.LinearSvm(replace(HAND_COMPUTED_DESCENT, iterations=0)).fit(
        four_points
    )
    assert (model.weights, model.costs) == ([0, 0, 0], [])
    assert {row.prediction for row in model.transform(four_points).collect()} == {0}


def test_nominal_rows_make_steps_independent_of_table_size(four_points):
    svm = models.LinearSvm(replace(HAND_COMPUTED_DESCENT, nominal_rows=4))
    assert svm.fit(four_points.union(four_points)).weights == HAND_COMPUTED_WEIGHTS[-1]


def test_training_problems_share_data_passes(four_points, monkeypatch):
    passes, original_sum = [], RowBlocks.sum
    monkeypatch.setattr(
        RowBlocks, "sum", lambda *args: passes.append(1) or original_sum(*args)
    )
    problems = [
        TrainingProblem(replace(HAND_COMPUTED_DESCENT, iterations=n), with_ones)
        for n in (1, 2, 3)
    ]
    with row_blocks(to_training_examples(four_points)) as blocks:
        assert [
            trace.weights.tolist() for trace in run_gradient_descent(blocks, problems)
        ] == HAND_COMPUTED_WEIGHTS
    assert len(passes) == 3


def test_overflow_in_held_out_row_does_not_affect_fit(spark, four_points):
    outlier_df = points_from_arrays(spark, [[1e200, 1e200]], [1]).withColumn(
        "id", lit(9)
    )
    splits = {"y": Split(col("id") < 9, col("id") == 9)}
    feature_stages = [models.FeatureMap("cubic")]
    candidates = {
        (0,): TrainingProblem(HAND_COMPUTED_DESCENT, linear_basis(feature_stages))
    }
    single_partition_df = four_points.union(outlier_df).coalesce(1)
    [trace] = run_trials(
        single_partition_df, splits, candidates, "trial int"
    ).traces.values()
    assert (
        trace.weights.tolist()
        == models.LinearSvm(HAND_COMPUTED_DESCENT, feature_stages)
        .fit(four_points)
        .weights
    )


def test_inline_feature_stages_match_pipeline_stages(spark, awkward_dir):
    points_df = inputs.load_training_points(spark, awkward_dir, "moons")
    feature_stages = [models.FeatureMap("cubic"), models.Scaler()]
    config = DescentConfig(0.1, 0.001, 5)
    pipeline_model = (
        Pipeline(stages=[*feature_stages, models.LinearSvm(config)])
        .fit(points_df)
        .stages[-1]
    )
    inline_model = models.LinearSvm(config, feature_stages).fit(points_df)
    assert inline_model.weights == pytest.approx(pipeline_model.weights, abs=1e-12)


@pytest.mark.parametrize(
    "estimator",
    [
        models.Scaler(),
        models.LinearSvm(HAND_COMPUTED_DESCENT),
        models.ConvergedSvm(0.1),
        models.OneVsRestSvm(HAND_COMPUTED_DESCENT),
        models.FullGramSvm(Gaussian(0.1), 0.1, 0.1),
        models.GaussianSvc(0.1),
    ],
    ids=lambda estimator: type(estimator).__name__,
)
def test_fit_raises_on_empty_input(four_points, estimator):
    with pytest.raises(NoTrainingRowsError):
        estimator.fit(four_points.filter("id < 0"))


@pytest.mark.parametrize("partitions", [1, 2])
@pytest.mark.parametrize("flawed", [None, [1.0], [1.0, nan], [None, 1.0]])
def test_rejects_invalid_feature_vectors(spark, flawed, partitions):
    points_df = create_dataframe(
        spark, POINTS_SCHEMA, [(0, 1, [1.0, 2.0]), (1, 0, flawed)]
    )
    with pytest.raises(Exception, match="feature vectors must"):
        models.LinearSvm(HAND_COMPUTED_DESCENT).fit(
            points_df.repartitionByRange(partitions, "id")
        )


def make_gram_cases():
    rng = np.random.default_rng(2)
    inliers = rng.normal(0, 0.4, (300, 2))
    outliers = [[40.0, -3.0], [-1e9, 1e9], [1e200, -1e300], [1.7e308, 0]]
    return {
        "on_a_grid": (np.vstack([inliers, inliers[:20], outliers]), {}, 50),
        "too_wide_an_area": (inliers, {"MAX_CELLS": 1}, 5),
        "five_features": (rng.normal(0, 0.1, (200, 5)), {}, 5),
        "too_many_to_broadcast": (
            rng.normal(0, 0.1, (60, 3)),
            {"MAX_LANDMARKS": 10},
            2,
        ),
    }


@pytest.mark.parametrize("case", make_gram_cases())
def test_all_full_gram_strategies_match_reference(spark, monkeypatch, case):
    features, limits, iterations = make_gram_cases()[case]
    monkeypatch.setattr(gram_descent, "MAX_POINTS_IN_TASK", 32)
    for name, value in limits.items():
        monkeypatch.setattr(models.kernel_svm, name, value)
    y = np.sign(features[:, 0]) * (np.arange(len(features)) % 7 > 0)
    points_df = points_from_arrays(
        spark, features, [int(sign > 0) if sign else None for sign in y]
    )
    svm = models.FullGramSvm(
        Gaussian(0.1), 0.01, 0.001, iterations, nominal_points=len(features)
    )
    model = svm.fit(points_df)

    gram = gaussian_kernel_matrix(features, features, 0.1)
    weights, costs = reference_gradient_descent(gram, y, 0.01, 0.001, iterations)
    np.testing.assert_allclose(model.costs, costs, rtol=1e-6)
    [scores], in_range = (
        collect_numpy_arrays(model.transform(points_df), "score"),
        abs(features).max(axis=1) < 1e10,
    )
    np.testing.assert_allclose(scores[in_range], (gram @ weights)[in_range], atol=1e-5)


@pytest.fixture
def task_sizes(monkeypatch):
    """Record the row count of each task in the first training pass."""
    row_counts, original_reduce = [], RowBlocks.reduce

    def spy_reduce(self, *functions):
        if not row_counts:
            block_sizes = self.blocks.map(lambda block: len(block["features"]))
            row_counts.extend(map(sum, block_sizes.glom().collect()))
        return original_reduce(self, *functions)

    monkeypatch.setattr(RowBlocks, "reduce", spy_reduce)
    return row_counts


def test_dense_dataset_does_not_cause_partition_skew(spark, task_sizes):
    clustered_features = transform("features", lambda x: x / 100 + 0.3)
    points_df = generators.circles(spark, 50_000).withColumn(
        "features", clustered_features
    )
    models.FullGramSvm(Gaussian(0.1), 0.00015, 0.000001, iterations=1).fit(points_df)
    assert sum(task_sizes) == 50_000 and max(task_sizes) < 20_000


def test_fit_per_group_splits_skewed_key_across_tasks_and_reads_input_once(
    spark, settings, task_sizes
):
    settings("spark.sql.shuffle.partitions", 8)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    key = when(col("id") < 70_000, 0).otherwise(col("id") % 100 + 1).alias("key")
    features = array(sin("id"), cos("id")).alias("features")
    label = (sin("id") > 0.3).cast("int").alias("label")
    points_df = spark.range(700_000).select(key, label, features)
    schema = (
        "key long, feature_map string, weights array<double>, learning_rate double,"
    )
    config_rows = [(n, "linear", [0.0] * 3, 2.0, 0.01, 3) for n in range(101)]
    config_df = create_dataframe(
        spark, f"{schema} svm_lambda double, max_iteration int", config_rows
    )
    fitted_rows = fit_per_group(
        points_df.mapInArrow(count_rows, points_df.schema), config_df, "key"
    ).collect()

    x = np.arange(70_000)
    design_matrix = with_ones(np.column_stack([np.sin(x), np.cos(x)]))
    expected, _ = reference_gradient_descent(
        design_matrix, np.sign(np.sin(x) - 0.3), 2.0 / 70_000, 0.01, 3
    )
    assert len(fitted_rows) == 101 and min(fitted_rows).weights == pytest.approx(
        expected, abs=1e-9
    )
    assert len(task_sizes) > 1 and rows_read.value == 700_000


def test_resume_rejects_checkpoint_from_different_input(
    spark, small_dir, awkward_dir, tmp_path
):
    training.svm_fit_resume(spark, small_dir, str(tmp_path))
    with pytest.raises(OtherRunError):
        training.svm_fit_resume(spark, awkward_dir, str(tmp_path))


def test_resumes_from_previous_checkpoint_after_failed_write(
    spark, four_points, tmp_path
):
    class FailOnSecondAppendTable(StoredTable):
        def append(self, rows, batch):
            if self.exists():
                raise OSError("made to fail")
            super().append(rows, batch)

    examples_df = to_training_examples(four_points)
    problem = TrainingProblem(HAND_COMPUTED_DESCENT, with_ones)
    with pytest.raises(OSError):
        run_resumable_descent(
            examples_df, problem, FailOnSecondAppendTable(spark, f"{tmp_path}/saves"), 1
        )
    checkpoint_table = StoredTable(spark, f"{tmp_path}/saves")
    for _ in range(2):
        run_resumable_descent(examples_df, problem, checkpoint_table)
        assert [
            weight for *_, weight in collect_sorted_rows(checkpoint_table.read())
        ] == sum(HAND_COMPUTED_WEIGHTS, [])


def test_groups_exceeding_task_limit_match_reference_weights(spark, monkeypatch):
    monkeypatch.setattr(gram_descent, "MAX_POINTS_IN_TASK", 16)
    features = np.random.default_rng(1).normal(0, 0.2, (70, 2))
    ids = np.arange(70)
    key = (
        when(col("id") < 40, "large")
        .when(col("id") < 50, "small")
        .otherwise("untrained")
    )
    y = when(col("id") < 50, col("id") % 3 - 1).otherwise(0)
    points_df = points_from_arrays(spark, features).withColumns({"key": key, "y": y})
    config = DescentConfig(0.9, 0.001, iterations=2, nominal_rows=None)
    fitted_df = gram_descent.fit_gram_per_group(points_df, "key", Gaussian(0.1), config)

    weights, scores = collect_numpy_arrays(fitted_df, "weight", "score")
    for member_ids in (ids[:40], ids[40:50]):
        gram = gaussian_kernel_matrix(features[member_ids], features[member_ids], 0.1)
        expected, _ = reference_gradient_descent(
            gram, member_ids % 3 - 1, 0.9, 0.001, 2
        )
        np.testing.assert_allclose(weights[member_ids], expected, atol=1e-10)
        np.testing.assert_allclose(scores[member_ids], gram @ expected, atol=1e-10)
    assert len(weights) == 70 and not weights[50:].any()


def compute_objective_lower_bound(signed_inputs, penalty):
    """Return a guaranteed lower bound on the SVM objective.

    Evaluates the dual objective at dual variables found by iteratively reweighted least squares.
    """
    n, num_features = signed_inputs.shape
    weights = np.zeros(num_features)
    for _ in range(30_000):
        residuals = 1 - signed_inputs @ weights
        magnitudes = np.maximum(abs(residuals), 0.02)
        normal_matrix = (signed_inputs.T / magnitudes) @ signed_inputs / (
            2 * n
        ) + penalty * np.eye(num_features)
        weights = np.linalg.solve(
            normal_matrix, (1 + 1 / magnitudes) @ signed_inputs / (2 * n)
        )
    dual_variables = (1 + residuals / magnitudes) / 2
    negative_gradient = dual_variables @ signed_inputs / n
    return dual_variables.mean() - negative_gradient @ negative_gradient / (2 * penalty)


def compute_optimality_gap(points_df, weights, penalty=0.00005):
    features, labels = collect_numpy_arrays(points_df, "features", "label")
    a, b = features.T
    signed_inputs = (
        np.array([a, b, a * b, a * a, b * b, a**0]) * np.where(labels < 1, -1, 1)
    ).T
    objective = (
        penalty * np.dot(weights, weights) / 2
        + np.maximum(1 - signed_inputs @ weights, 0).mean()
    )
    return objective - compute_objective_lower_bound(signed_inputs, penalty)


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir", "medium_dir"])
def test_converged_fit_is_near_optimum(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    weights = [
        weight
        for _, weight in collect_sorted_rows(training.svm_fit_optimum(spark, data_dir))
    ]
    points_df = inputs.load_training_points(spark, data_dir, "swiss_roll")
    assert 0 <= compute_optimality_gap(points_df, weights) < 1e-3


@pytest.mark.parametrize("distance", [1e3, 1e6, 1e9])
def test_extreme_outliers_do_not_prevent_convergence(spark, small_dir, distance):
    points_df = inputs.load_training_points(spark, small_dir, "swiss_roll")
    outliers_df = points_from_arrays(
        spark, [[distance, distance], [-0.3 * distance, distance]], [1, 1]
    )
    svm = models.ConvergedSvm(0.00005, [models.FeatureMap("quadratic")])
    model = svm.fit(points_df.union(outliers_df))
    assert compute_optimality_gap(points_df, model.weights) < 1e-3
    assert all(row.score >= 1 for row in model.transform(outliers_df).collect())
