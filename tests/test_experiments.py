"""End-to-end tests for individual experiments and the experiment suite."""

import numpy as np
import pytest

from hingeline.errors import NoTrainingRowsError, OtherRunError
from hingeline.experiment import Experiment
from hingeline.models import load_model
from hingeline.operators.evaluation import confusion_counts
from hingeline.operators.splitting import split
from hingeline.plans import experiments, experiments_sql
from hingeline.sources import generators, inputs
from hingeline.sources.stored_table import StoredTable
from tests.awkward_tables import write_rows
from tests.support import (
    collect_numpy_arrays,
    gaussian_kernel_matrix,
    reference_gradient_descent,
    run_sql,
    trains,
)


@pytest.mark.parametrize("scale", [1, 0.05])
def test_separates_clusters_closer_than_grid_spacing(spark, tmp_path, scale):
    circles = [
        (row.id, row.label, row.features)
        for row in generators.circles(spark, 3000).collect()
    ]
    clustered = [
        (n, label, [0.885 - 0.02 * label, 0.0] if n % 20 < 2 else x)
        for n, label, x in circles
    ]
    rows = [(n, label, [scale * a, scale * b]) for n, label, (a, b) in clustered]
    write_rows(tmp_path / "circles.parquet", "circles", rows)
    job = experiments.circles_rbf
    assert_matches_the_full_gram_matrix(
        spark, tmp_path, tmp_path, job, "circles", 0.00015, 1e-6
    )


def test_outliers_are_assigned_class_of_nearest_cluster(spark, tmp_path):
    moons = [
        (row.id, row.label, row.features)
        for row in generators.moons(spark, 1500).collect()
    ]
    test_ids = [n for n in range(2000, 2200) if not trains(n)]
    samples = [
        (0, [0.0, 1.5 + n / 8]) if n % 2 else (1, [1.0, -1 - n / 8]) for n in range(10)
    ]
    outliers = [(point_id, *sample) for point_id, sample in zip(test_ids, samples)]
    write_rows(tmp_path / "moons.parquet", "moons", moons + outliers)
    job = experiments.moons_rbf
    assert_matches_the_full_gram_matrix(
        spark, tmp_path, tmp_path, job, "moons", 0.00025, 1e-6
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir", "medium_dir"])
@pytest.mark.parametrize(
    ("job", "table", "rate", "penalty"),
    [
        (experiments.spiral_rbf, "swiss_roll", 0.02, 0.00001),
        (experiments.moons_rbf, "moons", 0.00025, 0.000001),
        (experiments.circles_rbf, "circles", 0.00015, 0.000001),
    ],
)
def test_raster_training_matches_full_gram_matrix(
    spark, request, tmp_path, tables, job, table, rate, penalty
):
    data_dir = request.getfixturevalue(tables)
    assert_matches_the_full_gram_matrix(
        spark, data_dir, tmp_path, job, table, rate, penalty
    )


def assert_matches_the_full_gram_matrix(
    spark, data_dir, tmp_path, job, table, rate, penalty
):
    points = inputs.filter_labelled(inputs.load_plane_points(spark, data_dir, table))
    ids, labels, features = collect_numpy_arrays(points, "id", "label", "features")
    is_train = np.array(list(map(trains, ids)))
    gram = gaussian_kernel_matrix(features, features, 0.1)
    y = np.where(labels < 1, -1, 1) * is_train
    weights, costs = reference_gradient_descent(
        gram, y, rate * (2000 / len(ids)) ** 2, penalty
    )
    y_true = labels[~is_train]
    y_pred = (gram @ weights > 0)[~is_train]
    tp, fp, fn, tn = (
        ((y_true == label) & (y_pred == pred)).sum()
        for pred in (1, 0)
        for label in (1, 0)
    )

    report = job(spark, data_dir, str(tmp_path)).first()
    assert report.n_train == is_train.sum()
    assert (report.tp, report.fp, report.fn, report.tn) == (tp, fp, fn, tn)
    [history] = collect_numpy_arrays(spark.read.parquet(f"{tmp_path}/costs"), "cost")
    np.testing.assert_allclose(history, costs, rtol=1e-4)
    [scores] = collect_numpy_arrays(
        load_model(spark, f"{tmp_path}/model").transform(points), "score"
    )
    np.testing.assert_allclose(scores, gram @ weights, atol=1e-5 * abs(scores).max())


@pytest.mark.parametrize(
    "job",
    [
        experiments.spiral_svc_50,
        experiments.spiral_svc_100,
        experiments.moons_svc_50,
        experiments.circles_svc_50,
        experiments.circles_svc_100,
    ],
)
def test_classifier_separates_each_dataset(spark, medium_dir, tmp_path, job):
    report = job(spark, medium_dir, str(tmp_path)).first()
    assert report.n_train >= 4000
    assert report.f1 >= 0.93
    table = experiments.EXPERIMENTS[job.__name__].table
    _, test_df = split(inputs.load_plane_points(spark, medium_dir, table))
    saved_model = load_model(spark, f"{tmp_path}/model")
    assert confusion_counts(saved_model.transform(test_df)).first().f1 == report.f1
    assert saved_model.stages[-1].mean_residual < 1e-6


def test_classifier_counts_rejected_rows_and_tolerates_edge_cases(spark, tmp_path):
    # Synthetic edge cases: duplicate points, non-standard labels, an outlier and malformed rows.
    circles = [
        (row.label, row.features) for row in generators.circles(spark, 2000).collect()
    ]
    duplicates = [(0, [1.0, 0.0])] * 1000
    valid = [*circles, *duplicates, (7, [0.0, 0.75]), (-1, [0.0, 1.0]), (1, [3.0, 3.0])]
    invalid = [
        (None, [0.0, 0.0]),
        (1, None),
        (1, [0.0]),
        (0, [np.nan, 0.0]),
        (0, [None, 0.0]),
    ]
    rows = [(point_id, *row) for point_id, row in enumerate(valid + invalid)]
    write_rows(tmp_path / "circles.parquet", "circles", rows)

    report = experiments.circles_svc_50(spark, str(tmp_path)).first()
    held_out = [
        label for point_id, (label, _) in enumerate(valid) if not trains(point_id)
    ]
    assert (report.n_train, report.n_rejected) == (
        len(valid) - len(held_out),
        len(invalid),
    )
    assert (report.tp + report.fn, report.fp + report.tn) == (
        held_out.count(1),
        held_out.count(0),
    )
    assert report.f1 >= 0.93


def test_raises_when_all_rows_are_rejected(spark, tmp_path):
    write_rows(
        tmp_path / "blobs.parquet", "blobs", [(0, None, [1.0, 2.0]), (1, 1, [1.0])]
    )
    with pytest.raises(NoTrainingRowsError, match="'blobs' .2 rows rejected"):
        experiments.blobs_linear(spark, str(tmp_path))


def test_suite_resumes_from_checkpoint_after_failure(
    spark, awkward_dir, small_dir, tmp_path, monkeypatch
):
    started = []
    failing = {"moons_rbf", "circles_svc_100"}
    original_run = Experiment.run

    def patched_run(experiment, *args):
        started.append(experiment.name)
        if experiment.name in failing:
            raise OSError("made to fail")
        return original_run(experiment, *args)

    monkeypatch.setattr(Experiment, "run", patched_run)
    with pytest.raises(OSError, match="made to fail"):
        experiments.experiment_suite(spark, awkward_dir, str(tmp_path))
    with pytest.raises(OtherRunError):
        experiments.experiment_suite(spark, small_dir, str(tmp_path))
    started.clear()
    failing.clear()
    results = experiments.experiment_suite(spark, awkward_dir, str(tmp_path)).collect()

    assert sorted(started) == ["circles_svc_100", "moons_rbf"]
    assert sorted(row.experiment for row in results) == sorted(experiments.EXPERIMENTS)
    splits = {
        (name.split("_")[0], n_train, n_rejected, tp + fn, fp + tn)
        for name, n_train, n_rejected, tp, fp, fn, tn, _ in results
    }
    assert len(splits) == 4

    [expected] = run_sql(awkward_dir, experiments_sql.MOONS_CUBIC).to_pylist()
    last_cost = expected.pop("last_cost")
    assert {"experiment": "moons_cubic", **expected} in [
        row.asDict() for row in results
    ]
    [model] = load_model(spark, f"{tmp_path}/moons_cubic/model").stages
    assert (len(model.weights), model.costs[-1]) == (8, pytest.approx(last_cost))
    histories = [StoredTable(spark, str(path)) for path in tmp_path.glob("*/costs")]
    assert [history.read().count() for history in histories] == [50] * 8
    assert (
        StoredTable(spark, f"{tmp_path}/scatter")
        .read()
        .select("figure")
        .distinct()
        .count()
        == 4
    )
