"""End-to-end jobs that load and split a dataset, train a classifier and report holdout metrics.

Each job saves its fitted pipeline as ``model``. Gradient descent jobs also save the cost before
each step as ``costs``. The experiments compare feature maps and kernels with a linear baseline.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hingeline.experiment import Experiment, run_suite
from hingeline.models import FeatureMap, FullGramSvm, GaussianSvc, LinearSvm, Scaler
from hingeline.plans import presets
from hingeline.plans.exploration import class_scatter_grid
from hingeline.sources import inputs
from hingeline.sources.stored_table import StoredTable, register_job_settings
from hingeline.training.descent import DescentConfig
from hingeline.workspace import make_unique_path


def _build_feature_map_experiment(
    name: str, table: str, feature_map: str, descent: DescentConfig
) -> Experiment:
    return Experiment(name, table, [LinearSvm(descent, [FeatureMap(feature_map)])])


def _build_full_gram_experiment(
    name: str, table: str, rate: float, penalty: float
) -> Experiment:
    svm = FullGramSvm(presets.GAUSSIAN, rate, penalty)
    return Experiment(name, table, [svm], transductive=True)


def _build_svc_experiment(name: str, table: str, max_iterations: int) -> Experiment:
    svc = GaussianSvc(presets.SVC_GAMMA, max_iterations=max_iterations)
    return Experiment(name, table, [Scaler(), svc])


EXPERIMENTS = {
    experiment.name: experiment
    for experiment in (
        _build_feature_map_experiment(
            "blobs_linear", "blobs", "linear", presets.LINEAR
        ),
        _build_feature_map_experiment(
            "spiral_linear", "swiss_roll", "linear", presets.LINEAR
        ),
        _build_feature_map_experiment(
            "spiral_quadratic",
            "swiss_roll",
            "quadratic",
            presets.SPIRAL_QUADRATIC_DESCENT,
        ),
        _build_feature_map_experiment(
            "moons_cubic", "moons", "cubic", presets.MOONS_CUBIC_DESCENT
        ),
        _build_feature_map_experiment(
            "circles_radial", "circles", "radial", presets.CIRCLES_RADIAL_DESCENT
        ),
        _build_full_gram_experiment(
            "spiral_rbf", "swiss_roll", rate=0.02, penalty=0.00001
        ),
        _build_full_gram_experiment(
            "moons_rbf", "moons", rate=0.00025, penalty=0.000001
        ),
        _build_full_gram_experiment(
            "circles_rbf", "circles", rate=0.00015, penalty=0.000001
        ),
        _build_svc_experiment("spiral_svc_50", "swiss_roll", max_iterations=50),
        _build_svc_experiment("spiral_svc_100", "swiss_roll", max_iterations=100),
        _build_svc_experiment("moons_svc_50", "moons", max_iterations=50),
        _build_svc_experiment("circles_svc_50", "circles", max_iterations=50),
        _build_svc_experiment("circles_svc_100", "circles", max_iterations=100),
    )
}


def blobs_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a linear SVM on the linearly separable blobs dataset."""
    return _run_experiment("blobs_linear", spark, data_dir, output_dir)


def spiral_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a linear SVM on the spiral dataset as a baseline that is expected to underfit."""
    return _run_experiment("spiral_linear", spark, data_dir, output_dir)


def spiral_quadratic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an SVM on the spiral dataset with unscaled quadratic features.

    Gradient descent oscillates with these settings, so F1 can be low.
    """
    return _run_experiment("spiral_quadratic", spark, data_dir, output_dir)


def moons_cubic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an SVM on the moons dataset with cubic features."""
    return _run_experiment("moons_cubic", spark, data_dir, output_dir)


def circles_radial(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an SVM on the circles dataset with the squared radius as a third feature."""
    return _run_experiment("circles_radial", spark, data_dir, output_dir)


def spiral_rbf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an SVM on the spiral dataset's RBF Gram matrix, with every point as a landmark."""
    return _run_experiment("spiral_rbf", spark, data_dir, output_dir).drop("last_cost")


def moons_rbf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an SVM on the moons dataset's RBF Gram matrix, with every point as a landmark."""
    return _run_experiment("moons_rbf", spark, data_dir, output_dir).drop("last_cost")


def circles_rbf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an SVM on the circles dataset's RBF Gram matrix, with every point as a landmark."""
    return _run_experiment("circles_rbf", spark, data_dir, output_dir).drop("last_cost")


def spiral_svc_50(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an SVC on the standardised spiral dataset for at most 50 iterations."""
    return _run_experiment("spiral_svc_50", spark, data_dir, output_dir).drop(
        "last_cost"
    )


def spiral_svc_100(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an SVC on the standardised spiral dataset for at most 100 iterations."""
    return _run_experiment("spiral_svc_100", spark, data_dir, output_dir).drop(
        "last_cost"
    )


def moons_svc_50(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an SVC on the standardised moons dataset for at most 50 iterations."""
    return _run_experiment("moons_svc_50", spark, data_dir, output_dir).drop(
        "last_cost"
    )


def circles_svc_50(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an SVC on the standardised circles dataset for at most 50 iterations."""
    return _run_experiment("circles_svc_50", spark, data_dir, output_dir).drop(
        "last_cost"
    )


def circles_svc_100(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an SVC on the standardised circles dataset for at most 100 iterations."""
    return _run_experiment("circles_svc_100", spark, data_dir, output_dir).drop(
        "last_cost"
    )


def experiment_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all experiments, writing metrics to ``results`` and scatter plot data to ``scatter``.

    Rerunning with the same ``output_dir`` skips completed work. The job fails if that directory
    was initialised with a different ``data_dir`` or different settings.
    """
    output_dir = output_dir or make_unique_path(spark, "experiment_suite")
    register_job_settings(
        spark, output_dir, data_dir=data_dir, experiments=list(EXPERIMENTS.values())
    )
    scatter_table = StoredTable(spark, f"{output_dir}/scatter")
    if not scatter_table.exists():
        scatter_table.replace(class_scatter_grid(spark, data_dir))
    results_table = StoredTable(spark, f"{output_dir}/results")
    load_dataset = partial(inputs.plane_rows, spark, data_dir)
    run_suite(list(EXPERIMENTS.values()), load_dataset, results_table, output_dir)
    return results_table.read().drop("last_cost")


def _run_experiment(
    name: str, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    experiment = EXPERIMENTS[name]
    input_df = inputs.plane_rows(spark, data_dir, experiment.table)
    return experiment.run(input_df, output_dir or make_unique_path(spark, name))
