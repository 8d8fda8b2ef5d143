"""Hyperparameter tuning by hold-out F1. All candidates in a job share each pass over the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from hingeline.functions.feature_maps import FEATURE_MAPS, TERMS
from hingeline.functions.kernels import Gaussian
from hingeline.functions.vectors import coordinates
from hingeline.models import FeatureMap, KernelRows, LinearSvmModel, Scaler, save_model
from hingeline.models.linear_svm import linear_basis
from hingeline.models.stage import FeatureStage
from hingeline.operators.splitting import assign_fold, is_training
from hingeline.plans import presets
from hingeline.sources import inputs
from hingeline.training.descent import TrainingProblem
from hingeline.training.trials import Split, run_trials
from hingeline.workspace import make_unique_path


def svm_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rates: Sequence[float] = (0.0001, 0.0025, 0.01, 0.02),
    penalties: Sequence[float] = (0.00001, 0.00005, 0.00025),
) -> DataFrame:
    """Rank learning rates and penalties for a cubic SVM on ``moons`` and save the best as ``model``."""
    output_dir = output_dir or make_unique_path(spark, "svm_grid_search")
    feature_stages = [FeatureMap("cubic")]
    basis = linear_basis(feature_stages)
    candidates = {
        (rate, penalty): TrainingProblem(
            replace(presets.MOONS_CUBIC_DESCENT, rate=rate, penalty=penalty), basis
        )
        for rate, penalty in product(rates, penalties)
    }
    points = _load_labelled_points(spark, data_dir, "moons")
    trials = run_trials(
        points, _build_holdout_splits(), candidates, "rate double, svm_lambda double"
    )

    ranking = trials.ranking().drop("n_train")
    best = ranking.first()
    best_model = LinearSvmModel.of(
        trials.traces[best.rate, best.svm_lambda], feature_stages
    )
    save_model(spark, best_model, f"{output_dir}/model")
    return ranking


def svm_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 10
) -> DataFrame:
    """Run k-fold cross-validation of a radial SVM on ``circles`` to measure F1 stability."""
    points = _load_labelled_points(spark, data_dir, "circles").withColumn(
        "fold", assign_fold(folds)
    )
    fold_col = col("fold")
    splits = {
        f"fold_{fold}": Split(fold_col != fold, fold_col == fold)
        for fold in range(folds)
    }
    basis = linear_basis([FeatureMap("radial")])
    candidates = {
        (fold,): TrainingProblem(presets.CIRCLES_RADIAL_DESCENT, basis, name)
        for fold, name in enumerate(splits)
    }
    return run_trials(points, splits, candidates, "fold int").table


def rbf_sigma_sweep(
    spark: SparkSession,
    data_dir: str,
    sigmas: Sequence[float] = presets.CANDIDATE_SIGMAS,
) -> DataFrame:
    """Evaluate a landmark SVM on ``moons`` for each kernel bandwidth in ``sigmas``."""
    points = _load_labelled_points(spark, data_dir, "moons")
    kernel_rows = KernelRows.of(
        inputs.landmark_set(spark, data_dir, "moons"), presets.GAUSSIAN
    )
    candidates = {
        (sigma,): TrainingProblem(
            presets.MOONS_LANDMARKS_DESCENT,
            replace(kernel_rows, kernel=Gaussian(sigma)).basis(),
        )
        for sigma in sigmas
    }
    trials = run_trials(
        points, _build_holdout_splits(), candidates, "sigma double", kernel_rows.width
    )
    return trials.table.drop("n_train")


def compare_feature_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all four feature maps, with standardisation, on each of the four 2D datasets."""
    source_dfs, splits, candidates = [], {}, {}
    for table in inputs.PLANE_TABLES:
        points = _load_labelled_points(spark, data_dir, table).withColumn(
            "trains", is_training()
        )
        source_dfs.append(points.withColumn("source", lit(table)))
        in_table = col("source") == table
        is_train = col("trains")
        splits[table] = Split(in_table & is_train, in_table & ~is_train)
        for name, stages in _fit_scaled_feature_maps(points.filter(is_train)).items():
            candidates[table, name] = TrainingProblem(
                presets.STANDARDISED_DESCENT, linear_basis(stages), table
            )

    points = reduce(DataFrame.unionByName, source_dfs)
    trials = run_trials(
        points, splits, candidates, "source_table string, feature_map string"
    )
    return trials.table.drop("n_train")


def _build_holdout_splits() -> dict[str, Split]:
    return {"y": Split(is_training(), ~is_training())}


def _load_labelled_points(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return inputs.filter_labelled(inputs.load_plane_points(spark, data_dir, table))


def _fit_scaled_feature_maps(points: DataFrame) -> dict[str, list[FeatureStage]]:
    """Return each feature map followed by its fitted scaler, computing all statistics in one scan."""
    a, b = coordinates("features", range(2))
    all_terms = array(*(term(a, b) for term in TERMS.values()))
    scaler = Scaler().fit(points.withColumn("features", all_terms))
    return {
        name: [
            FeatureMap(name),
            scaler.select([list(TERMS).index(term) for term in terms]),
        ]
        for name, terms in FEATURE_MAPS.items()
    }
