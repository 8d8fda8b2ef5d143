"""Jobs that evaluate deployed classifiers using their logged scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nanvl

from hingeline.functions.vectors import is_finite
from hingeline.operators import evaluation
from hingeline.sources import inputs
from hingeline.sources.tables import read_table
from hingeline.training.calibration import fit_calibration_curves, with_probability


def confusion_counts_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and F1 for each run, including runs with no valid entries."""
    entries_df = inputs.load_score_entries(spark, data_dir)
    scores_df = entries_df.withColumn("score", nanvl("score", lit(None)))
    return evaluation.confusion_counts(
        evaluation.with_prediction(scores_df), ["run_id"]
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full confusion matrix for each run, including zero-count cells."""
    predictions_df = evaluation.classify_scored_rows(
        inputs.load_score_entries(spark, data_dir)
    )
    return evaluation.confusion_matrix(predictions_df, ["run_id"])


def filter_outcome(
    spark: SparkSession, data_dir: str, outcomes: Sequence[str] = ("fp", "fn")
) -> DataFrame:
    """Return the entries with the given ``outcomes`` (misclassified entries by default)."""
    predictions_df = evaluation.classify_scored_rows(
        read_table(spark, data_dir, "score_log")
    )
    filtered_df = evaluation.filter_by_outcome(predictions_df, outcomes)
    return filtered_df.select("entry_id", "run_id", "score", "outcome").distinct()


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold that maximises F1 for each run."""
    return evaluation.best_thresholds(
        inputs.load_score_entries(spark, data_dir), "run_id"
    )


def score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold-independent metrics for each run: ROC AUC and average precision."""
    return evaluation.ranking_quality(
        inputs.load_score_entries(spark, data_dir), "run_id"
    )


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert finite scores to class 1 probabilities using a calibration curve fitted per run."""
    entries_df = inputs.load_score_entries(spark, data_dir).filter(is_finite("score"))
    calibrated_df = with_probability(
        entries_df, fit_calibration_curves(entries_df, "run_id"), "run_id"
    )
    return calibrated_df.select(
        "entry_id", "run_id", "slope", "intercept", "probability"
    )


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5th, 50th and 95th score percentiles by run and class to assess separation."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return evaluation.class_quantiles(
        inputs.load_score_entries(spark, data_dir), "run_id", quantiles
    )
