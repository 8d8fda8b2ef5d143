"""Run the streaming jobs over all available input and return their stored output.

The backlog is processed in micro-batches of ``files_per_batch`` files, by default one per core or a
quarter of the table's files, whichever is larger. Rerunning a job with the same ``output_dir``
resumes after its last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from hingeline.sources import inputs
from hingeline.sources.tables import read_table, stream_table
from hingeline.streaming.monitoring import DailyConfusionStream, ScalerStatisticsStream
from hingeline.streaming.online_training import DailyStepStream
from hingeline.streaming.pairing import LabelJoinStream
from hingeline.streaming.predictions import PredictionStream
from hingeline.workspace import make_unique_path


def stream_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Classify each feed point with the latest model as of its observation time."""
    output_dir = output_dir or make_unique_path(spark, "stream_predict")
    point_stream = stream_table(spark, data_dir, "points", files_per_batch)
    return PredictionStream(
        point_stream, inputs.load_valid_models(spark, data_dir), output_dir
    ).catch_up()


def stream_confusion_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute daily confusion counts and F1 to monitor deployed classifiers."""
    output_dir = output_dir or make_unique_path(spark, "stream_confusion_daily")
    score_log = stream_table(spark, data_dir, "score_log", files_per_batch)
    return DailyConfusionStream(score_log, output_dir).catch_up()


def stream_zip_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join each wide vector to the labels assigned within 24 hours after it was recorded."""
    output_dir = output_dir or make_unique_path(spark, "stream_zip_labels")
    vectors = inputs.filter_valid_wide_vectors(
        stream_table(spark, data_dir, "wide_vectors", files_per_batch)
    )
    label_stream = stream_table(spark, data_dir, "wide_labels", files_per_batch)
    label_history = read_table(spark, data_dir, "wide_labels")
    return LabelJoinStream(vectors, label_stream, label_history, output_dir).catch_up()


def stream_scaler_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the running mean and standard deviation of each feature of the wide vectors."""
    output_dir = output_dir or make_unique_path(spark, "stream_scaler_stats")
    vectors = inputs.filter_valid_wide_vectors(
        stream_table(spark, data_dir, "wide_vectors", files_per_batch)
    )
    return ScalerStatisticsStream(vectors, output_dir).catch_up()


def stream_svm_daily_step(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Train one SVM per dataset online, with one gradient step per arrival date."""
    output_dir = output_dir or make_unique_path(spark, "stream_svm_daily_step")
    point_stream = stream_table(spark, data_dir, "points", files_per_batch)
    backlog = read_table(spark, data_dir, "points")
    models = inputs.load_untrained_models(spark, data_dir)
    fitted = DailyStepStream(point_stream, backlog, models, output_dir).catch_up()
    weights = fitted.select("*", posexplode("weights").alias("pos", "weight"))
    return weights.select("dataset_id", "pos", "n_steps", "weight")
