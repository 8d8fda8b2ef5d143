"""The input tables and their declared schemas.

A data directory holds each table as ``<name>.parquet``, either one file or a directory of files.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hingeline.matrices import to_lists

# Every micro-batch has fixed overhead, such as reporting task metrics and rewriting a stored
# table, so the files present when a stream starts are read in at most this many batches.
MAX_BACKLOG_BATCHES = 4

POINTS_SCHEMA = "id bigint, label int, features array<double>"

SCHEMAS = {
    "blobs": POINTS_SCHEMA,
    "moons": POINTS_SCHEMA,
    "circles": POINTS_SCHEMA,
    "swiss_roll": "id bigint, t double, features array<double>",
    "small_sets": "id bigint, set_id bigint, label int, features array<double>",
    "points": (
        "id bigint, dataset_id bigint, label int, features array<double>,"
        " observed_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "datasets": (
        "dataset_id bigint, dataset_name string, feature_map string, learning_rate double,"
        " svm_lambda double, max_iteration int, notes string"
    ),
    "linear_models": (
        "model_id bigint, dataset_id bigint, feature_map string, weights array<double>,"
        " published_at timestamp_ntz"
    ),
    "landmarks": "landmark_id bigint, landmark_set string, features array<double>, weight double",
    "wide_vectors": "vector_id bigint, features array<double>, recorded_at timestamp_ntz",
    "wide_labels": "label_id bigint, vector_id bigint, label int, labelled_at timestamp_ntz",
    "score_log": "entry_id bigint, run_id bigint, label int, score double, scored_at timestamp_ntz",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read one input table as a stream that picks up files as they are added, oldest first.

    Each micro-batch reads at most ``files_per_batch`` files. The default is one file per core, or
    more if needed to read all existing files within ``MAX_BACKLOG_BATCHES`` batches.
    """
    max_files = files_per_batch or _default_files_per_batch(spark, data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files
    )
    # The file source requires a directory or a glob; this glob also matches a single file.
    return reader.parquet(f"{data_dir}/{name}.{{parquet}}")


def create_small_table(spark: SparkSession, schema: str, *columns) -> DataFrame:
    """Create a small DataFrame, such as weights or a cost history, from one sequence per column."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(columns), names=struct_type.names), struct_type
    )


def points_from_arrays(
    spark: SparkSession, features: ArrayLike, labels: Sequence[int | None] | None = None
) -> DataFrame:
    """Create points from an in-memory feature matrix and labels, with ids starting at 0."""
    features = np.asarray(features, float)
    labels = pa.array([None] * len(features) if labels is None else labels, pa.int32())
    return create_small_table(
        spark, POINTS_SCHEMA, range(len(features)), labels, to_lists(features)
    )


def _default_files_per_batch(spark: SparkSession, data_dir: str, name: str) -> int:
    try:
        num_files = len(read_table(spark, data_dir, name).inputFiles())
    except AnalysisException as error:
        # A stream may be started before its table exists.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        num_files = 0
    return max(
        math.ceil(num_files / MAX_BACKLOG_BATCHES),
        spark.sparkContext.defaultParallelism,
    )
