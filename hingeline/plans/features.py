"""Feature engineering jobs: feature selection, feature maps, scaling and kernel features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hingeline.functions import vectors
from hingeline.functions.kernels import Gaussian
from hingeline.models import (
    FeatureMap,
    KernelRows,
    Nystroem,
    RandomFourier,
    Scaler,
    save_model,
)
from hingeline.operators import preparation
from hingeline.operators.gram import gram_rows
from hingeline.operators.partitioning import ensure_parallelism
from hingeline.operators.splitting import sample_landmarks_per_key, is_training
from hingeline.plans import presets
from hingeline.sources import inputs
from hingeline.sources.tables import read_table
from hingeline.workspace import make_unique_path


def select_features(
    spark: SparkSession, data_dir: str, positions: Sequence[int] = (0, 1)
) -> DataFrame:
    """Select ``positions`` from each wide vector; only those values must be present and finite."""
    selected_features = vectors.select_positions("features", positions).alias(
        "features"
    )
    selected_df = read_table(spark, data_dir, "wide_vectors").select(
        "vector_id", selected_features
    )
    return selected_df.filter(vectors.all_finite("features"))


def drop_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid Swiss roll vectors with the height coordinate dropped."""
    num_features = preparation.ROLL_WIDTH
    height_axis = preparation.ROLL_HEIGHT_AXIS
    valid_df = read_table(spark, data_dir, "swiss_roll").filter(
        vectors.is_vector("features", num_features)
    )
    return valid_df.select(
        "id",
        vectors.drop_position("features", height_axis, num_features).alias("features"),
    )


def append_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a constant 1 to each feature vector in the blobs dataset for the bias term."""
    points_df = inputs.load_plane_points(spark, data_dir, "blobs")
    return points_df.withColumn("features", vectors.with_bias("features"))


def map_quadratic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quadratic feature map to the spiral dataset."""
    return FeatureMap("quadratic").transform(
        inputs.load_plane_points(spark, data_dir, "swiss_roll")
    )


def map_cubic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the cubic feature map to the moons dataset."""
    return FeatureMap("cubic").transform(
        inputs.load_plane_points(spark, data_dir, "moons")
    )


def map_radial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the squared radius as a feature to the circles dataset."""
    return FeatureMap("radial").transform(
        inputs.load_plane_points(spark, data_dir, "circles")
    )


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each feed dataset's training input with its feature map, a bias and signed labels."""
    train_df = inputs.load_labelled_feed_points(spark, data_dir).filter(is_training())
    return preparation.prepare_training_input(
        train_df, inputs.load_untrained_models(spark, data_dir)
    )


def standard_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a scaler on the training set, save it as ``model`` and standardise all wide vectors."""
    output_dir = output_dir or make_unique_path(spark, "standard_scale")
    points_df = inputs.wide_vectors(spark, data_dir)
    scaler = Scaler().fit(points_df.filter(is_training()))
    save_model(spark, scaler, f"{output_dir}/model")
    return scaler.transform(points_df).select(
        col("id").alias("vector_id"), is_training().alias("is_train"), "features"
    )


def select_landmarks(spark: SparkSession, data_dir: str, count: int = 32) -> DataFrame:
    """Sample ``count`` training points per dataset as landmarks for a reduced kernel model."""
    train_df = inputs.load_labelled_feed_points(spark, data_dir).filter(is_training())
    landmarks_df = sample_landmarks_per_key(train_df, "dataset_id", count)
    return landmarks_df.select(
        "dataset_id", "place", col("id").alias("landmark_id"), "features"
    )


def kernel_features_rbf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each point in the moons dataset to its RBF kernel values against the stored landmarks."""
    transformer = KernelRows.of(
        inputs.landmark_set(spark, data_dir, "moons"), presets.GAUSSIAN
    )
    return transformer.transform(
        ensure_parallelism(inputs.load_plane_points(spark, data_dir, "moons"))
    )


def kernel_features_poly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ``small_sets`` point to its row in the set's polynomial Gram matrix."""
    points_df = inputs.load_plane_points(spark, data_dir, "small_sets")
    return gram_rows(points_df, presets.POLYNOMIAL, "set_id")


def low_rank_kernel_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map the moons dataset to at most 64 Nystroem features.

    A linear model trained on these features approximates a kernel model. The scaler and the
    Nystroem map are fitted on the training set and saved together as ``model``.
    """
    output_dir = output_dir or make_unique_path(spark, "low_rank_kernel_features")
    points_df = inputs.load_plane_points(spark, data_dir, "moons")
    stages = [Scaler(), Nystroem(Gaussian.from_gamma(presets.SVC_GAMMA))]
    model = Pipeline(stages=stages).fit(points_df.filter(is_training()))
    save_model(spark, model, f"{output_dir}/model")
    return model.transform(ensure_parallelism(points_df))


def random_kernel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the embeddings to 512 random Fourier features that approximate the RBF kernel.

    No fitting is required.
    """
    embeddings_df = ensure_parallelism(
        inputs.load_embedding_points(spark, data_dir).drop("label")
    )
    features_df = RandomFourier(
        presets.EMBEDDING_GAUSSIAN, inputs.EMBEDDING_WIDTH
    ).transform(embeddings_df)
    return features_df.withColumnRenamed("id", "vec_id")
