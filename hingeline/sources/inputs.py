"""Load the valid rows of each input table in the schema that the operators expect.

Operators work on *points*: rows with an ``id``, a ``features`` vector and, where needed, a
``label``. Functions that take a DataFrame accept both batch and streaming input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_repeat, array_size, col, lit

from hingeline.functions.feature_maps import FEATURE_MAPS, weight_count
from hingeline.functions.vectors import all_finite, coordinates, is_vector
from hingeline.operators.labelling import current_labels, pair_with_labels
from hingeline.operators.ordering import latest_per_key
from hingeline.operators.preparation import ROLL_WIDTH, flatten_roll, to_points
from hingeline.operators.repeats import drop_duplicates
from hingeline.operators.splitting import is_training
from hingeline.sources.tables import read_table

PLANE_WIDTH = 2
WIDE_WIDTH = 32
EMBEDDING_WIDTH = 64
PLANE_TABLES = ("blobs", "swiss_roll", "moons", "circles")

# Order models by publication time, breaking ties in favour of the higher id.
MODEL_ORDER = ("published_at", "model_id")


def plane_rows(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a 2D dataset without validation. The Swiss roll is projected to a 2D spiral."""
    df = read_table(spark, data_dir, table)
    return flatten_roll(df) if table == "swiss_roll" else df


def load_plane_points(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load the 2D points with a complete, finite feature vector, including unlabelled ones."""
    df = read_table(spark, data_dir, table)
    if table == "swiss_roll":
        return flatten_roll(df.filter(is_vector("features", ROLL_WIDTH)))
    return df.filter(is_vector("features", PLANE_WIDTH))


def filter_labelled(points: DataFrame) -> DataFrame:
    """Return the points with a non-null label."""
    return points.filter(col("label").isNotNull())


def load_training_points(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load the labelled points in the standard training split."""
    return filter_labelled(load_plane_points(spark, data_dir, table)).filter(
        is_training()
    )


def clean_feed(feed: DataFrame) -> DataFrame:
    """Filter the ``points`` feed to rows with two finite coordinates and deduplicate by id."""
    # Scalar columns let Spark deduplicate by hashing; an array column would force a sort.
    a, b = coordinates("features", range(PLANE_WIDTH))
    flattened = feed.filter(is_vector("features", PLANE_WIDTH)).withColumns(
        {"a": a, "b": b}
    )
    deduplicated = drop_duplicates(flattened.drop("features"), "id")
    return deduplicated.withColumn("features", array("a", "b")).drop("a", "b")


def clean_labelled_feed(feed: DataFrame) -> DataFrame:
    """Filter the ``points`` feed to valid, labelled rows and deduplicate by id."""
    return clean_feed(filter_labelled(feed))


def load_feed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid, deduplicated feed points of all datasets, including unlabelled ones."""
    return clean_feed(read_table(spark, data_dir, "points"))


def load_labelled_feed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid, deduplicated feed points that have a label."""
    return clean_labelled_feed(read_table(spark, data_dir, "points"))


def load_untrained_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hyperparameters and all-zero ``weights`` for each dataset with a known feature map."""
    feature_map = col("feature_map")
    return (
        read_table(spark, data_dir, "datasets")
        .filter(feature_map.isin(*FEATURE_MAPS))
        .select(
            "dataset_id", "feature_map", "learning_rate", "svm_lambda", "max_iteration"
        )
        .withColumn("weights", array_repeat(lit(0.0), weight_count(feature_map)))
    )


def load_valid_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load linear models with a known feature map and a finite weight per term, plus the bias."""
    has_expected_size = array_size("weights") == weight_count(col("feature_map"))
    return read_table(spark, data_dir, "linear_models").filter(
        has_expected_size & all_finite("weights")
    )


def load_latest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid model for each dataset."""
    return latest_per_key(
        load_valid_models(spark, data_dir), ["dataset_id"], MODEL_ORDER
    )


def landmark_set(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the valid landmarks of the named set as ``(landmark_id, features, weight)``."""
    is_valid_member = (col("landmark_set") == name) & is_vector("features", PLANE_WIDTH)
    return (
        read_table(spark, data_dir, "landmarks")
        .filter(is_valid_member)
        .drop("landmark_set")
    )


def filter_valid_wide_vectors(vectors: DataFrame) -> DataFrame:
    """Return the ``wide_vectors`` rows with a complete, finite feature vector."""
    return vectors.filter(is_vector("features", WIDE_WIDTH))


def wide_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid wide vectors as ``(id, features)``."""
    vectors = filter_valid_wide_vectors(read_table(spark, data_dir, "wide_vectors"))
    return vectors.select(col("vector_id").alias("id"), "features")


def wide_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each wide vector's current label as ``(id, label)``, excluding withdrawn labels."""
    latest_labels = current_labels(read_table(spark, data_dir, "wide_labels"))
    return filter_labelled(latest_labels).select(col("vector_id").alias("id"), "label")


def load_wide_points(
    spark: SparkSession, data_dir: str, keep_unlabelled: bool = False
) -> DataFrame:
    """Join the valid wide vectors to their current labels as ``(id, label, features)``."""
    vectors = wide_vectors(spark, data_dir)
    labels = wide_labels(spark, data_dir)
    return pair_with_labels(vectors, labels, keep_unlabelled)


def load_raw_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every row of ``embeddings`` as a point, without validation."""
    return to_points(
        read_table(spark, data_dir, "embeddings"), "vec_id", "label", "embedding"
    )


def load_embedding_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete, finite embeddings, including unlabelled ones."""
    return load_raw_embeddings(spark, data_dir).filter(
        is_vector("features", EMBEDDING_WIDTH)
    )


def load_score_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the score log, deduplicated by ``entry_id``."""
    return drop_duplicates(read_table(spark, data_dir, "score_log"), "entry_id")
