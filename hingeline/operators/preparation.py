"""Convert source tables to the points schema and validate their rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    first,
    lit,
    when,
)

from hingeline.functions.feature_maps import FEATURE_MAPS, map_terms
from hingeline.functions.margins import signed, threshold
from hingeline.functions.vectors import (
    all_finite,
    coordinates,
    drop_position,
    is_vector,
)
from hingeline.operators.partitioning import lookup_join

OK = "ok"

ROLL_WIDTH = 3
ROLL_HEIGHT_AXIS = 1
# The value of ``t`` along the Swiss roll at which the spiral's outer class begins.
SPIRAL_CUT = 10.0


def to_points(
    df: DataFrame,
    id_column: str,
    label_column: str,
    feature_columns: str | Sequence[str],
) -> DataFrame:
    """Return ``(id, label, features)``, with features from one array or several numeric columns."""
    vector = (
        col(feature_columns)
        if isinstance(feature_columns, str)
        else array(*feature_columns)
    )
    return df.select(
        col(id_column).cast("long").alias("id"),
        col(label_column).cast("int").alias("label"),
        vector.cast("array<double>").alias("features"),
    )


def flatten_roll(
    swiss_roll: DataFrame, label_threshold: float = SPIRAL_CUT
) -> DataFrame:
    """Project Swiss roll rows ``(id, t, features)`` to labelled points on a 2D spiral.

    No rows are dropped: those with an invalid ``t`` or feature vector get a null label.
    """
    label = when(
        is_vector("features", ROLL_WIDTH), threshold(col("t"), label_threshold)
    )
    projected = drop_position("features", ROLL_HEIGHT_AXIS, ROLL_WIDTH)
    return swiss_roll.select("id", label.alias("label"), projected.alias("features"))


def point_status(num_features: int) -> Column:
    """Return the first validation error that excludes a point from training, or ``ok``."""
    return (
        when(col("features").isNull(), "no_features")
        .when(array_size("features") != num_features, "wrong_width")
        .when(~all_finite("features"), "not_finite")
        .when(col("label").isNull(), "unlabelled")
        .otherwise(OK)
    )


def validate_feed(feed: DataFrame, datasets: DataFrame, num_features: int) -> DataFrame:
    """Add a validation ``status``; an unknown dataset takes precedence over other errors."""
    known_datasets = datasets.select("dataset_id", lit(True).alias("is_listed"))
    status = when(col("is_listed"), point_status(num_features)).otherwise(
        "unknown_dataset"
    )
    joined = lookup_join(feed, known_datasets, ["dataset_id"], "left")
    return joined.select(*feed.columns, status.alias("status"))


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate by ``id`` and record the number of occurrences in ``copies``."""
    first_values = [first(name).alias(name) for name in df.columns if name != "id"]
    return df.groupBy("id").agg(*first_values, count("*").alias("copies"))


def prepare_training_input(points: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return ``(id, dataset_id, y, features)`` using signed labels and per-dataset feature maps."""
    feature_maps = datasets.select("dataset_id", "feature_map")
    a, b = coordinates("features", range(2))
    feature_map_cases = [
        when(col("feature_map") == name, array(*map_terms(name, a, b), lit(1.0)))
        for name in FEATURE_MAPS
    ]
    return lookup_join(points, feature_maps, ["dataset_id"]).select(
        "id",
        "dataset_id",
        signed(col("label")).alias("y"),
        coalesce(*feature_map_cases).alias("features"),
    )
