"""Summary statistics for profiling a table of points before training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    posexplode,
    stddev_pop,
    when,
)

from hingeline.functions.vectors import coordinates
from hingeline.operators.partitioning import lookup_join
from hingeline.operators.splitting import is_training
from hingeline.workspace import checkpoint

# Points with an absolute coordinate above this are excluded from scatter plots.
PLOT_EXTENT = 1e9


def profile_shapes(feed: DataFrame, key: str) -> DataFrame:
    """Return point counts, training counts and min/max vector size per key, ignoring duplicates."""
    points = feed.select("id", key, array_size("features").alias("width")).distinct()
    return points.groupBy(key).agg(
        count("*").alias("n_points"),
        count_if(is_training()).alias("n_train"),
        count_if(col("width").isNull()).alias("n_no_features"),
        F.min("width").alias("min_width"),
        F.max("width").alias("max_width"),
    )


def class_shares(points: DataFrame, key: str) -> DataFrame:
    """Return the class distribution per key as ``(key, label, n, share)``."""
    class_counts = points.groupBy(key, "label").agg(count("*").alias("n"))
    return class_counts.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy(key))
    )


def scatter_grid(points: DataFrame, cell_size: float) -> DataFrame:
    """Bin points into square cells for plotting at scale, as ``(label, cell_x, cell_y, n)``."""
    x, y = coordinates("features", range(2))
    return (
        points.filter(greatest(F.abs(x), F.abs(y)) <= PLOT_EXTENT)
        .groupBy(
            "label",
            floor(x / cell_size).alias("cell_x"),
            floor(y / cell_size).alias("cell_y"),
        )
        .agg(count("*").alias("n"))
    )


def position_statistics(points: DataFrame) -> DataFrame:
    """Return ``(pos, n, mean, deviation)`` for each feature of a batch or streaming DataFrame.

    ``deviation`` is the population standard deviation. A constant feature gets its exact value as
    the mean and exactly 0 as the deviation, avoiding floating-point summation error.
    """
    is_constant = F.min("value") == F.max("value")
    values = points.select(posexplode("features").alias("pos", "value"))
    return values.groupBy("pos").agg(
        count("value").alias("n"),
        when(is_constant, F.min("value")).otherwise(avg("value")).alias("mean"),
        when(is_constant, 0.0).otherwise(stddev_pop("value")).alias("deviation"),
    )


def with_centroids(
    points: DataFrame, keys: Sequence[str], num_features: int
) -> DataFrame:
    """Add ``centroid``, the element-wise mean of the feature vectors grouped by ``keys``."""
    means = array(*(avg(x) for x in coordinates("features", range(num_features))))
    centroids = checkpoint(points.groupBy(*keys).agg(means.alias("centroid")))
    return lookup_join(points, centroids, keys)
