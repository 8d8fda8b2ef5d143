"""Jobs that generate synthetic datasets, each sized to match its stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hingeline.functions.vectors import coordinates
from hingeline.sources import generators
from hingeline.sources.tables import read_table


def gen_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate two linearly separable Gaussian clusters."""
    num_rows = read_table(spark, data_dir, "blobs").count()
    return _expand_features_to_columns(generators.blobs(spark, num_rows), 2)


def gen_swiss_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a 3D Swiss roll, including each point's position along the roll."""
    num_rows = read_table(spark, data_dir, "swiss_roll").count()
    return _expand_features_to_columns(generators.swiss_roll(spark, num_rows), 3)


def gen_spiral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a 2D projection of the Swiss roll, with the inner and outer turns as classes."""
    num_rows = read_table(spark, data_dir, "swiss_roll").count()
    return _expand_features_to_columns(generators.spiral(spark, num_rows), 2)


def gen_moons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate two interleaved half circles."""
    num_rows = read_table(spark, data_dir, "moons").count()
    return _expand_features_to_columns(generators.moons(spark, num_rows), 2)


def gen_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate two concentric circles."""
    num_rows = read_table(spark, data_dir, "circles").count()
    return _expand_features_to_columns(generators.circles(spark, num_rows), 2)


def _expand_features_to_columns(points: DataFrame, width: int) -> DataFrame:
    feature_cols = {
        f"x{i}": col
        for i, col in enumerate(coordinates("features", range(width)), start=1)
    }
    return points.withColumns(feature_cols).drop("features")
