"""Reproducible synthetic datasets of any size. Each row is determined by its id and the seed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, cos, pmod, sin, when

from hingeline.functions.randomness import DEFAULT_SEED, normal, uniform
from hingeline.operators.preparation import flatten_roll

# Blob centres fall between -BLOB_CENTRE_BOUND and BLOB_CENTRE_BOUND on every axis.
BLOB_CENTRE_BOUND = 10.0
ROLL_HEIGHT = 21.0


def blobs(
    spark: SparkSession,
    size: int,
    centres: int = 2,
    width: int = 2,
    noise: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate equal-sized Gaussian clusters as ``(id, label, features)``, labelled by cluster."""
    centre = [
        2 * BLOB_CENTRE_BOUND * uniform(col("label"), f"c{axis}", seed)
        - BLOB_CENTRE_BOUND
        for axis in range(1, width + 1)
    ]
    df = spark.range(size).withColumn("label", pmod("id", centres).cast("int"))
    return df.withColumn("features", _with_noise(centre, noise, seed))


def swiss_roll(
    spark: SparkSession, size: int, noise: float = 0.375, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a 3D Swiss roll as ``(id, t, features)``; ``t`` is the position along the roll."""
    key, t = col("id"), col("t")
    coords = [t * cos(t), ROLL_HEIGHT * uniform(key, "height", seed), t * sin(t)]
    df = spark.range(size).withColumn(
        "t", 1.5 * math.pi * (1 + 2 * uniform(key, "t", seed))
    )
    return df.withColumn("features", _with_noise(coords, noise, seed))


def spiral(
    spark: SparkSession, size: int, noise: float = 0.375, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a 2D Swiss roll projection as ``(id, label, features)``; the outer turn is class 1."""
    return flatten_roll(swiss_roll(spark, size, noise, seed))


def moons(
    spark: SparkSession, size: int, noise: float = 0.05, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate two interleaved half circles of ``size // 2`` points each as ``(id, label, features)``."""
    class_size = size // 2
    angle = math.pi * col("step") / max(class_size - 1, 1)
    is_upper = col("label") == 0
    coords = [
        when(is_upper, cos(angle)).otherwise(1 - cos(angle)),
        when(is_upper, sin(angle)).otherwise(0.5 - sin(angle)),
    ]
    return _generate_two_classes(spark, class_size, _with_noise(coords, noise, seed))


def circles(
    spark: SparkSession,
    size: int,
    noise: float = 0.05,
    inner_radius: float = 0.75,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate two circles of ``size // 2`` points each as ``(id, label, features)``; the inner is class 1."""
    class_size = size // 2
    angle = 2 * math.pi * col("step") / max(class_size, 1)
    radius = when(col("label") == 0, 1.0).otherwise(inner_radius)
    coords = [radius * cos(angle), radius * sin(angle)]
    return _generate_two_classes(spark, class_size, _with_noise(coords, noise, seed))


def _generate_two_classes(
    spark: SparkSession, class_size: int, features: Column
) -> DataFrame:
    """Generate ``class_size`` rows per class; ``features`` may use ``step``, the index within a class."""
    label = (col("id") >= class_size).cast("int")
    df = spark.range(2 * class_size).withColumns(
        {"label": label, "step": col("id") - label * class_size}
    )
    return df.select("id", "label", features.alias("features"))


def _with_noise(coords: Sequence[Column], noise: float, seed: int) -> Column:
    normal_samples = (
        normal(col("id"), f"n{axis + 1}", seed) for axis in range(len(coords))
    )
    return array(*(coord + noise * z for coord, z in zip(coords, normal_samples)))
