"""Compute the non-negligible entries of a Gaussian Gram matrix without comparing all pairs.

These entries belong to points within a known radius of each other. Points are bucketed into grid
cells along the most selective dimensions, and only points that share a cell are compared. A point
within the radius of its cell's upper boundary is replicated to the next cell, so no pair is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    xxhash64,
)

from hingeline.functions.kernels import Gaussian
from hingeline.operators.partitioning import join_aggregate
from hingeline.operators.tiles import tile_square_matrix
from hingeline.workspace import checkpoint

# Wider cells mean less replication (one point in eight, per dimension) but more points per cell.
CELL_SIZE_IN_RADII = 8
MAX_GRID_DIMENSIONS = 16
# Dimensions are added until the expected random cell collisions per point fall to this value.
TARGET_RANDOM_COLLISIONS = 0.1
# A dimension with a higher collision rate than this costs more in replication than it saves.
MAX_USEFUL_COLLISION_RATE = 0.75


def compute_sparse_gram(
    points: DataFrame, kernel: Gaussian, threshold: float
) -> DataFrame:
    """Return ``(i, j, k)`` for exactly the pairs with ``i < j`` and ``k >= threshold``."""
    radius = kernel.reach(threshold * (1 - 1e-9))
    cell_size = CELL_SIZE_IN_RADII * radius

    replicated = points.select(
        "id", "features", lit(0).alias("cell"), lit(0).alias("crossed")
    )
    for dimension in _select_grid_dimensions(points, cell_size):
        x = get("features", dimension)
        cell_indices = sequence(floor(x / cell_size), floor((x + radius) / cell_size))
        replicated = replicated.select(
            "*", posexplode(cell_indices).alias("step", "index")
        ).select(
            "id",
            "features",
            xxhash64("cell", "index").alias("cell"),
            (2 * col("crossed") + col("step")).alias("crossed"),
        )

    shared_cells = replicated.groupBy("cell").count().filter(col("count") > 1)
    candidates = checkpoint(join_aggregate(replicated, shared_cells, ["cell"], "semi"))

    # Avoid duplicates: points replicated across the same boundary already pair in the lower cell.
    is_first_shared_cell = col("crossed_i").bitwiseAND(col("crossed_j")) == 0
    k = kernel(col("features_i"), col("features_j"))
    return (
        tile_square_matrix(candidates, ["cell"])
        .triangle()
        .filter((col("i") != col("j")) & is_first_shared_cell)
        .select(least("i", "j").alias("i"), greatest("i", "j").alias("j"), k.alias("k"))
        .filter(col("k") >= threshold)
    )


def _select_grid_dimensions(points: DataFrame, cell_size: float) -> list[int]:
    """Return the dimensions in which two points are least likely to share a cell."""
    count = col("count").cast("double")
    collision_rates = (
        points.select(posexplode("features").alias("pos", "value"))
        .groupBy("pos", floor(col("value") / cell_size))
        .count()
        .groupBy("pos")
        .agg(
            F.sum(count).alias("n"),
            (F.sum(count * count) / F.sum(count) ** 2).alias("rate"),
        )
        .filter(col("rate") <= MAX_USEFUL_COLLISION_RATE)
        .orderBy("rate", "pos")
    )
    dimensions, combined_rate = [], 1.0
    for dimension, n, rate in collision_rates.take(MAX_GRID_DIMENSIONS):
        if n * combined_rate <= TARGET_RANDOM_COLLISIONS:
            break
        dimensions.append(dimension)
        combined_rate *= rate
    return dimensions
