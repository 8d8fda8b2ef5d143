"""Exact weighted sums of Gaussian kernels: the decision function of a kernel model."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    explode,
    floor,
    get,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from hingeline.functions.kernels import Gaussian
from hingeline.matrices import VALUES_PER_BLOCK, row_products, to_matrix
from hingeline.operators.tiles import Tiles, tile
from hingeline.operators.vector_maps import with_score

# Maximum number of landmark coordinates to broadcast (32 MB).
MAX_BROADCAST_VALUES = 4_000_000
LARGE_TILE_SIDE = 65_536

SMALLEST_DOUBLE = 5e-324
# Sums with an absolute value below this are flushed to 0.
SMALLEST_SCORE = 1e-300
# A term that is exp(45) times smaller than another cannot change their floating-point sum.
_VANISHING_LOG_RATIO = 45.0
_MIN_BLOCK_ROWS = 64
# Each split narrows only one dimension, so pruning is ineffective above this many dimensions.
_MAX_HALVED_WIDTH = 8
_DENSE_BLOCK_ROWS = 256
_MIN_GRID_NODES, _MAX_GRID_NODES = 256, 65_536


def kernel_sums(points: DataFrame, landmarks: DataFrame, kernel: Gaussian) -> DataFrame:
    """Add ``score``: the sum of ``weight`` times the kernel value over all landmarks.

    Distant landmarks are included, so a point far from all of them still gets the correct sign.
    Small landmark sets are broadcast; otherwise, both sides are shuffled into tiles by region.
    """
    landmarks = landmarks.select("features", "weight").filter(col("weight") != 0)
    n_values = landmarks.agg(zeroifnull(F.sum(array_size("features")))).first()[0]
    add_scores = (
        _sums_by_broadcast if n_values <= MAX_BROADCAST_VALUES else _sums_by_region
    )
    return add_scores(points, landmarks, kernel)


def _sums_by_broadcast(
    points: DataFrame, landmarks: DataFrame, kernel: Gaussian
) -> DataFrame:
    table = landmarks.toArrow()
    centres = to_matrix(table["features"])
    weights = table["weight"].to_numpy()
    # Fix the summation order so floating-point results do not depend on landmark storage order.
    order = np.lexsort([weights, *centres.T])
    broadcast_landmarks = points.sparkSession.sparkContext.broadcast(
        (centres[order], weights[order])
    )

    def score_block(features: np.ndarray) -> np.ndarray:
        sums = _pruned_sums(features, *broadcast_landmarks.value, kernel)
        return np.where(np.abs(sums) < SMALLEST_SCORE, 0.0, sums)

    return with_score(points, score_block)


def _sums_by_region(
    points: DataFrame, landmarks: DataFrame, kernel: Gaussian
) -> DataFrame:
    """Score by 2D region, replicating each landmark to the regions where its kernel is non-zero."""
    radius = kernel.reach(SMALLEST_DOUBLE)

    def get_region_index(axis: int, offset: float = 0.0) -> Column:
        return floor((zeroifnull(get("features", axis)) + offset) / (2 * radius))

    region_keys = ["region_0", "region_1"]
    row_points = points.select("id", "features")
    column_points = landmarks.withColumn("id", xxhash64("features", "weight"))
    for axis, key in enumerate(region_keys):
        row_points = row_points.withColumn(key, get_region_index(axis))
        region_range = sequence(
            get_region_index(axis, -radius), get_region_index(axis, radius)
        )
        column_points = column_points.withColumn(key, explode(region_range))

    tiles = tile(row_points, column_points, region_keys, LARGE_TILE_SIDE)
    score = when(F.abs("sum") >= SMALLEST_SCORE, col("sum")).otherwise(0.0)
    joined_df = points.join(tiled_sums(tiles, kernel), "id", "left")
    return joined_df.withColumn("score", score).drop("sum")


def tiled_sums(tiles: Tiles, kernel: Gaussian) -> DataFrame:
    """Multiply the tiled kernel matrix by the column points' ``weight``; return ``(id, sum)``."""

    def compute_partial_sums(rows: pa.Table, columns: pa.Table) -> pa.Table:
        columns = columns.filter(columns["weight_j"].to_numpy() != 0)
        landmarks = to_matrix(columns["features_j"])
        weights = columns["weight_j"].to_numpy()
        sums = _pruned_sums(to_matrix(rows["features_i"]), landmarks, weights, kernel)
        return pa.table({"id": rows["i"], "sum": sums})

    partial_sums_df = tiles.apply(compute_partial_sums, "id bigint, sum double")
    return partial_sums_df.groupBy("id").agg(F.sum("sum").alias("sum"))


def _pruned_sums(
    points: np.ndarray, landmarks: np.ndarray, weights: np.ndarray, kernel: Gaussian
) -> np.ndarray:
    """Compute kernel sums by recursively bisecting the points and pruning negligible landmarks."""
    sums = np.zeros(len(points))
    if not len(points) or not len(landmarks):
        return sums
    # Arithmetic on a tall, narrow matrix is much faster in column-major order.
    landmarks = np.asfortranarray(landmarks)
    box_min = points.min(axis=0)
    box_max = points.max(axis=0)
    with np.errstate(over="ignore"):
        gap_below = box_min - landmarks
        gap_above = landmarks - box_max
        split_axis = np.argmax(box_max - box_min)
        min_sq_dists = np.square(np.maximum(np.maximum(gap_below, gap_above), 0)).sum(
            axis=1
        )
        max_sq_dists = np.square(np.minimum(gap_below, gap_above)).sum(axis=1)
        log_weights = np.log(np.abs(weights))
        log_lower_bound = (log_weights - kernel.gamma * max_sq_dists).max()
        is_significant = (
            log_weights - kernel.gamma * min_sq_dists
            >= log_lower_bound - _VANISHING_LOG_RATIO
        )
    landmarks = landmarks.T.compress(is_significant, axis=1).T
    weights = weights[is_significant]

    if (grid_sums := _sums_over_grid(points, landmarks, weights, kernel)) is not None:
        return grid_sums
    if points.shape[1] > _MAX_HALVED_WIDTH:
        return _dense_sums(points, landmarks, weights, kernel)
    if (
        len(points) <= _MIN_BLOCK_ROWS
        or len(points) * len(landmarks) <= VALUES_PER_BLOCK
    ):
        block_size = VALUES_PER_BLOCK // len(points)
        for start in range(0, len(landmarks), block_size):
            block = slice(start, start + block_size)
            sums += row_products(
                kernel.matrix(points, landmarks[block]), weights[block]
            )
        return sums
    for indices in np.array_split(np.argsort(points[:, split_axis]), 2):
        sums[indices] = _pruned_sums(points[indices], landmarks, weights, kernel)
    return sums


def _dense_sums(
    points: np.ndarray, landmarks: np.ndarray, weights: np.ndarray, kernel: Gaussian
) -> np.ndarray:
    """Compute kernel sums over all point-landmark pairs, preprocessing each landmark block once."""
    sums = np.zeros(len(points))
    block_size = VALUES_PER_BLOCK // _DENSE_BLOCK_ROWS
    for start in range(0, len(landmarks), block_size):
        block = slice(start, start + block_size)
        kernel_fn = kernel.against(landmarks[block])
        for row_start in range(0, len(points), _DENSE_BLOCK_ROWS):
            rows = slice(row_start, row_start + _DENSE_BLOCK_ROWS)
            sums[rows] += row_products(kernel_fn(points[rows]), weights[block])
    return sums


def _sums_over_grid(
    points: np.ndarray, landmarks: np.ndarray, weights: np.ndarray, kernel: Gaussian
) -> np.ndarray | None:
    """Compute kernel sums if many landmarks lie on a small 2D grid; otherwise return None.

    The Gaussian kernel is separable, so each point needs one exponential per grid line rather than
    one per landmark.
    """
    if (
        landmarks.shape[1] != 2
        or not _MIN_GRID_NODES < len(landmarks) <= _MAX_GRID_NODES
    ):
        return None
    (xs, x_idx), (ys, y_idx) = (
        np.unique(coords, return_inverse=True) for coords in landmarks.T
    )
    if len(xs) * len(ys) > _MAX_GRID_NODES:
        return None
    weight_grid = np.bincount(
        x_idx * len(ys) + y_idx, weights, len(xs) * len(ys)
    ).reshape(len(xs), -1)
    x_sums = kernel.matrix(points[:, :1], xs[:, None]) @ weight_grid
    return np.einsum("ij,ij->i", x_sums, kernel.matrix(points[:, 1:], ys[:, None]))
