"""Exact descent on the Gaussian Gram matrix, one model per group, using every point as a landmark.

A group whose Gram matrix fits in a single task is trained in that task. For larger groups the
matrix is never materialised: each matrix-vector product is computed in tiles across the cluster.
This is exact but takes quadratic time. For a single large dataset, ``screened_descent`` needs far
fewer products, and for 2D data ``raster_descent`` runs in linear time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from hingeline.functions.kernels import Gaussian
from hingeline.matrices import to_matrix
from hingeline.operators.kernel_sums import tiled_sums
from hingeline.operators.partitioning import (
    lookup_join,
    split_by_group_size,
    repartition_for_compute,
)
from hingeline.operators.tiles import Tiles, with_square_block_counts
from hingeline.training.descent import DescentConfig
from hingeline.workspace import Store, scratch_tables, write_and_reread

# The Gram matrix of this many points is 128 MB.
MAX_POINTS_IN_TASK = 4096


def fit_gram_per_group(
    points: DataFrame, key: str, kernel: Gaussian, descent: DescentConfig
) -> DataFrame:
    """Fit one kernel model per group and return ``(id, key, y, weight, score)`` for each point.

    ``weight`` is the point's landmark weight and ``score`` is its decision value. ``points`` must
    have a ``y`` column: -1 or +1 for training points, or 0 for points used only as landmarks.
    """
    points = points.select("id", key, "y", "features")
    small_groups, large_groups = split_by_group_size(points, [key], MAX_POINTS_IN_TASK)
    fitted = _fit_in_tasks(small_groups, key, kernel, descent)
    if large_groups is None:
        return fitted
    with scratch_tables(points.sparkSession) as store:
        *_, final_state = _iter_tiled_steps(large_groups, key, kernel, descent, store)
        return fitted.unionByName(write_and_reread(final_state.select(*fitted.columns)))


def _fit_in_tasks(
    points: DataFrame, key: str, kernel: Gaussian, descent: DescentConfig
) -> DataFrame:
    def fit_group(rows: pa.Table) -> pa.Table:
        features = to_matrix(rows["features"])
        y = rows["y"].to_numpy().astype(float)
        gram = kernel.matrix(features, features)
        weights = np.zeros(len(y))
        n = np.count_nonzero(y)
        for _ in range(descent.iterations if n else 0):
            weights = descent.step(weights, gram @ (y * (y * (gram @ weights) < 1)), n)
        fitted = rows.drop_columns("features").append_column("weight", [weights])
        return fitted.append_column("score", [gram @ weights])

    schema = f"{points.drop('features').schema.toDDL()}, weight double, score double"
    return (
        repartition_for_compute(points, [key])
        .groupBy(key)
        .applyInArrow(fit_group, schema)
    )


def _iter_tiled_steps(
    points: DataFrame, key: str, kernel: Gaussian, descent: DescentConfig, store: Store
) -> Iterator[DataFrame]:
    """Yield the points with their ``weight`` and ``score``, initially and after each step."""

    def multiply_by_gram(state: DataFrame, vector: Column) -> DataFrame:
        """Add a ``sum`` column holding the product of the Gram matrix and ``vector``."""
        tiles = Tiles.of(
            state, state.withColumn("weight", vector.cast("double")), [key]
        )
        return store(state.drop("sum").join(tiled_sums(tiles, kernel), "id"))

    y, n, weight, product = (col(name) for name in ("y", "n", "weight", "sum"))
    train_counts = points.groupBy(key).agg(count_if(y != 0).alias("n"))
    with_counts = lookup_join(
        with_square_block_counts(points, [key], MAX_POINTS_IN_TASK // 2),
        train_counts,
        [key],
    )
    scored = store(with_counts.withColumns({"weight": lit(0.0), "sum": lit(0.0)}))
    yield scored.withColumnRenamed("sum", "score")
    for _ in range(descent.iterations):
        with_neg_grad = multiply_by_gram(scored, when(y * product < 1, y).otherwise(0))
        updated_weight = when(n > 0, descent.step(weight, product, n)).otherwise(weight)
        scored = multiply_by_gram(
            with_neg_grad.withColumn("weight", updated_weight), weight
        )
        yield scored.withColumnRenamed("sum", "score")
