"""Dense kernel matrices and metrics computed over their entries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from hingeline.functions.kernels import ColumnKernel, Gaussian, Kernel
from hingeline.functions.margins import signed
from hingeline.functions.vectors import squared_distance
from hingeline.matrices import to_matrix
from hingeline.operators.partitioning import repartition_for_compute, with_shards
from hingeline.operators.tiles import TILE_SIDE, Tiles, tile, tile_square_matrix

# A kernel row has one value per landmark, so this caps the row size at 512 KiB.
MAX_LANDMARKS = 65_536


def kernel_matrices(
    row_points: DataFrame,
    column_points: DataFrame,
    kernels: Mapping[str, ColumnKernel],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Evaluate each kernel on all pairs of row and column points within each group.

    A kernel is any function that maps two vector columns to a numeric column.

    Returns a DataFrame with columns ``(*keys, i, j, *kernels)``.
    """
    return _evaluate_kernels(tile(row_points, column_points, keys), kernels, keys)


def gram_matrix(
    points: DataFrame, kernel: ColumnKernel, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the full Gram matrix of each group as ``(*keys, i, j, k)`` rows."""
    return _evaluate_kernels(tile_square_matrix(points, keys), {"k": kernel}, keys)


def gram_triangle(points: DataFrame, kernel: Kernel) -> DataFrame:
    """Compute the upper triangle of a single Gram matrix over all points.

    Each tile is computed as a matrix product, which is faster than element-wise evaluation for
    high-dimensional vectors. Large tiles limit how often each vector is replicated in the shuffle.
    Their entries are emitted in runs of the same ``i`` with ascending ``j``, so the id columns
    compress well on disk.

    Returns a DataFrame with columns ``(i, j, k)``, where ``i <= j``.
    """

    def compute_tile_entries(row_points: pa.Table, column_points: pa.Table) -> pa.Table:
        i = row_points["i"].to_numpy()
        j = column_points["j"].to_numpy()
        k = np.empty((len(i), len(j)))
        if k.size:
            k = kernel.matrix(
                to_matrix(row_points["features_i"]),
                to_matrix(column_points["features_j"]),
            )
        is_off_diagonal = not np.isin(i[:1], j).any()
        transposed_entries = (
            [_upper_triangle_entries(j, i, k.T)] if is_off_diagonal else []
        )
        return pa.concat_tables([_upper_triangle_entries(i, j, k), *transposed_entries])

    tiles = tile_square_matrix(
        points.select("id", "features"), side=4 * TILE_SIDE
    ).upper()
    return tiles.apply(compute_tile_entries, "i bigint, j bigint, k double")


def gram_rows(points: DataFrame, kernel: ColumnKernel, key: str) -> DataFrame:
    """Replace ``features`` with the point's row of its group's Gram matrix, columns ordered by id.

    A group's landmark array has the same length as each of its output rows, so the same size limit
    covers both. Large groups are split into shards, and the array is replicated to each shard.
    Groups with more than ``MAX_LANDMARKS`` points raise an error; use ``gram_matrix`` for groups
    of any size.
    """
    join_keys = [key, "shard"]
    size_check = assert_true(
        col("shard") < MAX_LANDMARKS // TILE_SIDE, "a group has too many points"
    )
    sharded_df = with_shards(points, [key], TILE_SIDE).filter(size_check.isNull())
    sorted_features = sort_array(collect_list(struct("id", "features")))["features"]
    landmarks_df = (
        sharded_df.groupBy(key)
        .agg(sorted_features.alias("landmarks"), collect_set("shard").alias("shards"))
        .select(key, explode("shards").alias("shard"), "landmarks")
    )
    kernel_row = transform(
        "landmarks", lambda landmark: kernel(col("features"), landmark)
    )
    joined_df = (
        repartition_for_compute(sharded_df, join_keys)
        .hint("merge")
        .join(landmarks_df, join_keys)
    )
    return joined_df.withColumn("features", kernel_row).select(*points.columns)


def alignments(
    points: DataFrame, key: str, sigmas: Sequence[float], width: int | None = None
) -> DataFrame:
    """Compute the Gaussian kernel-target alignment for each group and sigma.

    The alignment is the cosine similarity between the Gram matrix and the outer product of the
    signed labels (Cristianini et al., "On Kernel-Target Alignment", 2001). All sigmas are evaluated
    in a single pass over the upper triangle, without materializing the matrix.

    Returns a DataFrame with columns ``(key, sigma, n, alignment)``.
    """
    is_diagonal = col("i") == col("j")
    entries_df = (
        tile_square_matrix(points.withColumn("y", signed(col("label"))), [key])
        .triangle()
        .select(
            key,
            when(is_diagonal, 1).otherwise(2).alias("copies"),
            (col("y_i") * col("y_j")).alias("agreement"),
            squared_distance("features_i", "features_j", width).alias("squared"),
        )
    )
    weight = col("copies")
    n = count_if(weight == 1)
    alignment_structs = []
    for sigma in sigmas:
        k = Gaussian(sigma).of_squared_distance(col("squared"))
        alignment = F.sum(weight * col("agreement") * k) / (
            n * sqrt(F.sum(weight * k * k))
        )
        alignment_structs.append(
            struct(
                lit(float(sigma)).alias("sigma"),
                n.alias("n"),
                alignment.alias("alignment"),
            )
        )
    aggregated_df = entries_df.groupBy(key).agg(
        array(*alignment_structs).alias("results")
    )
    return aggregated_df.select(key, inline("results"))


def _evaluate_kernels(
    tiles: Tiles, kernels: Mapping[str, ColumnKernel], keys: Sequence[str]
) -> DataFrame:
    feature_cols = col("features_i"), col("features_j")
    kernel_cols = [
        kernel(*feature_cols).alias(name) for name, kernel in kernels.items()
    ]
    return tiles.entries().select(*keys, "i", "j", *kernel_cols)


def _upper_triangle_entries(i: np.ndarray, j: np.ndarray, k: np.ndarray) -> pa.Table:
    """Return the entries of ``k`` where ``i <= j``, sorted by row id ``i`` and column id ``j``."""
    row_order = np.argsort(i)
    col_order = np.argsort(j)
    row_idx, col_idx = np.nonzero(np.less_equal.outer(i[row_order], j[col_order]))
    row_idx = row_order[row_idx]
    col_idx = col_order[col_idx]
    return pa.table({"i": i[row_idx], "j": j[col_idx], "k": k[row_idx, col_idx]})
