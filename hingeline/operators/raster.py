"""Gaussian kernel sums over all pairs of 2D points, in linear time.

Spark first aggregates the points onto a grid much finer than the kernel bandwidth. On that grid, a
sum over all points is a Gaussian blur, which extends only a few bandwidths. The grid is therefore
partitioned into square patches, each with a halo of nodes from adjacent patches, and each patch is
processed independently. Patch size is bounded regardless of the density or spread of the points.

Grid coordinates are integers stored as doubles, so that outliers cannot overflow them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    greatest,
    least,
    lit,
    rint,
)

from hingeline.functions.kernels import Gaussian
from hingeline.functions.vectors import coordinates
from hingeline.operators.partitioning import repartition_for_compute

PATCH_NODES = 128

_AXES = ("node_x", "node_y")
GRID_EXTENT = 1e300


def grid_position(spacing: float) -> list[Column]:
    """Return a point's two coordinates in units of the grid spacing, clamped to the grid extent."""
    return [
        least(greatest(x / spacing, lit(-GRID_EXTENT)), lit(GRID_EXTENT))
        for x in coordinates("features", range(2))
    ]


def apply_to_patches(
    nodes: DataFrame, halo_width: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each patch of ``(node_x, node_y, ...)`` rows, including its halo nodes.

    ``is_own`` distinguishes a patch's own rows from halo rows. Exactly one patch owns each row.
    """
    is_own = lit(True)
    for axis in _AXES:
        lower_patch, owner_patch, upper_patch = (
            rint((col(axis) + offset) / PATCH_NODES) + 0.0
            for offset in (-halo_width, 0, halo_width)
        )
        patches = array_distinct(array(lower_patch, owner_patch, upper_patch))
        nodes = nodes.withColumn(f"patch_{axis}", explode(patches))
        is_own &= col(f"patch_{axis}") == owner_patch
    patch_keys = [f"patch_{axis}" for axis in _AXES]
    replicated = repartition_for_compute(nodes.withColumn("is_own", is_own), patch_keys)
    return replicated.groupBy(*patch_keys).applyInArrow(func, schema)


class Patch:
    """A separable Gaussian blur over the occupied grid lines of one patch.

    ``nodes_per_sigma`` sets the bandwidth; the kernel is truncated at ``radius`` nodes per axis.
    """

    def __init__(
        self, node_x: np.ndarray, node_y: np.ndarray, nodes_per_sigma: int, radius: int
    ):
        (lines_x, row_index), (lines_y, column_index) = (
            np.unique(axis, return_inverse=True) for axis in (node_x, node_y)
        )
        self._shape = len(lines_x), len(lines_y)
        self._places = row_index * len(lines_y) + column_index
        kernel = Gaussian(nodes_per_sigma)
        cutoff = np.exp(-kernel.gamma * radius**2)
        blur_matrices = (
            kernel.matrix(lines[:, None], lines[:, None])
            for lines in (lines_x, lines_y)
        )
        self._blur_x, self._blur_y = (
            np.where(blur > cutoff, blur, 0.0) for blur in blur_matrices
        )

    def blur(self, weights: np.ndarray) -> np.ndarray:
        """Return the kernel-weighted sum of all ``weights`` at each row of the patch."""
        image = np.bincount(self._places, weights, np.prod(self._shape)).reshape(
            self._shape
        )
        return (self._blur_x @ image @ self._blur_y).ravel()[self._places]
