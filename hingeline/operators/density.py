"""Each point's mean Gaussian similarity to each class, for tables too large for a Gram matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, rint, try_divide, when

from hingeline.functions.margins import signed
from hingeline.functions.vectors import coordinates, dot
from hingeline.matrices import to_lists, to_matrix
from hingeline.operators.partitioning import lookup_join
from hingeline.operators.raster import Patch, apply_to_patches, grid_position
from hingeline.workspace import checkpoint

# These settings keep each mean's error below 0.00005 plus 2% of its value, for any point layout.
NODES_PER_SIGMA = 10
RADIUS_NODES = 5 * NODES_PER_SIGMA

CLASSES = {"negative": -1, "positive": 1}

_CELL = ["node_x", "node_y"]
_CORNERS = ((0, 0), (0, 1), (1, 0), (1, 1))


def class_densities(points: DataFrame, sigma: float) -> DataFrame:
    """Return ``(id, label, mean_negative, mean_positive)`` for 2D points.

    Each point's mass is distributed over the four corners of its grid cell, and its result is
    interpolated from the same corners (linear binning; Wand, "Fast Computation of Multivariate
    Kernel Estimators", 1994). Unlabelled points are in neither class, and an empty class has a
    null mean.
    """
    x, y = grid_position(sigma / NODES_PER_SIGMA)
    node_x, node_y = rint(x - 0.5), rint(y - 0.5)
    x_weights, y_weights = (
        [1 - fraction, fraction] for fraction in (x - node_x, y - node_y)
    )
    binned_df = points.select(
        "id",
        "label",
        node_x.alias("node_x"),
        node_y.alias("node_y"),
        array(*(x_weights[dx] * y_weights[dy] for dx, dy in _CORNERS)).alias("shares"),
    )

    class_filters = {
        name: signed(col("label")) == sign for name, sign in CLASSES.items()
    }
    corner_weights = coordinates("shares", range(len(_CORNERS)))
    class_masses = [
        array(*(F.sum(when(in_class, w).otherwise(0.0)) for w in corner_weights)).alias(
            name
        )
        for name, in_class in class_filters.items()
    ]
    corner_sums_df = apply_to_patches(
        binned_df.groupBy(*_CELL).agg(*class_masses),
        RADIUS_NODES + 1,
        _blur_corners,
        "node_x double, node_y double, negative array<double>, positive array<double>",
    )

    class_sizes = points.agg(
        *(count_if(in_class) for in_class in class_filters.values())
    ).first()
    means = [
        try_divide(dot("shares", name, len(_CORNERS)), lit(size)).alias(f"mean_{name}")
        for name, size in zip(CLASSES, class_sizes)
    ]
    return lookup_join(binned_df, checkpoint(corner_sums_df), _CELL).select(
        "id", "label", *means
    )


def _blur_corners(cells: pa.Table) -> pa.Table:
    corner_x, corner_y = (
        np.add.outer(cells[axis].to_numpy(), offsets).ravel()
        for axis, offsets in zip(_CELL, zip(*_CORNERS))
    )
    patch = Patch(corner_x, corner_y, NODES_PER_SIGMA, RADIUS_NODES)
    blurred = cells.select(_CELL)
    for name in CLASSES:
        sums = patch.blur(to_matrix(cells[name]).ravel())
        blurred = blurred.append_column(name, to_lists(sums.reshape(-1, len(_CORNERS))))
    return blurred.filter(cells["is_own"])
