"""Exact k-nearest-neighbour search for 2D points.

1. Points are sorted along a Z-order curve. The distance to the k-th nearest point within a window
   on the curve gives a search radius that is guaranteed to contain the true neighbours.
2. Each point searches that radius on a grid with a similar cell size, so both points in dense
   regions and outliers produce few candidates.
3. A location with more than k points needs no search, and only its lowest ids can be neighbours
   of any point, so the remaining duplicates are dropped before the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    conv,
    count,
    explode,
    floor,
    lit,
    log,
    nanvl,
    posexplode,
    rint,
    sequence,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from hingeline.functions.vectors import coordinates
from hingeline.operators import partitioning
from hingeline.operators.ordering import top_n_per_key
from hingeline.workspace import checkpoint

# Points checked in each direction along the curve to bound the radius, per requested neighbour.
COMPANIONS_PER_NEIGHBOUR = 4
# Ratio between the cell sizes of consecutive grid levels.
GRID_RATIO = 4.0

# A cell is at least as wide as the radius, so a search spans at most three cells per axis.
_MAX_CELLS_IN_REACH = 9
_PLACE = ["x", "y"]
_WORD = 2**31


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Return each point's k nearest neighbours as ``(i, place, j, squared_distance)``.

    The point itself is excluded, and ties are broken by lower id.
    """
    x, y = coordinates("features", range(2))
    point_coords = points.select("id", x.alias("x"), y.alias("y"))
    has_k_duplicates = count("*").over(Window.partitionBy(*_PLACE)) > k
    capped = top_n_per_key(point_coords, _PLACE, ["id"], k + 1).withColumn(
        "is_crowded", has_k_duplicates
    )
    sites = checkpoint(_with_search_bounds(capped.drop("place"), k))

    top_candidates = top_n_per_key(
        _candidates(sites), ["i"], ["squared_distance", "j"], k
    )
    neighbours = top_candidates.unionByName(
        _colocated_neighbours(point_coords, sites, k)
    )
    return neighbours.select("i", "place", "j", "squared_distance")


def _with_search_bounds(sites: DataFrame, k: int) -> DataFrame:
    """Add ``bound``, an upper bound on the squared distance to each site's k-th neighbour."""
    max_offset = COMPANIONS_PER_NEIGHBOUR * k

    def add_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x = y = np.empty(0)
        for batch in batches:
            x = np.append(x[-max_offset:], batch["x"].to_numpy())
            y = np.append(y[-max_offset:], batch["y"].to_numpy())
            sq_dists = np.full((2 * max_offset, len(x)), np.inf)
            for offset in range(1, max_offset + 1):
                with np.errstate(over="ignore"):
                    pair_sq_dists = np.square(x[offset:] - x[:-offset]) + np.square(
                        y[offset:] - y[:-offset]
                    )
                sq_dists[offset - 1, offset:] = sq_dists[-offset, :-offset] = (
                    pair_sq_dists
                )
            bound = np.partition(sq_dists, k - 1, axis=0)[k - 1]
            yield batch.append_column("bound", pa.array(bound[len(x) - len(batch) :]))

    z_ordered = (
        sites.withColumn("curve", _z_order(col("x"), col("y")))
        .repartitionByRange("curve", *_PLACE)
        .sortWithinPartitions("curve", *_PLACE)
        .drop("curve")
    )
    return z_ordered.mapInArrow(add_bounds, f"{sites.schema.toDDL()}, bound double")


def _z_order(x: Column, y: Column) -> Column:
    """Build a sort key that interleaves the bits of x and y, from 2**40 down to 2**-52."""

    def spread_bits(value: Column, unit: float) -> Column:
        bits = floor(value / unit % _WORD).bitwiseAND(_WORD - 1)
        # Parsing binary digits as base 4 inserts a zero between adjacent bits.
        return conv(F.bin(bits), 4, 10).cast("long")

    units = (2.0**-52 * _WORD**word for word in (2, 1, 0))
    return struct(*(2 * spread_bits(x, unit) + spread_bits(y, unit) for unit in units))


def _candidates(sites: DataFrame) -> DataFrame:
    """Return ``(i, j, squared_distance)`` for every site j within the bound of query site i."""
    # The tolerance covers rounding in the square root and squared distances that underflow.
    radius = sqrt("bound") * (1 + 1e-9) + 1e-150
    cell_size = F.pow(GRID_RATIO, rint(log(GRID_RATIO, radius) + 0.5))
    queries = sites.filter(~col("is_crowded")).withColumns(
        {"radius": radius, "side": cell_size}
    )

    # Coarse grids serve few queries, and one of their cells can hold most sites. Their probes are
    # broadcast, so sites are shuffled only for the two or three most used grids. The collect is
    # small: cell sizes are powers of the ratio, and a double can represent only about a thousand.
    grid_counts = sorted(
        queries.groupBy("side").count().collect(), key=lambda row: row["count"]
    )
    cumulative_probes = (
        np.cumsum([row["count"] for row in grid_counts]) * _MAX_CELLS_IN_REACH
    )
    num_broadcast_grids = int(
        (cumulative_probes <= partitioning.MAX_BROADCAST_ROWS).sum()
    )
    cell_sizes = [row.side for row in grid_counts]
    return _find_candidates(
        queries, sites, cell_sizes[:num_broadcast_grids], "broadcast"
    ).union(
        _find_candidates(
            queries, sites, cell_sizes[num_broadcast_grids:], "shuffle_hash"
        )
    )


def _find_candidates(
    queries: DataFrame, sites: DataFrame, cell_sizes: list[float], join_hint: str
) -> DataFrame:
    """Find candidate neighbours for the query sites whose grid cell size is in ``cell_sizes``."""
    cell_size, radius = col("side"), col("radius")

    def to_cell_index(value: Column) -> Column:
        # An infinite radius gives an infinite cell size, so everything maps to a single cell.
        return floor(nanvl(value / cell_size, lit(0.0)))

    def explode_cells_in_radius(axis: str) -> Column:
        return explode(
            sequence(
                to_cell_index(col(axis) - radius), to_cell_index(col(axis) + radius)
            )
        )

    probes = (
        queries.filter(cell_size.isin(cell_sizes))
        .withColumn("cell_x", explode_cells_in_radius("x"))
        .withColumn("cell_y", explode_cells_in_radius("y"))
        .select(
            xxhash64(cell_size, "cell_x", "cell_y").alias("cell"),
            "id",
            "x",
            "y",
            "bound",
        )
    )
    grid_index = sites.withColumn(
        "side", explode(lit(cell_sizes).cast("array<double>"))
    ).select(
        xxhash64(cell_size, to_cell_index(col("x")), to_cell_index(col("y"))).alias(
            "cell"
        ),
        col("id").alias("j"),
        col("x").alias("x_j"),
        col("y").alias("y_j"),
    )
    dx = col("x") - col("x_j")
    dy = col("y") - col("y_j")
    return (
        grid_index.join(probes.hint(join_hint), "cell")
        .withColumn("squared_distance", dx * dx + dy * dy)
        .filter((col("squared_distance") <= col("bound")) & (col("id") != col("j")))
        .select(col("id").alias("i"), "j", "squared_distance")
    )


def _colocated_neighbours(
    point_coords: DataFrame, sites: DataFrame, k: int
) -> DataFrame:
    """Return the k lowest other ids as neighbours where more than k points share a location."""
    lowest_ids = sort_array(collect_list("id")).alias("lowest_ids")
    ids_by_location = sites.filter("is_crowded").groupBy(*_PLACE).agg(lowest_ids)
    neighbour_ids = F.slice(array_remove("lowest_ids", col("id")), 1, k)
    return (
        partitioning.lookup_join(point_coords, ids_by_location, _PLACE)
        .select(col("id").alias("i"), posexplode(neighbour_ids).alias("place", "j"))
        .withColumns({"place": col("place") + 1, "squared_distance": lit(0.0)})
    )
