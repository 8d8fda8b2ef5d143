"""Partition each group's kernel matrix into tiles of bounded size.

A matrix has one entry per pair of row and column points, so a large group must be split across
tasks. Each side is hashed into blocks, and a point is replicated to every tile in its block row or
block column. Pairing is then an ordinary equi-join or cogroup on the tile key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, greatest, lit

from hingeline.operators.partitioning import (
    explode_shards,
    lookup_join,
    hash_shard,
    shard_count,
    repartition_for_compute,
)
from hingeline.workspace import checkpoint

TILE_SIDE = 512

_BLOCKS = ("_block_i", "_block_j")


@dataclass(frozen=True)
class Tiles:
    """The row points and the column points of a matrix, partitioned by tile.

    ``id`` is renamed to ``i`` or ``j``, and other non-key columns get the suffix ``_i`` or ``_j``.
    """

    rows: DataFrame
    columns: DataFrame
    tile: list[str]

    @classmethod
    def of(cls, rows: DataFrame, columns: DataFrame, keys: Sequence[str]) -> Tiles:
        """Build tiles from points that already have block count columns."""
        replicated = _replicate_to_tiles(rows, keys, "i", "j"), _replicate_to_tiles(
            columns, keys, "j", "i"
        )
        return cls(*replicated, [*keys, *_BLOCKS])

    def upper(self) -> Tiles:
        """Return the tiles on and above the diagonal, which suffice for a symmetric matrix."""
        is_upper = col("_block_i") <= col("_block_j")
        return Tiles(
            self.rows.filter(is_upper), self.columns.filter(is_upper), self.tile
        )

    def entries(self) -> DataFrame:
        """Return one row per matrix entry, for kernels that are column expressions."""
        return self.rows.hint("merge").join(self.columns, self.tile).drop(*_BLOCKS)

    def triangle(self) -> DataFrame:
        """Return one row per unordered pair of a symmetric matrix; ``i <= j`` is not guaranteed."""
        upper = self.upper()
        is_canonical_pair = (col("_block_i") < col("_block_j")) | (col("i") <= col("j"))
        return (
            upper.rows.hint("merge")
            .join(upper.columns, self.tile)
            .filter(is_canonical_pair)
            .drop(*_BLOCKS)
        )

    def apply(
        self, func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Call ``func(rows, columns)`` once per tile; either side may be empty."""
        cogrouped = self.rows.groupBy(*self.tile).cogroup(
            self.columns.groupBy(*self.tile)
        )
        return cogrouped.applyInArrow(func, schema)


def tile(
    rows: DataFrame,
    columns: DataFrame,
    keys: Sequence[str] = (),
    side: int | None = None,
) -> Tiles:
    """Tile one matrix per group of ``keys``, or a single global matrix if ``keys`` is empty."""
    return Tiles.of(*_with_block_counts([rows, columns], keys, side), keys)


def tile_square_matrix(
    points: DataFrame, keys: Sequence[str] = (), side: int | None = None
) -> Tiles:
    """Tile the square matrix that has ``points`` as both its rows and its columns."""
    with_counts = with_square_block_counts(points, keys, side)
    return Tiles.of(with_counts, with_counts, keys)


def with_square_block_counts(
    points: DataFrame, keys: Sequence[str], side: int | None = None
) -> DataFrame:
    """Add block counts, computed once, for points used as both sides of ``Tiles.of``."""
    return _with_block_counts([points], keys, side)[0]


def _with_block_counts(
    dfs: Sequence[DataFrame], keys: Sequence[str], side: int | None
) -> list[DataFrame]:
    """Add per-group block counts of the first (``_blocks_i``) and last (``_blocks_j``) input."""
    tagged = (
        points.select(*keys, lit(n).alias("_side")) for n, points in enumerate(dfs)
    )
    count_exprs = {
        name: shard_count(count_if(col("_side") == n), side or TILE_SIDE).alias(name)
        for name, n in (("_blocks_i", 0), ("_blocks_j", len(dfs) - 1))
    }
    block_counts = (
        reduce(DataFrame.union, tagged).groupBy(*keys).agg(*count_exprs.values())
    )
    defaults = dict.fromkeys(count_exprs, 1) if keys else block_counts.first().asDict()
    if (
        keys
        and not (
            large_groups := checkpoint(block_counts.filter(greatest(*count_exprs) > 1))
        ).isEmpty()
    ):
        return [
            lookup_join(points, large_groups, keys, "left").fillna(defaults)
            for points in dfs
        ]
    return [
        points.withColumns({name: lit(n) for name, n in defaults.items()})
        for points in dfs
    ]


def _replicate_to_tiles(
    points: DataFrame, keys: Sequence[str], axis: str, other_axis: str
) -> DataFrame:
    value_columns = [
        name for name in points.columns if name not in (*keys, "_blocks_i", "_blocks_j")
    ]
    replicated = points.select(
        # Both sides may come from one table; aliasing avoids ambiguous key columns in a self-join.
        *(col(key).alias(key) for key in keys),
        *(
            col(name).alias(axis if name == "id" else f"{name}_{axis}")
            for name in value_columns
        ),
        hash_shard("id", col(f"_blocks_{axis}")).alias(f"_block_{axis}"),
        explode_shards(col(f"_blocks_{other_axis}")).alias(f"_block_{other_axis}"),
    )
    return repartition_for_compute(replicated, [*keys, *_BLOCKS])
