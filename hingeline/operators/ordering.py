"""Ordered operations per key: top-N rows, row numbers and running aggregates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    spark_partition_id,
    zeroifnull,
)

from hingeline.operators.partitioning import task_count
from hingeline.workspace import checkpoint

Order = Sequence[Column | str]


class RunningAggregate(NamedTuple):
    """An associative aggregate and a function to merge it with a nullable preceding value."""

    aggregate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]


SUM = RunningAggregate(F.sum, lambda value, preceding: value + zeroifnull(preceding))
MAX = RunningAggregate(F.max, greatest)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``place``.

    Spark also applies limits of up to 1,000 before the shuffle, so a hot key shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``version_columns``."""
    return top_n_per_key(df, keys, [desc(name) for name in version_columns], 1).drop(
        "place"
    )


def running(
    df: DataFrame,
    key: str,
    order_by: Order,
    columns: Sequence[str],
    agg: RunningAggregate = SUM,
) -> DataFrame:
    """Add ``running_<c>``, including the current row, and ``total_<c>`` per key for each column.

    A plain window would sort a hot key in one task. Instead, the rows are evenly range-partitioned,
    each partition is aggregated separately, and results are merged for keys that span partitions.
    """
    num_partitions = task_count(df)
    partitioned = df.repartitionByRange(num_partitions, key, *order_by)
    # Range bounds are sampled, so checkpoint to give both uses below the same partitioning.
    partitioned = checkpoint(partitioned.withColumn("_range", spark_partition_id()))

    key_window = Window.partitionBy(key)
    preceding_window = key_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    spanning_key_aggs = (
        partitioned.groupBy(key, "_range")
        .agg(*(agg.aggregate(name).alias(name) for name in columns))
        .select(
            key,
            "_range",
            count("*").over(key_window).alias("_ranges"),
            *(
                agg.aggregate(name).over(preceding_window).alias(f"_earlier_{name}")
                for name in columns
            ),
            *(
                agg.aggregate(name).over(key_window).alias(f"_total_{name}")
                for name in columns
            ),
        )
        .filter(col("_ranges") > 1)
    )

    range_window = Window.partitionBy(key, "_range").orderBy(*order_by)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    result_columns = []
    for name in columns:
        agg_expr = agg.aggregate(name)
        result_columns += [
            agg.merge(agg_expr.over(running_window), col(f"_earlier_{name}")).alias(
                f"running_{name}"
            ),
            coalesce(f"_total_{name}", agg_expr.over(total_window)).alias(
                f"total_{name}"
            ),
        ]
    repartitioned = partitioned.repartitionById(num_partitions, "_range")
    # Only a range's first and last key can span ranges, so at most two rows each are broadcast.
    joined = repartitioned.join(broadcast(spanning_key_aggs), [key, "_range"], "left")
    return joined.select(*df.columns, *result_columns)


def row_number_per_key(df: DataFrame, key: str, order_by: Order) -> DataFrame:
    """Add a 1-based row number per key as ``place``. The ordering must have no ties."""
    numbered = running(df.withColumn("_one", lit(1)), key, order_by, ["_one"])
    return numbered.select(*df.columns, col("running__one").alias("place"))
