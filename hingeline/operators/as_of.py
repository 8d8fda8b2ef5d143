"""As-of (point-in-time) join: match each row to the version in effect at its timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, row_number, when, xxhash64

from hingeline.operators.ordering import MAX, running
from hingeline.operators.partitioning import lookup_join, shuffled_lookup_join

# Up to this many versions per key, it is cheapest to join each row to all of them and filter.
MAX_VERSIONS_TO_TRY = 128


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    key: str,
    time_col: str,
    broadcast: bool = True,
) -> DataFrame:
    """Add ``version``: the key's latest version starting at or before ``time_col``, or null.

    ``versions_df`` has the join key and a ``version`` struct whose first field is the start time;
    the remaining fields break ties, highest first. ``time_col`` must not contain nulls. With
    ``broadcast``, a small versions table is broadcast to avoid a shuffle.
    """
    start_time = col("version")[versions_df.schema["version"].dataType.names[0]]
    max_versions_per_key = (
        versions_df.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    )
    versions_df = versions_df.withColumn("_start", start_time)
    if max_versions_per_key <= MAX_VERSIONS_TO_TRY:
        return _join_intervals(df, versions_df, key, time_col, broadcast)
    return _merge_timelines(df, versions_df, key, time_col)


def _join_intervals(
    df: DataFrame, versions_df: DataFrame, key: str, time_col: str, broadcast: bool
) -> DataFrame:
    """Join rows to versions by validity interval; each key's first interval has no lower bound."""
    window = Window.partitionBy(key).orderBy("version")
    intervals_df = versions_df.withColumns(
        {
            "_is_first": row_number().over(window) == 1,
            "_end": lead("_start").over(window),
        }
    )
    has_started = col("_start") <= col(time_col)
    is_outside_interval = (~has_started & ~col("_is_first")) | (
        col("_end") <= col(time_col)
    )
    join_fn = lookup_join if broadcast else shuffled_lookup_join
    return (
        join_fn(df, intervals_df, [key], "left")
        .filter(~is_outside_interval.eqNullSafe(True))
        .select(*df.columns, when(has_started, col("version")).alias("version"))
    )


def _merge_timelines(
    df: DataFrame, versions_df: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Union rows and versions, order by time and forward-fill the latest version."""
    timeline_df = df.withColumn("_is_row", lit(True)).unionByName(
        versions_df.withColumnRenamed("_start", time_col).withColumn(
            "_is_row", lit(False)
        ),
        allowMissingColumns=True,
    )
    # The hash avoids skew by spreading rows with the same timestamp across range partitions.
    order_by = [time_col, "_is_row", xxhash64(*df.columns)]
    return (
        running(timeline_df, key, order_by, ["version"], MAX)
        .filter("_is_row")
        .select(*df.columns, col("running_version").alias("version"))
    )
