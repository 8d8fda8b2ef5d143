"""Join and partitioning helpers that keep tasks balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from hingeline.workspace import checkpoint

# Broadcast thresholds: row count, and size in bytes with the rows cast to strings.
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 2**26
# A join key with more rows than this is salted across several tasks.
ROWS_PER_SALT = 1_000_000
# Only the largest keys need salting: each of the others holds under 1/10,000 of the rows.
MAX_SALTED_KEYS = 10_000
# Bounds on the group size limit for an iterative fit in a single task. Below the minimum, the whole
# fit is faster than one distributed pass; above the maximum, the rows take over 64 MB.
MIN_ROWS_IN_TASK = 50_000
MAX_ROWS_IN_TASK = 1_000_000


def task_count(rows: DataFrame) -> int:
    """Return the number of tasks to use for a compute-heavy stage."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_for_compute(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` for a stage that is compute-heavy relative to its input size.

    Without an explicit count, AQE sizes partitions by bytes and would coalesce them into too few.
    """
    return rows.repartition(task_count(rows), *keys)


def ensure_parallelism(points: DataFrame) -> DataFrame:
    """Repartition newly read points for heavy per-row work if the scan would leave cores idle."""
    cores = points.sparkSession.sparkContext.defaultParallelism
    return (
        points.repartition(cores, "id")
        if points.rdd.getNumPartitions() < cores
        else points
    )


def hash_shard(key: Column | str, num_shards: Column) -> Column:
    """Hash ``key`` to a shard in ``[0, num_shards)``, deterministically across task retries."""
    return pmod(xxhash64(key), num_shards).cast("int")


def explode_shards(num_shards: Column) -> Column:
    """Replicate the row once for each shard in ``[0, num_shards)``."""
    return explode(sequence(lit(0), num_shards - 1))


def shard_count(size: Column, rows_per_shard: int) -> Column:
    """Return the number of shards needed for ``size`` rows, or 1 if ``size`` is null or 0."""
    return greatest(ceil(size / rows_per_shard), lit(1)).cast("int")


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed rows to an aggregate on its grouping keys, allowing AQE skew join handling.

    AQE splits a skewed partition only if both sides come directly from the join's own shuffle.
    The rebalance hint prevents the join from reusing the aggregate's partitioning.
    """
    return rows.join(aggregated.hint("rebalance"), list(keys), how)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join a large, possibly skewed table to a lookup table with few rows per key.

    The lookup table is measured and broadcast if it is small. Otherwise both sides are shuffled,
    with the hot keys salted. If ``origin``, the stored source table of ``rows``, is given, hot key
    detection scans only its key columns and ``rows`` is computed only once.
    """
    row_bytes = octet_length(struct("*").cast("string"))
    row_count, total_bytes = lookup.agg(
        count("*"), zeroifnull(F.sum(row_bytes))
    ).first()
    if row_count <= MAX_BROADCAST_ROWS and total_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), list(keys), how)
    return shuffled_lookup_join(rows, lookup, keys, how, origin)


def shuffled_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Run a salted join to a lookup table that is too large, or joined too often, to broadcast."""
    hot_keys = find_hot_keys(rows if origin is None else origin, keys)
    return salted_join(rows, lookup, keys, checkpoint(hot_keys), how)


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_salt: int | None = None
) -> DataFrame:
    """Return up to ``MAX_SALTED_KEYS`` hot keys and their salt counts as ``(*keys, salts)``."""
    rows_per_salt = rows_per_salt or ROWS_PER_SALT
    largest_groups = _group_sizes(rows, keys, rows_per_salt).orderBy(desc("group_rows"))
    num_salts = shard_count(col("group_rows"), rows_per_salt).alias("salts")
    return largest_groups.limit(MAX_SALTED_KEYS).select(*keys, num_salts)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join batch or streaming data, salting ``hot_keys`` and replicating their lookup rows."""
    num_salts = coalesce("salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(broadcast(hot_keys), list(keys), "left")
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    left = add_salt(rows, hash_shard(struct(*rows.columns), num_salts))
    return left.join(
        add_salt(lookup, explode_shards(num_salts)), [*keys, "_salt"], how
    ).drop("_salt")


def with_large_group_sizes(
    rows: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame | None:
    """Add ``group_rows`` for groups larger than ``threshold``; return None if there are none."""
    group_sizes = checkpoint(_group_sizes(rows, keys, threshold))
    if group_sizes.isEmpty():
        return None
    return lookup_join(rows, group_sizes, keys, "left").select(
        *rows.columns, "group_rows"
    )


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str], threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split into groups of at most ``threshold`` rows and larger groups (None if none exist)."""
    with_sizes = with_large_group_sizes(rows, keys, threshold)
    if with_sizes is None:
        return rows, None
    is_small = col("group_rows").isNull()
    return with_sizes.filter(is_small).drop("group_rows"), with_sizes.filter(
        ~is_small
    ).drop("group_rows")


def split_off_hot_groups(
    rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split by group size at half the average rows per task, clamped to the per-task bounds."""
    threshold = rows.count() // (2 * task_count(rows))
    return split_by_group_size(
        rows, [key], min(max(threshold, MIN_ROWS_IN_TASK), MAX_ROWS_IN_TASK)
    )


def with_shards(rows: DataFrame, keys: Sequence[str], rows_per_shard: int) -> DataFrame:
    """Add ``shard``, a hash of ``id`` that splits each group into shards of bounded size."""
    with_sizes = with_large_group_sizes(rows, keys, rows_per_shard)
    if with_sizes is None:
        return rows.withColumn("shard", lit(0))
    shard = hash_shard("id", shard_count(col("group_rows"), rows_per_shard))
    return with_sizes.withColumn("shard", shard).drop("group_rows")


def _group_sizes(rows: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    group_sizes = rows.groupBy(*keys).agg(count("*").alias("group_rows"))
    return group_sizes.filter(col("group_rows") > threshold)
