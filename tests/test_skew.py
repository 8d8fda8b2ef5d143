"""Tests that results stay correct and partitions stay balanced under data skew."""

import pyarrow.compute as pc
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from hingeline.operators import as_of, ordering, partitioning
from hingeline.operators.small_groups import reduce_groups
from hingeline.operators.tiles import tile
from tests.support import get_physical_plan, collect_sorted_rows, create_dataframe


@pytest.fixture
def rows(spark):
    """Return 900 skewed rows, two thirds of them under hot key 0, with many tied values."""
    key = when(col("id") < 600, 0).otherwise(col("id") % 50 + 1)
    return spark.range(900).select(
        "id", key.alias("key"), (F.hash("id") % 5).alias("value")
    )


def max_partition_fraction(df):
    sizes = (
        df.withColumn("task", spark_partition_id()).toPandas()["task"].value_counts()
    )
    return sizes.max() / sizes.sum()


def test_small_lookup_is_broadcast(spark, rows, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = partitioning.lookup_join(rows, spark.range(40).toDF("key"), ["key"])
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)


@pytest.mark.usefixtures("tiny_limits")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_distributes_hot_key_across_partitions(spark, rows, how):
    lookup_df = spark.range(80).select(
        (col("id") % 40).alias("key"), col("id").alias("match")
    )
    joined_df = partitioning.lookup_join(rows, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        rows.join(lookup_df, "key", how)
    )
    assert max_partition_fraction(joined_df) < 0.45


def test_lookup_over_byte_limit_is_not_broadcast(spark, rows, settings, monkeypatch):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 10_000)
    for width, is_shuffled in (10, False), (1000, True):
        lookup_df = spark.range(40).select(
            col("id").alias("key"), repeat(lit("x"), width)
        )
        joined_df = partitioning.lookup_join(
            rows, lookup_df.toDF("key", "notes"), ["key"]
        )
        assert ("SortMergeJoin" in get_physical_plan(joined_df)) == is_shuffled


def test_top_n_per_key_applies_limit_before_shuffle(rows):
    top_n_df = ordering.top_n_per_key(rows, ["key"], ["value", "id"], 3)
    _, before_shuffle = get_physical_plan(top_n_df).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle
    assert top_n_df.count() == 51 * 3


@pytest.mark.usefixtures("tiny_limits")
def test_running_sums_match_window_function_without_partition_skew(rows, settings):
    settings("spark.sql.shuffle.partitions", 16)
    order_by = [desc("value"), "id"]
    key_window = Window.partitionBy("key")
    sums = [
        F.sum("value").over(window)
        for window in (key_window.orderBy(*order_by), key_window)
    ]
    expected_df = rows.withColumns(dict(zip(["running", "total"], sums)))
    result_df = ordering.running(rows, "key", order_by, ["value"])
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)
    assert max_partition_fraction(result_df) < 0.3


@pytest.mark.usefixtures("tiny_limits")
@pytest.mark.parametrize("versions_to_try", [0, 100])
def test_as_of_join_selects_version_effective_at_event_time(
    spark, monkeypatch, versions_to_try
):
    monkeypatch.setattr(as_of, "MAX_VERSIONS_TO_TRY", versions_to_try)
    history = [(1, (10, "a")), (1, (20, "c")), (1, (20, "b")), (3, (0, "d"))]
    versions = create_dataframe(
        spark, "key int, version struct<start: int, name: string>", history
    )
    events = create_dataframe(
        spark, "key int, time int", [(1, 9), (1, 10), (1, 19), (1, 20), (2, 50)]
    )
    joined_df = as_of.as_of_join(events, versions, "key", "time")
    names = [
        name
        for *_, name in collect_sorted_rows(
            joined_df.select("key", "time", "version.name")
        )
    ]
    assert names == [None, "a", "a", "c", None]


def test_split_by_group_size_separates_small_and_large_groups(rows):
    small_df, large_df = partitioning.split_by_group_size(rows, ["key"], 6)
    assert (small_df.count(), large_df.count()) == (300, 600)
    assert partitioning.split_by_group_size(rows, ["key"], 600)[1] is None


def test_tiles_have_bounded_size_and_cover_each_entry_once(rows):
    tiles = tile(rows, rows, ["key"], side=50)
    for df in (tiles.rows, tiles.columns):
        assert df.groupBy(*tiles.tile).count().agg(F.max("count")).first()[0] < 80
    counts = tiles.entries().agg(count("*"), count_distinct("i", "j")).first()
    assert list(counts) == [600**2 + 50 * 6**2] * 2


@pytest.mark.usefixtures("tiny_limits")
def test_reduce_groups_handles_groups_spanning_batches(rows):
    def sum_ids(group):
        return (
            None
            if group["key"][0].as_py() == 7
            else {"total": pc.sum(group["id"]).as_py()}
        )

    expected_df = rows.where("key <> 7").groupBy("key").sum("id")
    assert collect_sorted_rows(
        reduce_groups(rows, ["key"], sum_ids, "total bigint")
    ) == collect_sorted_rows(expected_df)
