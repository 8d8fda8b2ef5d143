"""Tests for exact shard sizes and shuffle uniformity."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from hingeline.llm import jobs, sharding
from hingeline.llm.sharding import (
    sample_hypergeometric,
    sample_transfer_counts,
    shuffle_into_shards,
    write_shards,
)
from hingeline.llm.tables import read_corpus_table
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_edge_case_texts,
    create_texts_table,
    with_clashing_columns,
)
from tests.support import collect_numpy_arrays, get_physical_plan


def assert_contiguous_shard_positions(rows, n_shards: int) -> None:
    positions = sorted((row.slot, row.shard) for row in rows)
    assert positions == [divmod(pos, n_shards) for pos in range(len(rows))]


def test_samples_follow_hypergeometric_distribution():
    population = np.array([3, 0, 4, 2])
    rng = np.random.default_rng(0)
    n_trials = 10_000
    observed = Counter(
        tuple(sample_hypergeometric(population, 4, rng)) for _ in range(n_trials)
    )
    for outcome in product(*(range(count + 1) for count in population)):
        n_combinations = math.prod(map(math.comb, population, outcome)) * (
            sum(outcome) == 4
        )
        expected = n_trials * n_combinations / math.comb(9, 4)
        assert abs(observed[outcome] - expected) <= 4 * expected**0.5


def test_separately_sampled_transfer_counts_match_marginals_at_trillion_row_scale():
    supply = np.array([7, 0, 10**12, 3 * 10**11, 5])
    demand = np.array([12, 65 * 10**10, 0, 65 * 10**10])
    matrix = np.array(
        [
            sample_transfer_counts(sender, supply, demand, 1)
            for sender in range(len(supply))
        ]
    )
    assert (matrix >= 0).all()
    assert (matrix.sum(axis=1) == supply).all() and (matrix.sum(axis=0) == demand).all()


def test_shuffle_order_is_uniform_and_depends_only_on_seed(spark):
    def get_positions(df, seed: int) -> np.ndarray:
        shard, slot = collect_numpy_arrays(
            shuffle_into_shards(df, 5, ["id"], seed), "shard", "slot"
        )
        return shard * 4000 + slot

    df = spark.range(20_000)
    order = get_positions(df, 1)
    assert (np.sort(order) == np.arange(20_000)).all()
    assert (get_positions(df.repartition(7), 1) == order).all()
    for other in np.arange(20_000), np.roll(order, 1), get_positions(df, 2):
        observed, *_ = np.histogram2d(order, other, 20)
        # The chi-squared statistic has 361 degrees of freedom, so its standard deviation is about 27.
        assert 260 < ((observed - 50) ** 2 / 50).sum() < 470


def test_duplicate_rows_share_shard_only_by_chance(spark):
    duplicated_df = spark.range(10_000).select((col("id") % 5000).alias("id"))
    assignments_df = (
        shuffle_into_shards(duplicated_df, 10, ["id"]).select("id", "shard").distinct()
    )
    assert 400 < 10_000 - assignments_df.count() < 600


def test_hot_key_is_spread_across_senders_and_shards(spark, monkeypatch):
    def collect_assignments(df) -> list:
        return sorted(shuffle_into_shards(df, 6, ["id"]).collect())

    def permute_spy(df, bucket_col: str, n_buckets: int):
        max_bucket_sizes.append(
            df.groupBy(bucket_col).count().agg(F.max("count")).first()[0]
        )
        return original_permute(df, bucket_col, n_buckets)

    df = spark.range(3600).select(least("id", lit(2400)).alias("id"))
    result = collect_assignments(df)
    max_bucket_sizes = []
    original_permute = sharding._permute
    assert_contiguous_shard_positions(result, 6)
    assert all(
        150 < n < 250 for n in Counter(r.shard for r in result if r.id == 2400).values()
    )
    monkeypatch.setattr(sharding, "_permute", permute_spy)
    assert (
        collect_assignments(df.repartition(5)) == result and max(max_bucket_sizes) < 120
    )


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_texts() + [(1, "same")] * 90, make_edge_case_texts()[:3], []],
    ids=len,
)
def test_handles_edge_cases_and_small_or_empty_tables(spark, rows):
    docs = with_clashing_columns(create_texts_table(spark, rows), "shard", "sender")
    result = shuffle_into_shards(docs, 7).collect()
    assert Counter(row[:2] for row in result) == Counter(rows)
    assert_contiguous_shard_positions(result, 7)
    assert_clashing_columns_preserved(result)


def test_uses_two_shuffles_and_writes_files_with_consecutive_slots(spark, tmp_path):
    sharded_df = shuffle_into_shards(spark.range(1000), 3, ["id"])
    assert get_physical_plan(sharded_df).count("Exchange") == 2
    write_shards(sharded_df, f"{tmp_path}/shards")
    for shard, size in enumerate([334, 333, 333]):
        files = (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        slots_per_file = sorted(
            pq.read_table(file)["slot"].to_pylist() for file in files
        )
        assert sum(slots_per_file, []) == list(range(size))


def test_job_reports_metadata_for_every_document(spark, small_dir):
    texts = (
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (n, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows")
        for n, text in texts
    ]
    result = jobs.uniform_shards(spark, small_dir).collect()
    assert sorted(row[:4] for row in result) == sorted(expected)
    assert_contiguous_shard_positions(result, 24)
