"""Tests for generating, loading, labelling and splitting points."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, get
from hingeline.operators.preparation import to_points
from hingeline.operators.splitting import sample_landmarks, split
from hingeline.plans import ingestion, ingestion_sql
from hingeline.sources import generators, inputs
from hingeline.sources.stored_table import StoredTable
from hingeline.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    create_dataframe,
)


def test_blobs_supports_custom_dimension_and_cluster_count(spark):
    blobs_df = generators.blobs(spark, 3000, centres=3, width=5, noise=0.5)
    stddev = F.stddev(get("features", 4))
    stats_df = blobs_df.groupBy("label").agg(
        count("*"), F.max(F.size("features")), stddev
    )
    assert collect_sorted_rows(stats_df) == [
        (n, 1000, 5, pytest.approx(0.5, abs=0.05)) for n in range(3)
    ]


@pytest.mark.parametrize("generate", [generators.moons, generators.circles])
def test_two_class_generators_round_small_sizes_down_to_even(spark, generate):
    assert [len(generate(spark, size).collect()) for size in range(4)] == [0, 0, 2, 2]


def test_seed_determines_generated_points(spark):
    assert collect_sorted_rows(generators.spiral(spark, 5)) == collect_sorted_rows(
        generators.spiral(spark, 5)
    )
    assert collect_sorted_rows(generators.spiral(spark, 5)) != collect_sorted_rows(
        generators.spiral(spark, 5, seed=1)
    )


def test_to_points_assembles_numeric_columns_into_vector(spark):
    df = create_dataframe(
        spark, "key int, class byte, height float, weight int", [(7, 1, 1.5, 60)]
    )
    assert collect_sorted_rows(to_points(df, "key", "class", ["height", "weight"])) == [
        (7, 1, [1.5, 60.0])
    ]


def test_split_is_disjoint_complete_and_independent_of_partitioning(spark):
    splits = [collect_sorted_rows(df) for df in split(spark.range(2000), (5, 0, 3, 2))]
    assert sorted(row for rows in splits for row in rows) == [(n,) for n in range(2000)]
    assert list(map(len, splits)) == pytest.approx([1000, 0, 600, 400], abs=60)
    repartitioned_df = spark.range(2000).repartition(7)
    assert [
        collect_sorted_rows(df) for df in split(repartitioned_df, (5, 0, 3, 2))
    ] == splits


def test_split_rejects_invalid_weights(spark):
    with pytest.raises(ValueError, match="weights"):
        split(spark.range(1), (1, -1))


def test_smaller_landmark_sample_is_prefix_of_larger_sample(spark):
    small_sample = sample_landmarks(spark.range(500), 5).collect()
    assert (
        sample_landmarks(spark.range(500).repartition(3), 9).collect()[:5]
        == small_sample
    )


def test_zip_labels_writes_matched_and_unmatched_counts(spark, awkward_dir, tmp_path):
    num_matched = ingestion.zip_labels(spark, awkward_dir, str(tmp_path)).count()
    vectors = inputs.wide_vectors(spark, awkward_dir)
    labels = inputs.wide_labels(spark, awkward_dir)
    report = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/unpaired"))
    assert report == [
        (num_matched, vectors.count() - num_matched, labels.count() - num_matched)
    ]


def test_every_input_row_is_loaded_or_quarantined(spark, awkward_dir, tmp_path):
    loaded_df = ingestion.load_points(spark, awkward_dir, str(tmp_path))
    quarantine_df = StoredTable(spark, f"{tmp_path}/quarantine").read()
    input_ids = read_table(spark, awkward_dir, "embeddings").select("vec_id")
    assert collect_sorted_rows(
        loaded_df.select("id").union(quarantine_df.select("id"))
    ) == collect_sorted_rows(input_ids)
    reasons = {row.reason for row in quarantine_df.collect()}
    assert reasons == {"no_features", "wrong_width", "not_finite", "unlabelled"}


def test_validation_rerun_overwrites_both_outputs(
    spark, small_dir, awkward_dir, tmp_path
):
    ingestion.validate_points(spark, small_dir, str(tmp_path))
    ingestion.validate_points(spark, awkward_dir, str(tmp_path))
    clean_df = StoredTable(spark, f"{tmp_path}/clean").read()
    quarantine_df = StoredTable(spark, f"{tmp_path}/quarantine").read()
    input_ids = read_table(spark, awkward_dir, "points").select("id").distinct()
    assert collect_sorted_rows(
        clean_df.union(quarantine_df).select("id")
    ) == collect_sorted_rows(input_ids)
    assert collect_sorted_rows(clean_df.select("status").distinct()) == [("ok",)]
    assert quarantine_df.filter("status = 'ok'").isEmpty()


def test_random_split_writes_train_and_test_with_all_columns(
    spark, awkward_dir, tmp_path
):
    ingestion.random_split(spark, awkward_dir, str(tmp_path))
    train_df, test_df = (
        StoredTable(spark, f"{tmp_path}/{name}").read() for name in ("train", "test")
    )
    assert_same_rows(
        train_df.union(test_df), run_sql(awkward_dir, "SELECT DISTINCT * FROM points")
    )


def test_merge_labels_is_idempotent_across_batch_counts(spark, awkward_dir, tmp_path):
    for num_batches in (4, 1):
        merged_df = ingestion.merge_labels(
            spark, awkward_dir, str(tmp_path), num_batches
        )
        assert_same_rows(merged_df, run_sql(awkward_dir, ingestion_sql.MERGE_LABELS))
