"""Ingestion jobs that load, validate, label, split and persist points before training."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from hingeline.functions.margins import signed, threshold
from hingeline.operators import labelling, preparation
from hingeline.operators.splitting import split
from hingeline.sources import inputs
from hingeline.sources.stored_table import StoredTable
from hingeline.sources.tables import read_table
from hingeline.workspace import make_unique_path


def load_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid embeddings as points and write invalid rows to ``quarantine`` with a reason."""
    output_dir = output_dir or make_unique_path(spark, "load_points")
    raw_df = inputs.load_raw_embeddings(spark, data_dir)
    status = preparation.point_status(inputs.EMBEDDING_WIDTH)
    rejected_df = raw_df.filter(status != preparation.OK).withColumn("reason", status)
    StoredTable(spark, f"{output_dir}/quarantine").replace(rejected_df)
    return raw_df.filter(status == preparation.OK)


def validate_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route feed rows to ``clean`` or ``quarantine`` and return counts by dataset and status.

    Both tables are deduplicated to one row per point and overwritten on each run.
    """
    output_dir = output_dir or make_unique_path(spark, "validate_points")
    feed_df = read_table(spark, data_dir, "points")
    datasets_df = read_table(spark, data_dir, "datasets")
    clean_table = StoredTable(spark, f"{output_dir}/clean")
    quarantine_table = StoredTable(spark, f"{output_dir}/quarantine")
    validated_df = preparation.validate_feed(feed_df, datasets_df, inputs.PLANE_WIDTH)
    is_valid = col("status") == preparation.OK
    clean_table.replace(
        preparation.deduplicate_with_counts(validated_df.filter(is_valid))
    )
    quarantine_table.replace(
        preparation.deduplicate_with_counts(validated_df.filter(~is_valid))
    )
    status_groups = (
        clean_table.read()
        .unionByName(quarantine_table.read())
        .groupBy("dataset_id", "status")
    )
    return status_groups.agg(
        F.sum("copies").alias("n_rows"), count("*").alias("n_points")
    )


def spiral_from_roll(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid Swiss roll rows to ``spiral`` as a 2D binary classification dataset."""
    output_dir = output_dir or make_unique_path(spark, "spiral_from_roll")
    spiral_table = StoredTable(spark, f"{output_dir}/spiral")
    spiral_table.replace(
        inputs.filter_labelled(inputs.load_plane_points(spark, data_dir, "swiss_roll"))
    )
    return spiral_table.read()


def threshold_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binarise the Swiss roll's continuous target; non-finite targets get a null label."""
    label = threshold(col("t"), preparation.SPIRAL_CUT)
    return read_table(spark, data_dir, "swiss_roll").select("id", label.alias("label"))


def signed_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each non-null label in the feed as -1 or +1 for training."""
    labels_df = inputs.filter_labelled(read_table(spark, data_dir, "points")).select(
        "id", "label"
    )
    return labels_df.distinct().withColumn("y", signed(col("label")))


def zip_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join wide vectors to their current labels and write unmatched counts to ``unpaired``."""
    output_dir = output_dir or make_unique_path(spark, "zip_labels")
    vectors_df = inputs.wide_vectors(spark, data_dir)
    labels_df = inputs.wide_labels(spark, data_dir)
    StoredTable(spark, f"{output_dir}/unpaired").replace(
        labelling.count_unpaired(vectors_df, labels_df)
    )
    return labelling.pair_with_labels(vectors_df, labels_df).withColumnRenamed(
        "id", "vector_id"
    )


def unzip_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feed to separate ``features`` and ``labels`` tables and return them rejoined."""
    output_dir = output_dir or make_unique_path(spark, "unzip_points")
    tables = [
        StoredTable(spark, f"{output_dir}/{name}") for name in ("features", "labels")
    ]
    output_dfs = labelling.separate_labels(read_table(spark, data_dir, "points"))
    for table, df in zip(tables, output_dfs):
        table.replace(df)
    return labelling.pair_with_labels(*(table.read() for table in tables))


def merge_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Split the label log into ``batches`` by arrival order and upsert into ``current_labels``.

    The latest label event per vector always takes precedence, so the merge is idempotent and
    independent of batch order. A withdrawn label is kept as a tombstone row with a null label.
    """
    output_dir = output_dir or make_unique_path(spark, "merge_labels")
    label_events_df = read_table(spark, data_dir, "wide_labels")
    label_id = col("label_id")
    min_id, max_id = label_events_df.agg(
        zeroifnull(F.min(label_id)), zeroifnull(F.max(label_id))
    ).first()
    batch_bounds = [
        min_id + (max_id + 1 - min_id) * i // batches for i in range(batches + 1)
    ]

    current_labels_table = StoredTable(spark, f"{output_dir}/current_labels")
    for start, stop in pairwise(batch_bounds):
        batch_df = label_events_df.filter(label_id.between(start, stop - 1))
        current_labels_table.upsert(batch_df, ["vector_id"], labelling.DECISION_ORDER)
    return current_labels_table.read().select("vector_id", "label_id", "label")


def random_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the feed 90/10 into ``train`` and ``test`` tables and return each point's split."""
    output_dir = output_dir or make_unique_path(spark, "random_split")
    assignment_dfs = []
    for split_name, split_df in zip(
        ("train", "test"), split(read_table(spark, data_dir, "points"))
    ):
        table = StoredTable(spark, f"{output_dir}/{split_name}")
        table.replace(split_df.dropDuplicates(["id"]))
        assignment_dfs.append(
            table.read().select("id", "dataset_id", lit(split_name).alias("side"))
        )
    train_df, test_df = assignment_dfs
    return train_df.unionByName(test_df)
