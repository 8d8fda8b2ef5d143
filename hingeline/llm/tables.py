"""Read corpus tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of ``documents``, ``labels``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
