"""Tests for the bounded sampling used to fit small models."""

from __future__ import annotations

from pyspark.sql.functions import least, lit

from hingeline.llm.sampling import bounded_sample


def test_sample_fills_limit_and_ignores_duplicates_and_partitioning(spark):
    full_sample = bounded_sample(spark.range(5000), 10_000, "salt")
    assert sorted(full_sample["id"].to_pylist()) == list(range(5000))
    skewed_df = spark.range(0, 50_000, 1, 7).select(least("id", lit(4999)).alias("id"))
    assert bounded_sample(skewed_df, 300, "salt")["id"].equals(full_sample["id"][:300])
    assert not len(bounded_sample(spark.range(0), 300, "salt"))
