"""Shared pytest fixtures for the Spark session and the test data directories."""

from __future__ import annotations

import os

import pytest

from hingeline.operators import as_of, bandwidth, gram, kernel_sums, partitioning, tiles
from hingeline.session import build_session
from hingeline.streaming import pairing
from hingeline.training import blocks, per_group
from tests.awkward_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Return the folder of sample tables with nulls and duplicates, or skip if it is missing."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return (
        folder if os.path.isdir(folder) else pytest.skip("the samples have no odd copy")
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def settings(spark):
    """Override Spark config values for the duration of one test."""
    original_values = {}

    def set_config(name: str, value) -> None:
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_config
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def tiny_limits(monkeypatch, settings):
    """Lower the size thresholds so that small tables exercise the large-scale code paths."""
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(partitioning, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(tiles, "TILE_SIDE", 8)
    monkeypatch.setattr(gram, "TILE_SIDE", 8)
    monkeypatch.setattr(as_of, "MAX_VERSIONS_TO_TRY", 1)
    monkeypatch.setattr(kernel_sums, "MAX_BROADCAST_VALUES", 0)
    monkeypatch.setattr(kernel_sums, "LARGE_TILE_SIDE", 16)
    monkeypatch.setattr(bandwidth, "ROWS_PER_SHARD", 2000)
    monkeypatch.setattr(partitioning, "MAX_ROWS_IN_TASK", 15)
    monkeypatch.setattr(per_group, "GROUPS_PER_WAVE", 2)
    monkeypatch.setattr(pairing, "LABELS_PER_SALT", 10)
    monkeypatch.setattr(blocks, "MIN_VALUES_PER_TASK", 1)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
