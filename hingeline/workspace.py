"""Manage intermediate results in the Spark cache and in storage shared by all executors."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Store = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it gets a temporary folder until Python exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="hingeline-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory or on local disk for the duration of a ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_and_reread(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``rows`` to Parquet in the shared folder and reading them back.

    A checkpoint retains the planner's size estimate, which iterative self-joins inflate without
    bound. Reading from Parquet resets the estimate to the actual size.
    """
    return _materialise_to_parquet(
        make_unique_path(rows.sparkSession, "intermediate"), rows
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``write_and_reread`` whose files are deleted after the ``with`` block."""
    folder = make_unique_path(spark, "scratch")
    try:
        yield lambda rows: _materialise_to_parquet(f"{folder}/{uuid.uuid4().hex}", rows)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark config value for the duration of a ``with`` block."""
    original_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original_value)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults to unset Spark config keys for the duration of a ``with`` block."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def _materialise_to_parquet(folder: str, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    # Upstream shuffle files are never read after the write, so free their disk space immediately.
    with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
