"""Plain Parquet tables with crash-safe, idempotent writes."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from hingeline.errors import OtherRunError
from hingeline.operators.ordering import latest_per_key
from hingeline.sources.tables import create_small_table
from hingeline.workspace import cached


class StoredTable:
    """A standard Parquet directory whose writes are staged and then committed by renaming.

    Writes are staged in ``<path>.versions``. Data that an earlier run left at ``path`` is archived
    there when replaced, since an instance only deletes data that it wrote itself. Use either
    ``replace`` and ``upsert``, or ``append``, on a given table. Concurrent writers are not
    supported. ``options`` are passed to the Parquet writer.
    """

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._options = options or {}
        self._next = f"{self.path}.versions/next"
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._schema: StructType | None = None
        self._is_own = False

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._finish_replacing()
        self._write(df, self._next)
        backup_path = self._finish_replacing()
        if backup_path and self._is_own:
            self._files.delete(self._to_path(backup_path), True)
        self._is_own = True

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
    ) -> None:
        """Upsert ``df``, keeping the row with the highest version per key. A replay is a no-op."""
        df = df.withColumn("_is_stored", lit(False))
        if exists := self.exists():
            df = df.unionByName(self.read().withColumn("_is_stored", lit(True)))
        with cached(
            latest_per_key(df, key_cols, [*version_cols, "_is_stored"])
        ) as latest_df:
            if not exists or not latest_df.filter(~col("_is_stored")).isEmpty():
                self.replace(latest_df.drop("_is_stored"))

    def append(self, df: DataFrame, batch: int | str) -> None:
        """Append ``df`` as the partition ``batch``, unless that partition already exists."""
        if not self.has_batch(batch):
            self._files.mkdirs(self._to_path(self.path))
            self._write(df, self._partition(batch))

    def read(self) -> DataFrame:
        """Read the table as of its last commit, without the ``batch`` partition column."""
        if not self.exists():
            raise FileNotFoundError(f"no complete table at {self.path}")
        reader = self.spark.read.option("recursiveFileLookup", True)
        return (reader.schema(self._schema) if self._schema else reader).parquet(
            escape_glob(self.path)
        )

    def exists(self) -> bool:
        self._finish_replacing()
        folder = self._to_path(self.path)
        return (
            self._files.exists(folder)
            and self._files.listStatusIterator(folder).hasNext()
        )

    def has_batch(self, batch: int | str) -> bool:
        return self._has(self._partition(batch))

    def _partition(self, batch: int | str) -> str:
        return f"{self.path}/batch={quote(str(batch), safe='')}"

    def _write(self, df: DataFrame, target: str) -> None:
        staging_path = self._new_version("unfinished")
        df.write.options(**self._options).parquet(staging_path)
        self._rename(staging_path, target)
        self._schema = df.schema

    def _finish_replacing(self) -> str | None:
        """Commit any fully staged version, including one left by an interrupted run.

        Return the previous version's backup path, or None if nothing was replaced.
        """
        backup_path = None
        if self._has(self._next):
            if self._has(self.path):
                self._rename(self.path, backup_path := self._new_version("replaced"))
            self._rename(self._next, self.path)
        return backup_path

    def _new_version(self, state: str) -> str:
        return f"{self.path}.versions/{state}-{uuid.uuid4().hex}"

    def _has(self, path: str) -> bool:
        return self._files.exists(self._to_path(path))

    def _rename(self, source: str, target: str) -> None:
        if not self._files.rename(self._to_path(source), self._to_path(target)):
            raise OSError(f"could not rename {source} to {target}")


def register_job_settings(spark: SparkSession, folder: str, **settings) -> None:
    """Save a resumable job's settings, or raise if ``folder`` already holds different ones."""
    table = StoredTable(spark, f"{folder}/settings")
    expected = repr(settings)
    if not table.exists():
        table.replace(create_small_table(spark, "settings string", [expected]))
    elif (stored := table.read().first().settings) != expected:
        raise OtherRunError(
            f"{folder} holds a run with other input or settings: {stored}"
        )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat paths as patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
