"""Tests for StoredTable and the shared workspace directory."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col

from hingeline import workspace
from hingeline.errors import OtherRunError
from hingeline.plans import ingestion
from hingeline.sources.stored_table import StoredTable, register_job_settings
from tests.support import collect_sorted_rows, create_dataframe


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, f"{tmp_path}/run[1]/table")


def read_ids_with_pyarrow(table) -> list[int]:
    return sorted(pq.read_table(table.path)["id"].to_pylist())


def test_replace_deletes_own_old_version_and_retains_previous_run_version(spark, table):
    StoredTable(spark, table.path).replace(spark.range(1))
    table.replace(spark.range(5, 6))
    table.replace(table.read().union(spark.range(6, 7)))
    assert read_ids_with_pyarrow(table) == [5, 6]
    assert collect_sorted_rows(StoredTable(spark, table.path).read()) == [(5,), (6,)]
    [retained_version] = Path(f"{table.path}.versions").iterdir()
    assert pq.read_table(retained_version)["id"].to_pylist() == [0]


@pytest.mark.parametrize("batch", [0, "day 1/2-b"])
def test_append_is_idempotent_per_batch_id(spark, table, batch):
    table.append(spark.range(1), batch)
    StoredTable(spark, table.path).append(spark.range(1), batch)
    table.append(spark.range(1, 2), 7)
    assert collect_sorted_rows(StoredTable(spark, table.path).read()) == [(0,), (1,)]
    assert read_ids_with_pyarrow(table) == [0, 1]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.replace(spark.range(1))
    failing_df = spark.range(100).filter(
        assert_true(col("id") < 99, "made to fail").isNull()
    )
    with pytest.raises(Exception, match="made to fail"):
        table.replace(failing_df)
    assert read_ids_with_pyarrow(table) == [0]
    table.replace(spark.range(2))
    assert read_ids_with_pyarrow(table) == [0, 1]


def test_read_recovers_from_crash_between_renames(spark, table):
    class FailingRenameTable(StoredTable):
        def _rename(self, source, target):
            if target == self.path:
                raise OSError("made to fail")
            super()._rename(source, target)

    table.replace(spark.range(1))
    with pytest.raises(OSError, match="made to fail"):
        FailingRenameTable(spark, table.path).replace(spark.range(2))
    assert collect_sorted_rows(StoredTable(spark, table.path).read()) == [(0,), (1,)]


def test_read_raises_for_missing_table(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError, match="no complete table"):
        table.read()


def test_upsert_keeps_latest_version_and_replay_is_noop(spark, table):
    def upsert_and_list_files(rows):
        changes_df = create_dataframe(spark, "id int, version int, value string", rows)
        table.upsert(changes_df, ["id"], ["version"])
        return sorted(Path(table.path).iterdir())

    batches = [
        [(1, 5, "new"), (1, 4, "old")],
        [(2, 1, "set")],
        [(1, 3, "late"), (2, 2, None)],
    ]
    *_, files = map(upsert_and_list_files, batches)
    assert all(upsert_and_list_files(batch) == files for batch in batches)
    assert collect_sorted_rows(table.read()) == [(1, 5, "new"), (2, 2, None)]
    assert read_ids_with_pyarrow(table) == [1, 2]


@pytest.mark.parametrize(
    ("job", "output", "key"),
    [
        (ingestion.validate_points, "clean", "id"),
        (ingestion.merge_labels, "current_labels", "vector_id"),
    ],
)
def test_parquet_output_has_unique_keys_after_rerun(
    spark, small_dir, tmp_path, job, output, key
):
    for _ in range(2):
        job(spark, small_dir, str(tmp_path))
    output_df = spark.read.parquet(f"{tmp_path}/{output}")
    assert 0 < output_df.count() == output_df.select(key).distinct().count()
    assert len(pq.read_table(tmp_path / output)) == output_df.count()


def test_register_job_settings_rejects_changed_settings(spark, tmp_path):
    for _ in range(2):
        register_job_settings(spark, str(tmp_path), rate=0.5)
    with pytest.raises(OtherRunError, match="0.5"):
        register_job_settings(spark, str(tmp_path), rate=0.25)


def test_scratch_tables_are_cleaned_up_on_exception(spark):
    with pytest.raises(KeyError), workspace.scratch_tables(spark) as materialize:
        [file_uri] = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert (file_path := Path(file_uri.removeprefix("file://"))).exists()
        raise KeyError
    assert not file_path.parents[1].exists() and file_path.parents[2].exists()


def make_session_stub(master, checkpoint_dir):
    stub = Mock()
    stub.conf.get.return_value = checkpoint_dir
    stub.sparkContext.master = master
    stub.sparkContext.getCheckpointDir.return_value = None
    return stub


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_session_stub("yarn", "hdfs:///shared")
    assert workspace.make_unique_path(session, "model").startswith(
        "hdfs:///shared/model-"
    )
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_session_stub(master, None))


def test_local_session_falls_back_to_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        Path(workspace.get_shared_folder(make_session_stub("local[2]", None))).parent
        == tmp_path
    )


def test_cached_dataframe_is_unpersisted_on_exception(spark):
    df = spark.range(3)
    with pytest.raises(KeyError), workspace.cached(df):
        raise KeyError
    assert not df.is_cached
