"""Tests for streaming jobs with incremental input, injected failures and restarts."""

import pytest

from hingeline.plans import streams
from hingeline.sources.inputs import filter_valid_wide_vectors
from hingeline.sources.stored_table import StoredTable
from hingeline.sources.tables import stream_table
from hingeline.streaming.job import StreamingJob
from hingeline.streaming.monitoring import DailyConfusionStream, ScalerStatisticsStream
from tests.awkward_tables import HOUR, START, build_edge_case_rows, write_rows
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
)

NUM_BATCHES = 3


def write_input_batch(data_dir, batch_idx, in_arrival_order):
    """Add one file to each streaming source. Duplicates and join matches span different files."""
    for name, rows in build_edge_case_rows().items():
        if name == "points" and in_arrival_order:
            rows = sorted(rows, key=lambda row: row[-1]) + rows[:20]
        if name in ("points", "score_log", "wide_vectors", "wide_labels"):
            start, stop = (
                len(rows) * n // NUM_BATCHES for n in (batch_idx, batch_idx + 1)
            )
            write_rows(
                data_dir / f"{name}.parquet" / f"{batch_idx}.parquet",
                name,
                rows[start:stop],
            )
        elif batch_idx == 0:
            write_rows(data_dir / f"{name}.parquet", name, rows)


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_predict,
        streams.stream_confusion_daily,
        streams.stream_zip_labels,
        streams.stream_scaler_stats,
        streams.stream_svm_daily_step,
    ],
)
def test_output_is_exactly_once_across_restarts(spark, tmp_path, monkeypatch, job):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    in_arrival_order = job is streams.stream_svm_daily_step
    original_on_batch = StreamingJob._on_batch

    def fail_after_write(*args):
        original_on_batch(*args)
        raise OSError("made to fail")

    write_input_batch(data_dir, 0, in_arrival_order)
    assert_same_rows(
        job(spark, str(data_dir), output_dir), run_sql(data_dir, get_reference_sql(job))
    )

    write_input_batch(data_dir, 1, in_arrival_order)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made to fail"):
        patch.setattr(StreamingJob, "_on_batch", fail_after_write)
        job(spark, str(data_dir), output_dir)

    write_input_batch(data_dir, 2, in_arrival_order)
    for _ in range(2):
        assert_same_rows(
            job(spark, str(data_dir), output_dir),
            run_sql(data_dir, get_reference_sql(job)),
        )
    assert not spark.streams.active


def test_weights_are_saved_for_completed_days_and_late_data_is_quarantined(
    spark, tmp_path
):
    write_rows(
        tmp_path / "datasets.parquet",
        "datasets",
        [(1, "one", "linear", 0.25, 0.0, 9, "")],
    )
    output_dir = f"{tmp_path}/output"
    weights_table = StoredTable(spark, f"{output_dir}/weights")

    def ingest_point(point_id, day, features):
        point = (point_id, 1, 1, features, None, START + 24 * day * HOUR)
        write_rows(
            tmp_path / "points.parquet" / f"{point_id}.parquet", "points", [point]
        )
        result_df = streams.stream_svm_daily_step(spark, str(tmp_path), output_dir)
        return [weight for *_, weight in collect_sorted_rows(result_df)]

    assert ingest_point(0, day=0, features=[1.0, 0.0]) == [0.25, 0, 0.25]
    assert not weights_table.exists()
    assert ingest_point(1, day=1, features=[0.0, 1.0]) == [0.25, 0.25, 0.5]
    assert ingest_point(2, day=0, features=[0.0, 3.0]) == [0.25, 0.25, 0.5]
    assert collect_sorted_rows(weights_table.read().drop("first_open_day")) == [
        (1, 1, [0.25, 0, 0.25])
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/quarantine").select("id")
    ) == [(2,)]


@pytest.mark.parametrize("job", [streams.stream_predict, streams.stream_svm_daily_step])
def test_out_of_order_backlog_resumes_after_last_committed_batch(
    spark, tmp_path, monkeypatch, job
):
    for batch_idx in range(NUM_BATCHES):
        write_input_batch(tmp_path, batch_idx, in_arrival_order=False)
    batch_ids = []
    original_on_batch = StreamingJob._on_batch

    def fail_second_batch_once(stream, batch_df, batch_id):
        batch_ids.append(batch_id)
        if batch_ids == [0, 1]:
            raise OSError("made to fail")
        original_on_batch(stream, batch_df, batch_id)

    monkeypatch.setattr(StreamingJob, "_on_batch", fail_second_batch_once)
    with pytest.raises(Exception, match="made to fail"):
        job(spark, str(tmp_path), f"{tmp_path}/output", files_per_batch=1)
    result_df = job(spark, str(tmp_path), f"{tmp_path}/output", files_per_batch=1)
    assert batch_ids == [0, 1, 1, 2]
    assert_same_rows(result_df, run_sql(tmp_path, get_reference_sql(job)))


def test_processing_time_trigger_runs_one_micro_batch_per_file(spark, tmp_path):
    for batch_idx in range(NUM_BATCHES):
        write_input_batch(tmp_path, batch_idx, in_arrival_order=False)
    vectors = filter_valid_wide_vectors(
        stream_table(spark, str(tmp_path), "wide_vectors", files_per_batch=1)
    )
    job = ScalerStatisticsStream(vectors, f"{tmp_path}/output")
    query = job.start(processingTime="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    assert (
        sum(progress.numInputRows > 0 for progress in query.recentProgress)
        == NUM_BATCHES
    )
    assert_same_rows(
        job.result(), run_sql(tmp_path, get_reference_sql(streams.stream_scaler_stats))
    )


def test_most_duplicates_are_dropped_before_stateful_deduplication(spark, tmp_path):
    entries = [(n, 1, 1, 0.5, START) for n in range(10)]
    write_rows(
        tmp_path / "score_log.parquet", "score_log", entries + entries[:1] * 25_000
    )
    job = DailyConfusionStream(
        stream_table(spark, str(tmp_path), "score_log"), f"{tmp_path}/out"
    )
    query = job.start(availableNow=True)
    query.awaitTermination()
    state_metrics = [
        operator.customMetrics for operator in query.lastProgress.stateOperators
    ]
    assert (
        sum(metrics.get("numDroppedDuplicateRows", 0) for metrics in state_metrics) == 2
    )
    assert job.result().first().tp == 10


def run_and_count_state_partitions(spark, job, data_dir, output_dir):
    """Run the job, verify its output and return the partition count of each stateful operator."""
    original_conf = spark.conf.getAll
    assert_same_rows(
        job(spark, data_dir, str(output_dir)), run_sql(data_dir, get_reference_sql(job))
    )
    assert spark.conf.getAll == original_conf
    operator_dirs = (output_dir / "progress" / "state").iterdir()
    return [len(list(operator_dir.glob("[0-9]*"))) for operator_dir in operator_dirs]


def test_zip_labels_uses_fewer_state_than_shuffle_partitions(
    spark, awkward_dir, tmp_path, settings
):
    settings("spark.sql.shuffle.partitions", 24)
    assert run_and_count_state_partitions(
        spark, streams.stream_zip_labels, awkward_dir, tmp_path
    ) == [8, 8]


def test_daily_confusion_keeps_state_partition_count_across_restarts(
    spark, tmp_path, settings
):
    job = streams.stream_confusion_daily
    for batch_idx, num_partitions in enumerate([24, 3]):
        settings("spark.sql.shuffle.partitions", num_partitions)
        write_input_batch(tmp_path, batch_idx, in_arrival_order=False)
        assert run_and_count_state_partitions(
            spark, job, str(tmp_path), tmp_path / "output"
        ) == [8, 8]


def test_large_backlog_is_fully_processed_in_few_micro_batches(spark, tmp_path):
    for file_idx in range(25):
        entries = [
            (n, n % 3, n % 2, n - 9.5, START + 5 * n * HOUR)
            for n in (file_idx, file_idx // 2)
        ]
        write_rows(
            tmp_path / "score_log.parquet" / f"{file_idx}.parquet", "score_log", entries
        )
    job = streams.stream_confusion_daily
    result_df = job(spark, str(tmp_path), f"{tmp_path}/output")
    assert_same_rows(result_df, run_sql(tmp_path, get_reference_sql(job)))
    assert len(list((tmp_path / "output" / "progress" / "commits").glob("[0-9]*"))) == 4


def test_stream_can_be_created_before_source_table_exists(spark, tmp_path):
    job = DailyConfusionStream(
        stream_table(spark, str(tmp_path), "score_log"), f"{tmp_path}/out"
    )
    write_rows(tmp_path / "score_log.parquet", "score_log", [(1, 1, 1, 0.5, START)])
    assert job.catch_up().first().tp == 1


def test_models_are_not_broadcast_per_micro_batch(
    spark, awkward_dir, tmp_path, monkeypatch
):
    plans, original_append = [], StoredTable.append

    def spy_append(table, batch_df, batch_id):
        plans.append(get_physical_plan(batch_df))
        original_append(table, batch_df, batch_id)

    monkeypatch.setattr(StoredTable, "append", spy_append)
    job = streams.stream_predict
    assert_same_rows(
        job(spark, awkward_dir, str(tmp_path)),
        run_sql(awkward_dir, get_reference_sql(job)),
    )
    assert plans and all("SortMergeJoin [dataset_id" in plan for plan in plans)


def test_day_boundaries_are_independent_of_session_time_zone(
    spark, awkward_dir, settings
):
    settings("spark.sql.session.timeZone", "Asia/Tokyo")
    job = streams.stream_confusion_daily
    original_conf = spark.conf.getAll
    assert_same_rows(
        job(spark, awkward_dir), run_sql(awkward_dir, get_reference_sql(job))
    )
    assert spark.conf.getAll == original_conf
