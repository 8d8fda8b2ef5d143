"""Tests for the ``python -m hingeline`` command-line interface."""

import pytest

from hingeline import plans
from hingeline.__main__ import main
from hingeline.sources.stored_table import StoredTable
from tests.awkward_tables import write_rows


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    listed = {
        line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()
    }
    assert listed >= set(plans.jobs())


@pytest.mark.parametrize("job", ["spiral_from_roll", "dataset_shape"])
def test_job_prints_and_writes_result(spark, small_dir, tmp_path, capsys, job):
    main([job, small_dir, "--output", str(tmp_path)])
    result = StoredTable(spark, f"{tmp_path}/returned").read()
    assert result.count() == plans.jobs()[job](spark, small_dir).count()
    assert result.columns[-1] in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("job", "message"),
    [
        ("svm_fit", "no training rows"),
        ("svm_fitt", "unknown job"),
        ("map_cubic", "moons.parquet"),
    ],
)
def test_invalid_input_exits_with_error_message(tmp_path, capsys, job, message):
    write_rows(tmp_path / "blobs.parquet", "blobs", [])
    with pytest.raises(SystemExit) as exc_info:
        main([job, str(tmp_path)])
    assert exc_info.value.code and message in capsys.readouterr().err
