"""Physical plan tests for column pruning, predicate pushdown and shuffle avoidance."""

import pytest

from hingeline import plans
from tests.support import get_physical_plan


@pytest.fixture
def plan_of(spark, small_dir, settings):
    settings("spark.sql.maxMetadataStringLength", 1000)
    return lambda name: get_physical_plan(plans.jobs()[name](spark, small_dir))


@pytest.mark.parametrize("name", ["training_rows", "svm_fit_per_dataset"])
def test_text_and_timestamp_columns_are_pruned(plan_of, name):
    plan = plan_of(name)
    assert "FileScan" in plan
    assert not [
        column for column in ("notes", "observed_at", "arrived_at") if column in plan
    ]


@pytest.mark.parametrize(
    "name", ["gen_moons", "map_cubic", "select_features", "standard_scale"]
)
def test_row_wise_jobs_run_in_jvm_without_shuffle(plan_of, name):
    plan = plan_of(name)
    assert "Exchange" not in plan and "Arrow" not in plan


def test_null_label_filter_is_pushed_down(plan_of):
    assert (
        "IsNotNull(label)" in plan_of("select_landmarks").partition("PushedFilters")[2]
    )
