"""Tests for classifier reports not covered by the reference SQL."""

import numpy as np
import pytest

from hingeline.operators.evaluation import confusion_matrix
from hingeline.plans import score_reports
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    create_dataframe,
)


@pytest.mark.parametrize("tables", ["awkward_dir", "large_dir"])
def test_score_quantiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sorted_scores_sql = """
        SELECT run_id, label, list(score ORDER BY score) AS scores
        FROM (SELECT DISTINCT * FROM score_log WHERE isfinite(score) AND label IN (0, 1))
        GROUP BY ALL ORDER BY run_id, label"""
    groups = run_sql(data_dir, sorted_scores_sql).to_pylist()
    result = collect_sorted_rows(score_reports.score_quantiles(spark, data_dir))

    for group, (run_id, label, n, *quantiles) in zip(groups, result, strict=True):
        assert (run_id, label, n) == (
            group["run_id"],
            group["label"],
            len(group["scores"]),
        )
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            ranks = 1 + np.flatnonzero(np.array(group["scores"]) == value)
            assert abs(ranks - probability * n).min() <= 1 + 0.01 * n


def test_ungrouped_multiclass_confusion_matrix(spark):
    predictions = create_dataframe(
        spark, "label int, prediction int", [(2, 2), (2, 2), (2, 4), (None, 0)]
    )
    assert collect_sorted_rows(confusion_matrix(predictions)) == [
        (2, 2, 2),
        (2, 4, 1),
        (4, 2, 0),
        (4, 4, 0),
    ]


def test_filter_outcome_prunes_columns_and_pushes_down_label_filter(
    spark, small_dir, settings
):
    settings("spark.sql.maxMetadataStringLength", 1000)
    scan = get_physical_plan(score_reports.filter_outcome(spark, small_dir)).partition(
        "FileScan"
    )[2]
    assert "scored_at" not in scan
    assert "In(label, [0,1])" in scan.partition("PushedFilters")[2]
