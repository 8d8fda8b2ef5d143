"""Tests for calibration curves against a bisection reference that is robust to score scale."""

import numpy as np
import pytest

from hingeline.operators import partitioning
from hingeline.plans import score_reports
from hingeline.sources import inputs
from tests.awkward_tables import START, write_rows
from tests.support import collect_numpy_arrays


def probability(logits):
    return np.exp(-np.logaddexp(0, -logits))


def loss(logits, targets):
    return np.mean(
        targets * np.logaddexp(0, -logits) + (1 - targets) * np.logaddexp(0, logits)
    )


def root(increasing_fn, bound):
    """Find an increasing function's root by bisection on a sinh scale, which is finest near 0."""
    low, high = -bound, bound
    for _ in range(36):
        middle = (low + high) / 2
        low, high = (
            (low, middle) if increasing_fn(np.sinh(middle)) > 0 else (middle, high)
        )
    return np.sinh(low)


def compute_min_loss(scores, targets):
    x = scores / (abs(scores).max() or 1)

    def fit_logits(slope):
        return slope * x + root(
            lambda intercept: (probability(slope * x + intercept) - targets).sum(), 40
        )

    best_slope = root(lambda slope: (probability(fit_logits(slope)) - targets) @ x, 35)
    return loss(fit_logits(best_slope), targets)


def assert_calibrated(spark, data_dir):
    entries = inputs.load_score_entries(spark, data_dir)
    ids, run_ids, labels, scores = collect_numpy_arrays(
        entries, "entry_id", "run_id", "label", "score"
    )
    ids, run_ids, labels, scores = (
        values[np.isfinite(scores)] for values in (ids, run_ids, labels, scores)
    )
    result = score_reports.calibrate_scores(spark, data_dir)
    actual_ids, actual_run_ids, slopes, intercepts, probabilities = (
        collect_numpy_arrays(result, *result.columns)
    )
    assert (actual_ids == ids).all() and (actual_run_ids == run_ids).all()
    with np.errstate(over="ignore", invalid="ignore"):
        logits = slopes * scores + intercepts
        np.testing.assert_allclose(probabilities, probability(logits), atol=1e-9)

    for run_id in set(run_ids):
        fit_mask = (run_ids == run_id) & np.isin(labels, [0, 1])
        assert (
            np.isfinite([slopes, intercepts])[:, run_ids == run_id] == fit_mask.any()
        ).all()
        if fit_mask.any():
            positives = (labels[fit_mask] == 1).sum()
            negatives = (labels[fit_mask] == 0).sum()
            positive_target = (positives + 1) / (positives + 2)
            negative_target = 1 / (negatives + 2)
            targets = np.where(labels[fit_mask], positive_target, negative_target)
            if len(set(scores[fit_mask])) == 1:
                assert not slopes[fit_mask].any()
                assert probabilities[fit_mask] == pytest.approx(
                    targets.mean(), abs=1e-6
                )
            else:
                assert (
                    loss(logits[fit_mask], targets)
                    < compute_min_loss(scores[fit_mask], targets) + 1e-8
                )


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir", "odd_dir"])
def test_calibration_minimises_log_loss_per_run(spark, request, tables):
    assert_calibrated(spark, request.getfixturevalue(tables))


@pytest.mark.parametrize("rows_in_task", [1, 10**6], ids=["across_tasks", "in_tasks"])
def test_calibrates_extreme_constant_and_separable_scores(
    spark, tmp_path, monkeypatch, rows_in_task
):
    monkeypatch.setattr(partitioning, "MAX_ROWS_IN_TASK", rows_in_task)
    noise = np.random.default_rng(0).normal(size=2000).tolist()
    baseline = [(n % 2, 2.0 * (n % 2) - 1 + jitter) for n, jitter in enumerate(noise)]
    runs = [
        baseline,
        *(baseline + [(1, outlier)] for outlier in (1e3, 1e6, -1e6, 1e12, 1e300)),
        baseline + [(1, 1.7e308), (0, -1.7e308), (None, 1e308)],
        [(label, 1e6 + score) for label, score in baseline],
        [(label, 1e-200 * score) for label, score in baseline],
        [(int(score > 0), score) for _, score in baseline],
        [(1, score) for _, score in baseline[:50]],
        [(n % 3 % 2, 0.1) for n in range(30)],
        [(0, -2.5)],
        [(None, 1.0), (7, 2.0), (1, np.inf)],
    ]
    entries = [
        (run_id, *entry, START)
        for run_id, entries in enumerate(runs)
        for entry in entries
    ]
    rows = [(entry_id, *entry) for entry_id, entry in enumerate(entries)]
    write_rows(tmp_path / "score_log.parquet", "score_log", rows)
    assert_calibrated(spark, str(tmp_path))
