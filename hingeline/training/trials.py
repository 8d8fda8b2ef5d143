"""Model selection: train and evaluate many candidates in shared passes over the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_last, when

from hingeline.functions.feature_maps import MAX_WEIGHTS
from hingeline.functions.margins import signed
from hingeline.functions.metrics import OUTCOMES
from hingeline.operators.evaluation import with_f1
from hingeline.sources.tables import create_small_table
from hingeline.training.blocks import Block, RowBlocks, row_blocks
from hingeline.training.descent import (
    TrainingProblem,
    TrainingHistory,
    run_gradient_descent,
)

_NOT_TESTED = -1


class Split(NamedTuple):
    """Predicates that select a candidate's training rows and test rows."""

    trains: Column
    tests: Column


@dataclass(frozen=True)
class TrialResults:
    """Training histories, and a table of hyperparameters with ``n_train, tp, fp, fn, tn, f1``."""

    traces: dict[tuple, TrainingHistory]
    table: DataFrame

    def ranking(self) -> DataFrame:
        """Sort by descending F1 and add the rank as ``place``. Ties go to lower hyperparameters."""
        sorted_results = self.table.orderBy(
            desc_nulls_last("f1"), *self.table.columns
        ).toArrow()
        ranks = np.arange(1, len(sorted_results) + 1, dtype=np.int32)
        return self.table.sparkSession.createDataFrame(
            sorted_results.append_column("place", [ranks])
        )


def run_trials(
    points: DataFrame,
    splits: Mapping[str, Split],
    candidates: Mapping[tuple, TrainingProblem],
    params_schema: str,
    values_per_row: int = MAX_WEIGHTS,
) -> TrialResults:
    """Train every candidate on labelled ``points`` and compute its hold-out confusion counts.

    A candidate is keyed by its hyperparameters, described by ``params_schema``, and its ``target``
    names one of the ``splits``. The table is read once; all candidates share each pass over it.
    ``values_per_row`` is the approximate number of weights per candidate, used only to size tasks.
    """
    label = col("label")
    columns = {"features": col("features")}
    for name, (is_train, is_test) in splits.items():
        test_label = when(is_test & label.isin(0, 1), label).otherwise(_NOT_TESTED)
        columns[name] = when(is_train, signed(label)).otherwise(0).cast("byte")
        columns[_truth_column(name)] = test_label.cast("byte")

    problems = list(candidates.values())
    rows = points.select(*(column.alias(name) for name, column in columns.items()))
    with row_blocks(rows, values_per_row + len(problems)) as blocks:
        histories = run_gradient_descent(blocks, problems)
        counts = _compute_confusion_counts(
            blocks, problems, [history.weights for history in histories]
        )

    schema = ", ".join(
        [params_schema, *(f"{name} bigint" for name in ("n_train", *OUTCOMES))]
    )
    table = create_small_table(
        points.sparkSession, schema, *zip(*candidates), *counts.T
    )
    return TrialResults(dict(zip(candidates, histories)), with_f1(table))


def _compute_confusion_counts(
    blocks: RowBlocks, problems: Sequence[TrainingProblem], models: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute each candidate's training set size and four confusion counts in a single pass."""

    def evaluate_candidate(
        block: Block, problem: TrainingProblem, weights: np.ndarray
    ) -> list[int]:
        y_true = block[_truth_column(problem.target)]
        is_test = y_true != _NOT_TESTED
        y_true, y_pred = (
            y_true[is_test],
            problem.basis(block["features"][is_test]) @ weights > 0,
        )
        outcome_masks = [
            (y_true == label) & (y_pred == prediction)
            for label, prediction in OUTCOMES.values()
        ]
        return [
            np.count_nonzero(values)
            for values in (block[problem.target], *outcome_masks)
        ]

    return blocks.sum(
        lambda block: np.array(
            [evaluate_candidate(block, *pair) for pair in zip(problems, models)]
        )
    )


def _truth_column(split_name: str) -> str:
    return f"{split_name}_truth"
