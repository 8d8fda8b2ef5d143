"""Gradient descent with checkpointing, so that interrupted training can be resumed."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, desc, sort_array, struct

from hingeline.sources.stored_table import StoredTable
from hingeline.sources.tables import create_small_table
from hingeline.training.blocks import row_blocks
from hingeline.training.descent import TrainingProblem, run_gradient_descent

PROGRESS_SCHEMA = "iteration int, pos int, weight double"


def run_resumable_descent(
    examples: DataFrame,
    problem: TrainingProblem,
    progress_table: StoredTable,
    save_every: int = 10,
) -> None:
    """Train on ``(y, features)`` rows until ``progress_table`` contains every iteration.

    The weights from each step are stored as ``(iteration, pos, weight)`` rows. A step depends
    only on the previous weights, so a resumed run matches an uninterrupted one.
    """
    config = problem.descent
    completed_iterations, initial_weights = _load_latest_checkpoint(progress_table)
    if completed_iterations >= config.iterations:
        return
    with row_blocks(examples) as blocks:
        for start_iteration in range(
            completed_iterations, config.iterations, save_every
        ):
            interval_config = replace(
                config, iterations=min(save_every, config.iterations - start_iteration)
            )
            [history] = run_gradient_descent(
                blocks, [replace(problem, descent=interval_config)], initial_weights
            )
            weights_by_step = np.array(history.path[1:])
            step, position = np.indices(weights_by_step.shape).reshape(2, -1)
            columns = start_iteration + 1 + step, position, weights_by_step.ravel()
            progress_table.append(
                create_small_table(progress_table.spark, PROGRESS_SCHEMA, *columns),
                start_iteration,
            )
            initial_weights = [history.weights]


def _load_latest_checkpoint(
    progress_table: StoredTable,
) -> tuple[int, list[np.ndarray] | None]:
    if not progress_table.exists():
        return 0, None
    weights = sort_array(collect_list(struct("pos", "weight")))["weight"]
    checkpoints = (
        progress_table.read().groupBy("iteration").agg(weights.alias("weights"))
    )
    latest = checkpoints.orderBy(desc("iteration")).first()
    return latest.iteration, [np.array(latest.weights)]
