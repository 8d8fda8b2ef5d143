"""Platt scaling: fit a logistic curve from decision value to probability for each classifier.

A classifier whose scores fit in a single task is calibrated in that task. Larger ones stay
distributed and run the same Newton iterations together, sharing one pass per iteration.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp

from hingeline.operators.evaluation import filter_binary_scores
from hingeline.operators.partitioning import lookup_join, split_off_hot_groups
from hingeline.operators.small_groups import reduce_groups
from hingeline.sources.tables import create_small_table
from hingeline.training.blocks import Block, row_blocks
from hingeline.workspace import cached, write_and_reread

_CURVE_SCHEMA = "slope double, intercept double"
_MAX_PASSES = 200
# One extreme outlier makes the loss plateau for many steps before the other scores affect it, so
# a looser tolerance would stop prematurely.
_TOLERANCE = 1e-15
_DAMPING = 1e-12


def fit_calibration_curves(scored: DataFrame, key: str) -> DataFrame:
    """Return ``(key, slope, intercept)`` for each key that has a finite score with label 0 or 1.

    The curve minimises the cross-entropy against Laplace-smoothed targets, which keeps its
    coefficients finite for single-class or separable data (Platt, 1999). If all scores are equal,
    the slope is 0.
    """
    with cached(filter_binary_scores(scored).select(key, "label", "score")) as rows:
        small_groups, large_groups = split_off_hot_groups(rows, key)
        curves = reduce_groups(small_groups, [key], _fit_in_task, _CURVE_SCHEMA)
        if large_groups is not None:
            curves = curves.unionByName(_fit_distributed(large_groups, key))
        return write_and_reread(curves)


def with_probability(scored: DataFrame, curves: DataFrame, key: str) -> DataFrame:
    """Add ``slope``, ``intercept`` and the class 1 ``probability``, or nulls if no curve exists."""
    logit = col("slope") * col("score") + col("intercept")
    joined = lookup_join(scored, curves, [key], "left")
    return joined.withColumn("probability", 1 / (1 + exp(-logit)))


def _fit_in_task(rows: pa.Table) -> dict:
    labels = rows["label"].to_numpy()
    scores = rows["score"].to_numpy()
    block = {
        "number": np.zeros(len(rows), int),
        "label": labels,
        "features": scores[:, None],
    }
    stats = np.array([[len(rows)], [labels.sum()], [scores.min()], [scores.max()]])
    [slope], [intercept] = _minimise_cross_entropy(*stats, lambda map_fn: map_fn(block))
    return {"slope": slope, "intercept": intercept}


def _fit_distributed(rows: DataFrame, key: str) -> DataFrame:
    spark = rows.sparkSession
    key_schema = rows.select(key).schema.toDDL()
    group_stats = rows.groupBy(key).agg(
        count("*"), F.sum("label"), F.min("score"), F.max("score")
    )
    keys, *stats = zip(*group_stats.collect())
    group_indices = create_small_table(
        spark, f"{key_schema}, number int", keys, range(len(keys))
    )
    indexed = lookup_join(rows, group_indices, [key])
    examples = indexed.select("number", "label", array("score").alias("features"))
    with row_blocks(examples, values_per_row=32) as blocks:
        curves = _minimise_cross_entropy(*np.array(stats, float), blocks.sum)
    return create_small_table(spark, f"{key_schema}, {_CURVE_SCHEMA}", keys, *curves)


def _minimise_cross_entropy(
    n: np.ndarray,
    positives: np.ndarray,
    min_scores: np.ndarray,
    max_scores: np.ndarray,
    sum_blocks: Callable,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each group's slope and intercept using Newton's method with backtracking.

    ``sum_blocks`` sums a function over all blocks. Scores are first scaled to [-1, 1] to avoid
    overflow. A step that increases a group's loss is retried at a quarter of its size.
    """
    origins = np.clip(0, min_scores, max_scores)
    scales = np.where(
        min_scores < max_scores,
        np.maximum(max_scores - origins, origins - min_scores),
        1,
    )
    targets = np.column_stack(
        [1 / (n - positives + 2), (positives + 1) / (positives + 2)]
    )
    curves, steps = np.zeros((2, 2, len(n)))
    losses, gains = np.full((2, len(n)), np.inf)
    for _ in range(_MAX_PASSES):
        loss, *derivatives = (
            sum_blocks(
                partial(
                    _sum_loss_and_derivatives, curves + steps, origins, scales, targets
                )
            )
            / n
        )
        accepted, (step, gain) = loss <= losses, _newton_step(*derivatives)
        curves = np.where(accepted, curves + steps, curves)
        losses = np.where(accepted, loss, losses)
        steps = np.where(accepted, step, steps / 4)
        gains = np.where(accepted, gain, gains / 4)
        if gains.max() < _TOLERANCE:
            break
    slopes = curves[0] / scales
    return slopes, curves[1] - slopes * origins


def _sum_loss_and_derivatives(
    curves: np.ndarray,
    origins: np.ndarray,
    scales: np.ndarray,
    targets: np.ndarray,
    block: Block,
) -> np.ndarray:
    """Sum the loss, the two gradient components and the three Hessian entries per group."""
    group = block["number"]
    x = (block["features"][:, 0] - origins[group]) / scales[group]
    target = targets[group, block["label"]]
    logit = curves[0, group] * x + curves[1, group]
    positive_loss = np.logaddexp(0, -logit)
    negative_loss = np.logaddexp(0, logit)
    loss = target * positive_loss + (1 - target) * negative_loss
    error = np.exp(-positive_loss) - target
    curvature = np.exp(-positive_loss - negative_loss)
    terms = loss, error * x, error, curvature * x * x, curvature * x, curvature
    return np.array([np.bincount(group, term, len(origins)) for term in terms])


def _newton_step(
    grad_slope, grad_intercept, hess_slope, hess_cross, hess_intercept
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's Newton step and its gain, twice the predicted loss reduction."""
    mean = hess_cross / np.maximum(hess_intercept, 1e-300)
    slope = (mean * grad_intercept - grad_slope) / np.maximum(
        hess_slope * (1 + _DAMPING) - mean * hess_cross, 1e-300
    )
    intercept = -grad_intercept / np.maximum(hess_intercept, 1e-300) - mean * slope
    return (
        np.array([slope, intercept]),
        -slope * grad_slope - intercept * grad_intercept,
    )
