"""Train one linear SVM per group, for many groups with heavily skewed sizes.

A group that fits in a single task is shuffled once and trained entirely in memory.
Larger groups stay distributed and are trained together, sharing one pass per gradient step.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, collect_set, count, lit, struct, to_json

from hingeline.functions.feature_maps import MAX_WEIGHTS, map_terms
from hingeline.functions.margins import signed
from hingeline.functions.vectors import coordinates
from hingeline.operators.partitioning import (
    lookup_join,
    hash_shard,
    split_off_hot_groups,
)
from hingeline.operators.small_groups import reduce_groups
from hingeline.sources.tables import create_small_table
from hingeline.training.blocks import Block, row_blocks
from hingeline.training.descent import DescentConfig
from hingeline.workspace import checkpoint

# Train roughly this many large groups at a time, to keep each pass's weights and sums small.
GROUPS_PER_WAVE = 4096

_SETTINGS = ("feature_map", "weights", "learning_rate", "svm_lambda", "max_iteration")
_FIT_SCHEMA = "n bigint, steps int, weights array<double>"


def fit_per_group(
    points: DataFrame, models: DataFrame, key: str, period: Column | None = None
) -> DataFrame:
    """Fit each group's model by mean-gradient descent and return ``(key, n, steps, weights)``.

    ``models`` has one row per key with ``feature_map``, the initial ``weights``,
    ``learning_rate``, ``svm_lambda`` and ``max_iteration``. An integer ``period``, such as a day,
    splits each group into batches, and the model takes ``max_iteration`` steps on each batch in
    order. Keys with no model or no points are omitted.
    """
    a, b = coordinates("features", range(2))
    period = lit(0) if period is None else period
    columns = {"period": period, "y": signed(col("label")), "a": a, "b": b}
    models = models.select(key, *_SETTINGS)
    rows = checkpoint(points.withColumns(columns).select(key, *columns))
    small_groups, large_groups = split_off_hot_groups(rows, key)
    distributed_fits = (
        [] if large_groups is None else _fit_distributed(large_groups, models, key)
    )
    return reduce(
        DataFrame.unionByName,
        distributed_fits,
        _fit_in_tasks(small_groups, models, key),
    )


def _fit_in_tasks(rows: DataFrame, models: DataFrame, key: str) -> DataFrame:
    """Fit each group within a single task.

    The model is added as an extra row, serialised to one JSON column to keep the point rows narrow.
    """
    model_rows = models.select(key, to_json(struct(*_SETTINGS)).alias("model"))
    combined_rows = rows.unionByName(model_rows, allowMissingColumns=True)
    return reduce_groups(combined_rows, [key], _fit_group, _FIT_SCHEMA)


def _fit_group(rows: pa.Table) -> dict | None:
    columns = np.array([rows[name].to_numpy() for name in ("period", "y", "a", "b")])
    is_model = np.isnan(columns[0])
    if is_model.all() or not is_model.any():
        return None
    model = json.loads(rows["model"][is_model.argmax()].as_py())
    periods, y, a, b = columns[:, ~is_model]
    signed_terms = _compute_signed_terms(model["feature_map"], y, a, b)
    config = _build_descent_config(model)
    weights = np.array(model["weights"], float)
    steps = 0
    for period in np.unique(periods):
        batch = signed_terms.compress(periods == period, axis=1)
        for _ in range(config.iterations):
            weights = config.step(
                weights, _sum_margin_violations(batch, weights), batch.shape[1]
            )
            steps += 1
    return {"n": len(y), "steps": steps, "weights": weights}


def _fit_distributed(rows: DataFrame, models: DataFrame, key: str) -> list[DataFrame]:
    aggregations = count("*").alias("n"), collect_set("period").alias("periods")
    groups = checkpoint(models.join(rows.groupBy(key).agg(*aggregations), key))
    num_batches = math.ceil(groups.count() / GROUPS_PER_WAVE)
    group_batches = (
        groups.filter(hash_shard(key, lit(num_batches)) == i).collect()
        for i in range(num_batches)
    )
    return [
        checkpoint(_fit_group_batch(rows, batch, key))
        for batch in group_batches
        if batch
    ]


def _fit_group_batch(rows: DataFrame, groups: Sequence[Row], key: str) -> DataFrame:
    spark = rows.sparkSession
    key_schema = rows.select(key).schema.toDDL()
    keys = [group[key] for group in groups]
    sizes = [group.n for group in groups]
    index_lookup = create_small_table(
        spark, f"{key_schema}, number int", keys, range(len(groups))
    )
    indexed_rows = lookup_join(rows, index_lookup, [key]).sortWithinPartitions(
        "period", "number"
    )
    examples = indexed_rows.select(
        "number", "period", "y", array("a", "b").alias("features")
    )

    configs = [_build_descent_config(group) for group in groups]
    weights = [np.array(group.weights) for group in groups]
    steps = [0] * len(groups)
    periods = sorted({period for group in groups for period in group.periods})
    with row_blocks(examples, 4 * MAX_WEIGHTS) as blocks:
        for period, iteration in product(
            periods, range(max(config.iterations for config in configs))
        ):
            active_models = {
                group_index: (group.feature_map, weights[group_index])
                for group_index, group in enumerate(groups)
                if iteration < group.max_iteration and period in group.periods
            }
            sums = blocks.sum(
                partial(
                    _sum_block_margin_violations, period, active_models, len(groups)
                )
            )
            for group_index, (_, current_weights) in active_models.items():
                n, violation_sum = (
                    sums[group_index, 0],
                    sums[group_index, 1 : 1 + len(current_weights)],
                )
                weights[group_index] = configs[group_index].step(
                    current_weights, violation_sum, n
                )
                steps[group_index] += 1
    return create_small_table(
        spark, f"{key_schema}, {_FIT_SCHEMA}", keys, sizes, steps, weights
    )


def _sum_block_margin_violations(
    period: int, models: Mapping[int, tuple[str, np.ndarray]], groups: int, block: Block
) -> np.ndarray:
    """Return each group's point count, then its margin-violation sum, for this block and period."""
    sums = np.zeros((groups, 1 + MAX_WEIGHTS))
    in_period = block["period"] == period
    for group_index in models.keys() & np.unique(block["number"][in_period]).tolist():
        (feature_map, weights), in_group = models[group_index], in_period & (
            block["number"] == group_index
        )
        a, b = block["features"].T.compress(in_group, axis=1)
        violation_sum = _sum_margin_violations(
            _compute_signed_terms(feature_map, block["y"][in_group], a, b), weights
        )
        sums[group_index, : 1 + len(violation_sum)] = len(a), *violation_sum
    return sums


def _build_descent_config(model: Row | dict) -> DescentConfig:
    learning_rate = float(model["learning_rate"])
    penalty = float(model["svm_lambda"])
    return DescentConfig(learning_rate, penalty, model["max_iteration"])


def _compute_signed_terms(
    feature_map: str, y: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the feature and intercept terms times ``y``, with shape ``(n_weights, n_points)``."""
    return np.array([*map_terms(feature_map, a, b), np.ones(len(y))]) * y


def _sum_margin_violations(signed_terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return signed_terms @ (weights @ signed_terms < 1)
