"""Deterministic splits, folds and samples based only on each point's ``id`` and a seed."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod

from hingeline.functions.randomness import (
    DEFAULT_SEED,
    digest,
    is_sampled,
    random_integer,
)
from hingeline.operators.ordering import top_n_per_key

TRAIN_FRACTION = 0.9


def is_training(fraction: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED) -> Column:
    """Return whether a point belongs to the training set."""
    return is_sampled(col("id"), "split", fraction, seed)


def split(
    points: DataFrame, weights: Sequence[float] = (9, 1), seed: int = DEFAULT_SEED
) -> list[DataFrame]:
    """Split all points into disjoint subsets with sizes roughly proportional to ``weights``."""
    if min(weights) < 0 or not any(weights):
        raise ValueError("split weights must not be negative or all zero")
    bounds = list(accumulate(weights, initial=0))
    below_bound = [is_training(bound / bounds[-1], seed) for bound in bounds]
    return [points.filter(upper & ~lower) for lower, upper in pairwise(below_bound)]


def assign_fold(num_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Return a point's 0-based cross-validation fold."""
    return pmod(random_integer(col("id"), "fold", seed), num_folds).cast("int")


def sample_landmarks(points: DataFrame, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample ``n`` points uniformly, or all if there are fewer, in sampling order."""
    return points.orderBy(*_landmark_order(seed)).limit(n)


def sample_landmarks_per_key(
    points: DataFrame, key: str, n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample like ``sample_landmarks`` within each key, with a 1-based row number in ``place``."""
    return top_n_per_key(points, [key], _landmark_order(seed), n)


def _landmark_order(seed: int) -> list[Column]:
    return [digest(col("id"), "landmark", seed), col("id")]
