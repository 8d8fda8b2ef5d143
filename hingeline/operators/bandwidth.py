"""Median pairwise distance, the standard heuristic for a Gaussian kernel's bandwidth."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx, posexplode, when, xxhash64

from hingeline.functions.randomness import DEFAULT_SEED
from hingeline.matrices import to_matrix
from hingeline.operators.partitioning import with_shards
from hingeline.operators.small_groups import reduce_groups

ROWS_PER_SHARD = 100_000
# This many pairs gives the median's rank a standard error of about 0.35%; 3% is over eight sigma.
MIN_PAIRS = 20_000

# Evenly spaced quantiles that summarise a shard's distances; the middle one is the median.
_QUANTILES = (np.arange(101) + 0.5) / 101


def median_distances(
    points: DataFrame, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``(key, n, median_distance)`` for each key with at least two points.

    Points are sorted by hash, and each is paired with enough successors (wrapping around) to reach
    ``MIN_PAIRS``. Every point appears in the same number of pairs, and small groups use all pairs.
    Large groups are split into shards, whose quantiles are pooled.
    """

    def compute_quantiles(shard: pa.Table) -> dict:
        n = len(shard)
        features = to_matrix(shard["features"])[np.argsort(shard["draw"].to_numpy())]
        if n == 1:
            return {"n": n, "quantiles": [None]}
        offsets = np.arange(1, min(math.ceil(MIN_PAIRS / n), n - 1) + 1)
        pair_idx = np.add.outer(offsets, np.arange(n)) % n
        with np.errstate(over="ignore"):
            sq_dists = np.sort(
                sum(np.square(col[pair_idx] - col) for col in features.T), None
            )
        return {
            "n": n,
            "quantiles": np.sqrt(sq_dists[(_QUANTILES * len(sq_dists)).astype(int)]),
        }

    hashed_df = points.select(
        key, "id", "features", xxhash64(lit(seed), "id").alias("draw")
    )
    sharded_df = with_shards(hashed_df, [key], ROWS_PER_SHARD)
    return (
        reduce_groups(
            sharded_df,
            [key, "shard"],
            compute_quantiles,
            "n bigint, quantiles array<double>",
        )
        .select(key, "n", posexplode("quantiles").alias("place", "distance"))
        .groupBy(key)
        .agg(
            F.sum(when(F.col("place") == 0, F.col("n"))).alias("n"),
            percentile_approx("distance", 0.5).alias("median_distance"),
        )
        .filter(F.col("n") > 1)
    )
