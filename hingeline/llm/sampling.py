"""Size-limited deterministic sampling for fitting small models."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, lit, pmod, xxhash64

_HASH_RANGE = 2**52
_OVERSAMPLING = 2


def bounded_sample(df: DataFrame, limit: int, salt: str) -> pa.Table:
    """Collect up to ``limit`` distinct rows, sampled and ordered by a hash of all columns."""
    row_hash = pmod(xxhash64(lit(salt), *df.columns), lit(_HASH_RANGE))
    # Shuffle only about twice the sample size; this margin far exceeds the count's estimation error.
    n_distinct = df.agg(approx_count_distinct(row_hash)).first()[0]
    fraction = min(1.0, (_OVERSAMPLING * limit + 100) / max(n_distinct, 1))
    return (
        df.filter(row_hash < fraction * _HASH_RANGE)
        .distinct()
        .orderBy(row_hash)
        .limit(limit)
        .toArrow()
    )
