"""Deduplicate batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def drop_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, regardless of how late a duplicate arrives.

    Rows with the same key are assumed to be identical. Spark partially deduplicates before the
    shuffle in batch queries but not in streaming, where a heavily duplicated row would overload
    one task. Streams are therefore deduplicated within each Arrow batch first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    prefiltered = (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    )
    return prefiltered.dropDuplicates([key])
