"""Reduce a large number of small groups to one row each with NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hingeline.operators.partitioning import repartition_for_compute

_RESULTS_PER_BATCH = 4096


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    reducer: Callable[[pa.Table], dict | None],
    result_schema: str,
) -> DataFrame:
    """Apply ``reducer`` to each group and return the grouping keys with the result columns.

    Keys must not be null, and every group must fit in a task. A result of None produces no row.
    ``applyInArrow`` would send each group to Python as a separate Arrow stream, which costs more
    than reducing a small group, so the rows are sorted by key and groups share batches instead.
    """
    schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(result_schema)])
    arrow_schema = to_arrow_schema(schema)

    def iter_results(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        runs = (run for batch in batches for run in _split_batch_by_keys(batch, keys))
        for key, group_batches in groupby(
            runs, lambda run: {name: run[name][0].as_py() for name in keys}
        ):
            if result := reducer(pa.Table.from_batches(group_batches)):
                yield key | result

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter_results(batches)
        while chunk := list(islice(results, _RESULTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        repartition_for_compute(df, keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(reduce_partition, schema)
    )


def _split_batch_by_keys(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    key_arrays = (batch[name].to_numpy(zero_copy_only=False) for name in keys)
    boundaries = np.flatnonzero(
        np.any([values[1:] != values[:-1] for values in key_arrays], axis=0)
    )
    for start, stop in pairwise([0, *(boundaries + 1).tolist(), len(batch)]):
        yield batch.slice(start, stop - start)
