"""Cache training rows as NumPy blocks for iterative algorithms.

An iterative fit scans the same rows dozens of times and keeps only a model-sized aggregate from
each pass. The rows are therefore converted once to cached blocks of NumPy arrays, and each pass is
a ``treeReduce`` over them. This avoids query planning and code generation, and takes only a few
matrix products per block. If an executor is lost, its blocks are recomputed from lineage.
"""

from __future__ import annotations

import gc
import math
import operator
import pickle
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from hingeline.errors import NoTrainingRowsError
from hingeline.matrices import VALUES_PER_BLOCK, MatrixFunction, to_matrix

Block = dict[str, np.ndarray]
Summary = TypeVar("Summary")

BYTES_PER_TASK = 2**27
# Smaller inputs are split further to use idle cores, but below this many values per task the
# overhead outweighs the benefit.
MIN_VALUES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class RowBlocks:
    """Cached blocks, each holding a ``features`` matrix and one vector per remaining column."""

    blocks: RDD[Block]
    rows: int
    width: int

    def width_under(self, basis: MatrixFunction) -> int:
        return basis(np.zeros((1, self.width))).size

    def sum(self, map_fn: Callable[[Block], Summary]) -> Summary:
        return self.reduce(map_fn, operator.add)

    def reduce(
        self,
        map_fn: Callable[[Block], Summary],
        merge_fn: Callable[[Summary, Summary], Summary],
    ) -> Summary:
        def map_partition(blocks: Iterator[Block]) -> Iterator[Summary]:
            freeze_gc()
            return map(map_fn, blocks)

        return self.blocks.mapPartitions(map_partition).treeReduce(
            merge_fn, self._tree_depth()
        )

    def _tree_depth(self) -> int:
        """Return the ``treeReduce`` depth that limits fan-in to about 256 partial results."""
        return max(1, math.ceil(math.log(self.blocks.getNumPartitions(), 256)))


@contextmanager
def row_blocks(rows: DataFrame, values_per_row: int = 8) -> Iterator[RowBlocks]:
    """Convert all columns of ``rows`` to blocks and cache them until the context exits.

    ``values_per_row`` estimates how many values a pass computes per row. It is only used to size
    blocks and tasks.
    """
    rows_per_block = max(1, VALUES_PER_BLOCK // max(values_per_row, 1))

    def serialise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), rows_per_block):
                yield _serialise_block(batch.slice(start, rows_per_block))

    with ExitStack() as stack:

        def cache(blocks: RDD[Block]) -> RDD[Block]:
            stack.callback(blocks.unpersist)
            return blocks.persist(StorageLevel.MEMORY_AND_DISK)

        serialised = rows.mapInArrow(serialise_batches, "packed binary")
        blocks = cache(serialised.rdd.map(lambda row: pickle.loads(row.packed)))
        partition_stats = blocks.mapPartitions(_collect_partition_stats).collect()
        if not partition_stats:
            raise NoTrainingRowsError()
        row_counts, byte_counts, widths = zip(*partition_stats)
        width, *other_widths = set.union(*widths)
        if other_widths:
            raise ValueError("feature vectors must be present and equally long")

        tasks_by_compute = math.ceil(
            sum(row_counts) * max(values_per_row, width) / MIN_VALUES_PER_TASK
        )
        tasks_by_bytes = math.ceil(sum(byte_counts) / BYTES_PER_TASK)
        num_tasks = max(
            tasks_by_bytes, min(tasks_by_compute, blocks.context.defaultParallelism), 1
        )
        if num_tasks > len(partition_stats):
            keyed_blocks = blocks.mapPartitionsWithIndex(
                lambda i, part: enumerate(part, i)
            )
            blocks = cache(keyed_blocks.partitionBy(num_tasks, int).values())
        yield RowBlocks(blocks.coalesce(num_tasks), sum(row_counts), width)


def freeze_gc() -> None:
    """Exclude loaded modules from a worker's post-task GC, which can take half of a short pass."""
    if not gc.get_freeze_count():
        gc.freeze()


def _serialise_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    block = {
        name: batch[name].to_numpy()
        for name in batch.column_names
        if name != "features"
    }
    block["features"] = np.asfortranarray(to_matrix(batch["features"]))
    return pa.record_batch({"packed": [pickle.dumps(block)]})


def _collect_partition_stats(
    blocks: Iterator[Block],
) -> list[tuple[int, int, set[int]]]:
    """Return a partition's row count, byte count and vector widths, or ``[]`` if it is empty."""
    num_rows, num_bytes, widths = 0, 0, set()
    for block in blocks:
        num_rows += len(block["features"])
        num_bytes += sum(column.nbytes for column in block.values())
        widths.add(block["features"].shape[1])
    return [(num_rows, num_bytes, widths)] if num_rows else []
