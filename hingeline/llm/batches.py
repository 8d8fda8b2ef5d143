"""Running NumPy over Arrow batches of texts, in portions of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hingeline.operators.partitioning import repartition_for_compute


def make_row_udf(function: Callable, returns: str) -> Callable[..., Column]:
    """A column function that calls ``function`` on each row of an Arrow batch."""
    result_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(result_type)

    def on_batch(*columns: pa.Array) -> pa.Array:
        results = [function(*(value.as_py() for value in row)) for row in zip(*columns)]
        return pa.array(results, arrow_type)

    return arrow_udf(on_batch, result_type)


def make_text_batch_udf(
    function: Callable[[pa.Array], pa.Array], returns: str, portion_bytes: int = 2**18
) -> Callable[[Column], Column]:
    """A column function that gives ``function`` whole binary texts, a portion at a time."""

    def on_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for first, stop in iter_chunk_ranges(
                flatten_binary_array(texts)[1], portion_bytes
            ):
                yield function(texts[first:stop])

    return arrow_udf(on_batches, returns)


def map_group_batches(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``function(batch, bounds)`` on batches of whole groups, by integer ``keys``.

    Group ``g`` is rows ``bounds[g]`` to ``bounds[g + 1]``. Unlike ``applyInArrow``, this costs no
    round trip per group, which suits millions of tiny ones. The caller bounds a group's size.
    """

    def on_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished = []
        for batch in batches:
            batch = pa.concat_batches([*unfinished, batch])
            changes = [is_run_start(batch[key].to_numpy()) for key in keys]
            bounds = np.flatnonzero(np.logical_or.reduce(changes))
            if len(bounds) > 1:
                yield from function(batch.slice(0, bounds[-1]), bounds)
            unfinished = [batch.slice(bounds[-1])]
        for batch in unfinished:
            yield from function(batch, np.array([0, len(batch)]))

    return (
        repartition_for_compute(rows, keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(on_partition, schema)
    )


def flatten_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary array in a row, and the bounds of its values among them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches begins, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of many ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def iter_chunk_ranges(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """``(first, stop)`` of consecutive stretches of at most ``size`` in all, or of a longer one."""
    first = 0
    while first < len(bounds) - 1:
        stop = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        )
        yield first, stop
        first = stop


def is_run_start(values: np.ndarray) -> np.ndarray:
    """True for each value that differs from the one before it, and for the first."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """``np.unique`` by sorting, which is several times faster on integers than its hash table."""
    ordered = np.sort(values)
    return ordered[is_run_start(ordered)]


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """The values numbered from 0 in order of first appearance; only equal ones share a number."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)
