"""Exact substring deduplication: remove long substrings that occur earlier in the corpus.

No global suffix array is built. Identical windows have identical anchors, so the index can be
partitioned into independent blocks:

1. Split texts into runs of windows that share an anchor. Runs with a unique anchor cannot contain
   duplicates and are filtered out without shuffling any text.
2. Shuffle the bytes of the remaining runs, called *pieces*, by anchor. Index each block of distinct
   pieces and use its Burrows-Wheeler transform to find the first occurrence of each window.
3. Mark all other windows in those runs as duplicates. Hashes are used only for partitioning;
   matching compares the actual bytes.

Skewed anchors that exceed the block size limit, such as those of boilerplate lines, are exploded
into individual windows instead, and an aggregation finds the first occurrence of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    length,
    lit,
    sequence,
    struct,
    substring,
    when,
)

from hingeline.llm.anchors import MAX_WINDOW_BYTES, find_anchor_runs
from hingeline.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    map_group_batches,
    factorize,
    iter_chunk_ranges,
    concat_ranges,
    make_row_udf,
    is_run_start,
)
from hingeline.llm.burrows_wheeler import first_occurrences
from hingeline.llm.documents import (
    KEY,
    join_on_document_key,
    document_key,
    unique_column_name,
    text_bytes,
)
from hingeline.operators.partitioning import repartition_for_compute
from hingeline.workspace import scratch_tables, write_and_reread

MIN_BYTES = 100
# Sized so that a block's index fits in the CPU cache.
BLOCK_BYTES = 2**17
# Maximum bytes per anchor in a block. The index needs about 100x this much memory.
MAX_ANCHOR_BYTES = 2**20

_RUN = "id long, version long, start int, stop int"
_SPANS = "array<struct<start: int, stop: int>>"
_END_MARK, _SEPARATOR, _FIRST_BYTE = 0, 1, 2


def find_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Add ``spans``: the maximal byte ranges ``[start, stop)`` that duplicate earlier text.

    A UTF-8 byte is in a span if it belongs to a substring of ``min_bytes`` that also starts in a
    document with a smaller id, or earlier in the same document. Matches may overlap but never cross
    documents. Null, empty and short texts have no spans, and long texts are never truncated.
    Duplicate rows count as one document and do not match each other. Different texts with the same
    id are ordered by hash, and null ids sort last. Empty input returns an empty DataFrame, and an
    existing ``spans`` column is overwritten.
    """
    joined = join_on_document_key(docs, _span_table(docs, min_bytes))
    return joined.withColumn("spans", coalesce("spans", array().cast(_SPANS)))


def remove_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text``; other columns are unchanged.

    Partially covered characters are removed entirely to keep the text valid UTF-8. All rows are
    preserved, even if their text becomes empty, and null text stays null.
    """
    spans_col = unique_column_name(docs, "spans")
    joined = join_on_document_key(
        docs, _span_table(docs, min_bytes).withColumnRenamed("spans", spans_col)
    )
    has_spans = col(spans_col).isNotNull()
    deduped = make_row_udf(_text_outside_spans, "string")(
        when(has_spans, text_bytes()), spans_col
    )
    return joined.withColumn(
        "text", when(has_spans, deduped).otherwise(col("text"))
    ).drop(spans_col)


def bytes_outside_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside ``spans``. The result may not be valid UTF-8."""
    return make_row_udf(lambda *row: b"".join(_iter_gaps(*row)), "binary")(data, spans)


def _span_table(docs: DataFrame, window: int) -> DataFrame:
    """Return ``(*KEY, spans)`` for documents that may contain repeated spans."""
    if not 1 <= window <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_WINDOW_BYTES}")
    texts = docs.select(*document_key(), text_bytes().alias("data"))
    with scratch_tables(docs.sparkSession) as materialize:
        runs = materialize(_runs_with_shared_anchors(texts, window))
        piece_bytes = F.sum(col("stop") - col("start") + window).alias("bytes")
        anchor_sizes = runs.groupBy("anchor").agg(piece_bytes)
        hot_keys = materialize(
            anchor_sizes.filter(col("bytes") > MAX_ANCHOR_BYTES).select("anchor")
        )

        pieces = _extract_run_bytes(
            texts, runs.join(hot_keys, "anchor", "anti"), window
        )
        first_seen = map_group_batches(
            pieces, ["anchor"], partial(_index_blocks, window), _RUN
        )
        if not hot_keys.isEmpty():
            skewed_pieces = _extract_run_bytes(
                texts, runs.join(hot_keys, "anchor", "semi"), window
            )
            first_seen = first_seen.unionByName(
                _aggregate_first_windows(skewed_pieces, window)
            )

        flagged_runs = runs.select(
            *first_seen.columns, lit(False).alias("is_first")
        ).unionByName(materialize(first_seen).withColumn("is_first", lit(True)))
        doc_runs = collect_set(struct("start", "stop", "is_first"))
        spans = arrow_udf(lambda batch: _build_repeat_spans(batch, window), _SPANS)(
            doc_runs
        )
        return write_and_reread(flagged_runs.groupBy(*KEY).agg(spans.alias("spans")))


def _runs_with_shared_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Return the runs whose anchor occurs at least twice in the corpus.

    Only an anchor's first two occurrences per batch need to be counted across batches. Later ones
    are already known to be shared, so they are salted to prevent skew from frequent anchors.
    """

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_binary_array(batch["data"])
            if len(data) < window:
                continue
            runs = find_anchor_runs(data, offsets, window)
            # A periodic run contains its anchor twice, so emit it twice.
            run_idx = np.repeat(np.arange(len(runs.row)), 1 + runs.periodic)
            columns = {
                **{name: batch[name].take(runs.row[run_idx]) for name in KEY},
                "start": runs.start[run_idx].astype(np.int32),
                "stop": runs.stop[run_idx].astype(np.int32),
                "anchor": runs.anchor[run_idx],
                "salt": _occurrence_numbers(runs.anchor[run_idx]) // 2,
            }
            yield pa.record_batch(columns)

    # Sort so that batches, and therefore salts, are deterministic across task retries.
    runs = texts.sortWithinPartitions(*KEY).mapInArrow(
        extract_runs, f"{_RUN}, anchor long, salt int"
    )
    counted = runs.withColumn(
        "met", count("*").over(Window.partitionBy("anchor", "salt"))
    )
    return counted.filter((col("salt") > 0) | (col("met") > 1)).drop("salt", "met")


def _occurrence_numbers(values: np.ndarray) -> np.ndarray:
    """Assign zero-based row numbers within each group of equal values."""
    order = np.argsort(values)
    indices = np.arange(len(values), dtype=np.int32)
    row_numbers = np.empty_like(indices)
    row_numbers[order] = indices - np.maximum.accumulate(
        indices * is_run_start(values[order])
    )
    return row_numbers


def _extract_run_bytes(texts: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """Return ``(*KEY, start, anchor, piece)`` with the bytes covered by each run's windows."""

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_binary_array(batch["data"])
            rows = batch["runs"].value_parent_indices().to_numpy()
            start, stop, anchor = (
                field.to_numpy() for field in batch["runs"].flatten().flatten()
            )
            lengths = stop - start + window - 1
            for chunk_start, chunk_stop in iter_chunk_ranges(
                lengths_to_offsets(lengths), MAX_ANCHOR_BYTES
            ):
                chunk = slice(chunk_start, chunk_stop)
                piece_bytes = data[
                    concat_ranges(offsets[rows[chunk]] + start[chunk], lengths[chunk])
                ]
                columns = {
                    **{name: batch[name].take(rows[chunk]) for name in KEY},
                    "start": start[chunk],
                    "anchor": anchor[chunk],
                    "piece": to_binary_array(
                        piece_bytes, lengths_to_offsets(lengths[chunk])
                    ).cast(pa.binary()),
                }
                yield pa.record_batch(columns)

    run = struct("start", "stop", "anchor")
    doc_runs = runs.groupBy(*KEY).agg(collect_set(run).alias("runs"))
    schema = "id long, version long, start int, anchor long, piece binary"
    return (
        texts.dropDuplicates(KEY).join(doc_runs, KEY).mapInArrow(extract_pieces, schema)
    )


def _index_blocks(
    window: int, pieces: pa.RecordBatch, groups: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Index each block of anchors and yield its runs of first-occurrence windows."""
    _, offsets = flatten_binary_array(pieces["piece"])
    for start, stop in iter_chunk_ranges(offsets[groups], BLOCK_BYTES):
        block = pieces.slice(groups[start], groups[stop] - groups[start])
        block = block.sort_by([(name, "ascending") for name in (*KEY, "start")])
        _, unique_idx = np.unique(factorize(block["piece"]), return_index=True)
        yield _find_first_windows(block.take(unique_idx), window)


def _find_first_windows(block: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Find a block's runs of first-occurrence windows. Its pieces must be in corpus order."""
    data, offsets = flatten_binary_array(block["piece"])
    symbols = np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
    symbols[-1] = _END_MARK
    piece_starts = offsets[:-1] + np.arange(len(block))
    is_window = np.zeros(len(symbols), bool)
    is_window[concat_ranges(piece_starts, np.diff(offsets) - window + 1)] = True

    edges = np.flatnonzero(
        np.diff(is_window & first_occurrences(symbols, window), prepend=False)
    )
    piece_idx = np.searchsorted(piece_starts, edges[::2], "right") - 1
    shift = (block["start"].to_numpy() - piece_starts)[piece_idx]
    columns = {
        **{name: block[name].take(piece_idx) for name in KEY},
        "start": (edges[::2] + shift).astype(np.int32),
        "stop": (edges[1::2] + shift).astype(np.int32),
    }
    return pa.record_batch(columns)


def _aggregate_first_windows(pieces: DataFrame, window: int) -> DataFrame:
    """Find the first occurrence of each window in ``pieces`` using skew-resistant aggregations."""

    def keep_first_occurrence(df: DataFrame) -> DataFrame:
        first_position = F.min(struct(*KEY, "start")).alias("place")
        return df.groupBy("piece").agg(first_position).select("piece", "place.*")

    offsets = explode(sequence(lit(0), length("piece") - window)).alias("offset")
    windows = repartition_for_compute(
        keep_first_occurrence(pieces), [*KEY, "start"]
    ).select("*", offsets)
    windows = windows.withColumns(
        {
            "piece": substring("piece", col("offset") + 1, window),
            "start": col("start") + col("offset"),
        }
    )
    return keep_first_occurrence(windows).select(
        *KEY, "start", (col("start") + 1).alias("stop")
    )


def _build_repeat_spans(doc_runs: pa.Array, window: int) -> pa.Array:
    """Merge each document's shared-run windows into spans, excluding first occurrences."""
    start, stop, is_first = (
        np.asarray(field) for field in doc_runs.flatten().flatten()
    )
    # Offset documents by 2**32 each so that a single sweep can process them all.
    bases = doc_runs.value_parent_indices().to_numpy() << 32
    edges = np.concatenate([bases + start, bases + stop])
    weights = np.where(is_first, -1, 1)
    order = np.argsort(edges)
    edges = edges[order]
    coverage = np.cumsum(np.concatenate([weights, -weights])[order])
    repeats = np.flatnonzero((coverage[:-1] > 0) & (edges[1:] > edges[:-1]))
    starts = edges[repeats]
    stops = edges[repeats + 1] + window - 1

    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > stops[:-1]
    starts = starts[is_new_span]
    stops = stops[np.roll(is_new_span, -1)]
    offsets = np.searchsorted(starts >> 32, np.arange(len(doc_runs) + 1)).astype(
        np.int32
    )
    fields = [starts.astype(np.int32), stops.astype(np.int32)]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["start", "stop"])
    )


def _iter_gaps(data: bytes, spans: list[dict]) -> Iterator[bytes]:
    position = 0
    for span in spans:
        yield data[position : span["start"]]
        position = span["stop"]
    yield data[position:]


def _text_outside_spans(data: bytes | None, spans: list[dict] | None) -> str | None:
    if data is None:
        return None
    return "".join(gap.decode(errors="ignore") for gap in _iter_gaps(data, spans))
