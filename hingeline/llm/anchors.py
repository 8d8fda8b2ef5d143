"""Split texts into runs of sliding windows so that identical windows always share a key.

A *window* is a fixed number of consecutive bytes. Its *anchor* (minimizer) is the minimum hash of
its substrings one third as long (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Adjacent
windows usually share an anchor, so one run represents dozens of windows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from hingeline.llm.batches import sorted_distinct, is_run_start

MAX_WINDOW_BYTES = 2**15
# Periodic text has a single anchor throughout, so its runs are split at roughly this length.
MAX_RUN_LENGTH = 1024

_CHUNK_SIZE = 2**15
_POSITION_BITS = 16
_HASH_BASE = 0x9E3779B97F4A7C15


class AnchorRuns(NamedTuple):
    """Parallel arrays of runs: windows starting in ``[start, stop)`` of ``row`` share ``anchor``.

    A run can contain duplicate windows only if it is ``periodic``.
    """

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> AnchorRuns:
    """Return runs covering every text window once. ``data`` must be at least one window long."""
    changes, anchors = _anchor_changes(data, window_size)
    ends = offsets[1:] - window_size + 1
    has_window = ends > offsets[:-1]
    splits = sorted_distinct(
        np.concatenate([changes, offsets[:-1][has_window], ends[has_window]])
    )
    row = np.searchsorted(offsets, splits[:-1], "right") - 1
    valid_idx = np.flatnonzero(splits[:-1] < ends[row])
    row = row[valid_idx]
    anchor = anchors[np.searchsorted(changes, splits[valid_idx], "right") - 1]
    start = splits[valid_idx] - offsets[row]
    stop = splits[valid_idx + 1] - offsets[row]

    is_start = is_run_start(row) | is_run_start(anchor)
    is_start |= is_run_start(start // MAX_RUN_LENGTH)
    first = np.flatnonzero(is_start)
    last = np.flatnonzero(np.roll(is_start, -1))
    return AnchorRuns(row[first], start[first], stop[last], anchor[first], last > first)


def _anchor_changes(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the leftmost minimizer moves, and its hash at each one."""
    ngram_size = max(1, window_size // 3)
    max_length = _CHUNK_SIZE + window_size
    powers = np.cumprod(np.full(max_length, _HASH_BASE, np.uint64))
    inverses = np.cumprod(
        np.full(max_length, pow(_HASH_BASE, -1, 2**64), np.uint64)
    ) * np.uint64(_HASH_BASE)
    positions = np.arange(max_length, dtype=np.uint64)

    changes, anchors = [], []
    for chunk_start in range(0, len(data) - window_size + 1, _CHUNK_SIZE):
        chunk = data[chunk_start : chunk_start + max_length - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(powers[: len(chunk)] * chunk, out=prefix_sums[1:])
        hashes = prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
        hashes *= inverses[: len(hashes)]
        packed_keys = (
            hashes >> _POSITION_BITS << _POSITION_BITS | positions[: len(hashes)]
        )
        minimizers = _sliding_minimum(packed_keys, window_size - ngram_size + 1)
        change_idx = np.flatnonzero(is_run_start(minimizers))
        changes.append(chunk_start + change_idx)
        anchors.append((minimizers[change_idx] >> _POSITION_BITS).astype(np.int64))
    return np.concatenate(changes), np.concatenate(anchors)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
