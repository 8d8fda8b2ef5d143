"""Suffix array and bounded longest common prefix (LCP) array for one block of text.

LCP values are computed from the Burrows-Wheeler transform (BWT), following Beller, Gog, Ohlebusch
and Schnattinger, "Computing the longest common prefix array based on the Burrows-Wheeler
transform", 2013. They are found in increasing order, so the search can stop at the required length.
"""

from __future__ import annotations

import numpy as np

from hingeline.llm.batches import concat_ranges, is_run_start

# The alphabet is all bytes plus a separator and a sentinel, so seven symbols fit in an int64.
_SYMBOL_BITS = 9
_SYMBOLS_PER_WORD = 7


def first_occurrences(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions where each substring of ``length`` symbols first occurs.

    ``symbols`` must be 16-bit integers below 512, ending in a 0 sentinel that occurs nowhere else.
    """
    suffixes = suffix_array(symbols)
    lcp = bounded_common_prefixes(symbols[suffixes - 1], length)
    is_first = np.zeros(len(symbols), bool)
    is_first[np.minimum.reduceat(suffixes, np.flatnonzero(lcp < length))] = True
    return is_first


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size = len(symbols)
    keys = np.zeros(size, np.int64)
    for shift in range(_SYMBOLS_PER_WORD):
        keys <<= _SYMBOL_BITS
        keys[: max(size - shift, 0)] |= symbols[shift:]

    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    prefix_length = _SYMBOLS_PER_WORD
    while len(tied):
        order = np.argsort(keys)
        starts = suffixes[tied] = suffixes[tied][order]
        is_bucket_start = is_run_start(keys[order])
        ranks[starts] = np.maximum.accumulate(tied * is_bucket_start)
        still_tied = np.flatnonzero(
            ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        )
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = ranks[starts] * size + ranks[starts + prefix_length]
        prefix_length *= 2
    return suffixes


def bounded_common_prefixes(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix with its predecessor, capped at ``limit``.

    Level ``n`` holds intervals of suffixes that share ``n`` symbols. Each is extended backward by
    every symbol in its BWT range. If a new interval ends at a boundary not reached at an earlier
    level, the LCP at that boundary is ``n``. Only those intervals advance to the next level.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    is_bucket_start = is_run_start(bwt[symbol_order])
    lf_mapping, prev_pos, next_pos = np.empty((3, size), np.int32)
    lf_mapping[symbol_order] = np.arange(size)
    prev_pos[symbol_order] = np.where(is_bucket_start, -1, np.roll(symbol_order, 1))
    next_pos[symbol_order] = np.where(
        np.roll(is_bucket_start, -1), size, np.roll(symbol_order, -1)
    )

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    lows = np.array([0], np.int32)
    highs = np.array([size], np.int32)
    for length in range(limit):
        widths = highs - lows
        rows = concat_ranges(lows, widths)
        first_rows = rows.compress(prev_pos[rows] < np.repeat(lows, widths))
        last_rows = rows.compress(next_pos[rows] >= np.repeat(highs, widths))
        # Intervals within a level are disjoint, so sorting aligns each start with its end.
        lows = np.sort(lf_mapping[first_rows])
        highs = np.sort(lf_mapping[last_rows]) + 1
        unvisited = np.flatnonzero(lcp[highs] == limit)
        if not len(unvisited):
            break
        lows, highs = lows[unvisited], highs[unvisited]
        lcp[highs] = length
    return lcp[:size]
