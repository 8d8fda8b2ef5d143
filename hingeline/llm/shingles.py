"""Similarity sketches and exact intersection counts for sets of word shingles."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from hingeline.llm.batches import (
    lengths_to_offsets,
    factorize,
    concat_ranges,
    sorted_distinct,
)
from hingeline.matrices import mix64

# Two large odd multipliers, from the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_ROUND_STEP = 0xBF58476D1CE4E5B9
# A sketch value packs the round number into its high bits and the hash into this many low bits.
_HASH_BITS = 48
_EMPTY_BIN = 2**64 - 1
_CELLS_PER_PRODUCT = 2**22

MAX_SKETCH_SIZE = 2**14


def padded_words(text: bytes, shingle_size: int) -> list[bytes]:
    """Split into lowercase words, padding a short, non-empty text to exactly one shingle."""
    words = text.lower().split()
    return words + [b""] * (shingle_size - len(words)) if words else []


def window_hashes(words: Sequence[bytes], window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``window_size`` words."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    num_windows = max(len(words) - window_size + 1, 0)
    hashes = word_hashes[:num_windows].copy()
    for shift in range(1, window_size):
        hashes *= _GOLDEN
        hashes += word_hashes[shift : shift + num_windows]
    return hashes


def similarity_sketch(elements: np.ndarray, num_bins: int) -> np.ndarray:
    """Sketch a non-empty set; two sets match in a bin with probability equal to their Jaccard index.

    Implements Dahlgaard, Knudsen and Thorup, "Fast similarity sketching", 2017. In each of
    ``num_bins`` rounds, every element is hashed to one bin, which keeps the minimum value from its
    earliest round. Each bin still empty afterwards gets a dedicated round over all elements. Once
    every bin is filled, later rounds have no effect, so the cost is about
    ``n + num_bins * log(num_bins)`` hashes.
    """
    sketch = np.full(num_bins, _EMPTY_BIN, np.uint64)
    rounds_per_batch = math.ceil(num_bins * (math.log(num_bins) + 1) / len(elements))
    for start in range(0, num_bins, rounds_per_batch):
        rounds = np.arange(
            start, min(start + rounds_per_batch, num_bins), dtype=np.uint64
        )
        hashes, values = _hash_for_rounds(elements, rounds)
        bins = (hashes & 0xFFFFFFFF) * num_bins >> 32
        np.minimum.at(sketch, bins.view(np.int64).ravel(), values.ravel())
        if sketch.max() != _EMPTY_BIN:
            return sketch
    empty_bins = np.flatnonzero(sketch == _EMPTY_BIN)
    sketch[empty_bins] = _hash_for_rounds(
        elements, (num_bins + empty_bins).astype(np.uint64)
    )[1].min(axis=1)
    return sketch


def band_keys(sketch: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash for each LSH band of consecutive bins."""
    bin_hashes = mix64(sketch + np.arange(len(sketch), dtype=np.uint64) * _GOLDEN)
    return bin_hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)


def count_shared_shingles(texts: Sequence[bytes], shingle_size: int) -> np.ndarray:
    """Count the shingles shared by each pair of texts, comparing words rather than hashes.

    The diagonal holds each text's distinct shingle count. Every text must have at least one word.
    """
    words = [padded_words(text, shingle_size) for text in texts]
    lengths = np.array([len(text_words) for text_words in words])
    word_ids = factorize(pa.array(chain.from_iterable(words), pa.large_binary()))
    starts = concat_ranges(lengths_to_offsets(lengths)[:-1], lengths - shingle_size + 1)
    shingle_ids = word_ids[starts]
    for shift in range(1, shingle_size):
        shingle_ids = factorize(shingle_ids * len(word_ids) + word_ids[starts + shift])

    num_texts = len(texts)
    text_ids = np.repeat(np.arange(num_texts), lengths - shingle_size + 1)
    shingle_ids, text_ids = np.divmod(
        sorted_distinct(shingle_ids * num_texts + text_ids), num_texts
    )
    set_sizes = np.bincount(text_ids)
    is_shared = np.bincount(shingle_ids) > 1
    shared_mask = is_shared[shingle_ids]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
    text_ids = text_ids[shared_mask]

    shared_counts = np.zeros((num_texts, num_texts), np.int64)
    num_shared = int(is_shared.sum())
    chunk_size = max(1, _CELLS_PER_PRODUCT // num_texts)
    for chunk_start in range(0, num_shared, chunk_size):
        chunk = slice(
            *np.searchsorted(columns, [chunk_start, chunk_start + chunk_size])
        )
        incidence = np.zeros(
            (num_texts, min(chunk_size, num_shared - chunk_start)), np.float32
        )
        incidence[text_ids[chunk], columns[chunk] - chunk_start] = 1
        shared_counts += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(shared_counts, set_sizes)
    return shared_counts


def _hash_for_rounds(
    elements: np.ndarray, rounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    rounds = rounds[:, None]
    hashes = mix64(elements + (rounds + 1) * _ROUND_STEP)
    return hashes, rounds << _HASH_BITS | hashes >> (64 - _HASH_BITS)
