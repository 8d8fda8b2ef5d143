"""Exact document-level text statistics for quality rules and classifiers.

Words are split on ASCII whitespace, and lines on line feeds.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from hingeline.llm.batches import (
    to_binary_array,
    flatten_binary_array,
    factorize,
    make_text_batch_udf,
)
from hingeline.matrices import to_lists

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
REPEAT_WINDOW = 8

# Disjoint byte categories. "symbols" are characters typical of markup, menus and spam.
_BYTE_KINDS = {
    "symbols": b"#*$%&|<>",
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "exclamations": b"!?",
    "stops": b".,",
    "punctuation": b"\"'()+-/:;=@[\\]^_`{}~",
    "spaces": string.whitespace.encode(),
    "continuations": bytes(range(0x80, 0xC0)),
}
_KIND_OF_BYTE = sum(
    kind * np.isin(np.arange(256), list(members))
    for kind, members in enumerate(_BYTE_KINDS.values(), 1)
)


class _TextUnits(NamedTuple):
    """Words, lines or n-grams of a text batch. Equal units in a text share an ID, ``number``."""

    texts: int
    row: np.ndarray
    number: np.ndarray

    @classmethod
    def of(cls, unit_lists: pa.Array, mask: np.ndarray) -> _TextUnits:
        row_indices = unit_lists.value_parent_indices().to_numpy()
        unit_ids = factorize(
            factorize(unit_lists.flatten()) * len(unit_lists) + row_indices
        )
        return cls(len(unit_lists), row_indices[mask], unit_ids[mask])

    def count(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        return np.bincount(self.row[selection], minlength=self.texts)

    def count_repeats(self) -> np.ndarray:
        """Count the duplicate units in each text, excluding first occurrences."""
        running_max = np.maximum.accumulate(self.number)
        return self.count(np.flatnonzero(running_max[1:] == running_max[:-1]) + 1)

    def frequencies(self) -> np.ndarray:
        return np.bincount(self.number)[self.number]

    def paired(self, offset: int) -> _TextUnits:
        """Pair each unit with the one ``offset`` positions later in the same text."""
        starts = np.flatnonzero(self.row[offset:] == self.row[:-offset])
        pairs = self.number[starts] << 32 | self.number[starts + offset]
        return _TextUnits(self.texts, self.row[starts], factorize(pairs))


def text_counts(text: Column) -> Column:
    """Return a struct of the ``COUNTS`` statistics for a binary column of UTF-8 text.

    ``word_chars`` counts the code points in words. Blank lines are ignored, and a line is a
    duplicate if it equals an earlier one. ``n_repeat_words`` counts the words covered by an 8-word
    window that occurs more than once in the text.
    """
    return make_text_batch_udf(
        _compute_counts, ", ".join(f"{name} long" for name in COUNTS)
    )(text)


def text_profile(text: Column) -> Column:
    """Return vocabulary-independent features between 0 and 1 for a binary text column.

    The features measure character categories, word and line lengths, repetition, and brevity.
    """
    return make_text_batch_udf(
        lambda texts: to_lists(compute_text_profiles(texts)), "array<float>"
    )(text)


def compute_text_profiles(texts: pa.Array) -> np.ndarray:
    """Compute the ``text_profile`` features as a matrix with one row per text."""
    byte_counts = _count_byte_kinds(texts)
    lines = _split_lines(texts)
    words, lengths = _split_words(pc.ascii_lower(_as_strings(texts)))
    del byte_counts["continuations"]
    max_word_freq = np.ones(len(texts), np.int64)
    np.maximum.at(max_word_freq, words.row, words.frequencies())
    per_word_numerators = [
        words.count(lengths == 1),
        words.count((lengths == 2) | (lengths == 3)),
        words.count(lengths > 15),
        words.count(np.flatnonzero(words.number[1:] == words.number[:-1])),
        words.count_repeats(),
        words.paired(1).paired(1).count_repeats(),
        max_word_freq - 1,
        lines.count(),
    ]
    ratios = [
        *(
            count / (pc.binary_length(texts).to_numpy() + 1)
            for count in byte_counts.values()
        ),
        *(count / (words.count() + 1) for count in per_word_numerators),
        lines.count_repeats() / (lines.count() + 1),
        (words.count() + 1) ** -0.5,
    ]
    return np.column_stack(ratios).astype(np.float32)


def _compute_counts(texts: pa.Array) -> pa.Array:
    byte_counts, lines, (words, _) = (
        _count_byte_kinds(texts),
        _split_lines(texts),
        _split_words(_as_strings(texts)),
    )
    counts = [
        words.count(),
        pc.binary_length(texts).to_numpy()
        - byte_counts["spaces"]
        - byte_counts["continuations"],
        byte_counts["symbols"],
        byte_counts["capitals"],
        lines.count(),
        lines.count_repeats(),
        _words_in_repeated_windows(words),
    ]
    return pa.StructArray.from_arrays(counts, COUNTS)


def _words_in_repeated_windows(words: _TextUnits) -> np.ndarray:
    windows = words.paired(1).paired(2).paired(4)
    repeated_indices = np.flatnonzero(windows.frequencies() > 1)
    row_indices = windows.row[repeated_indices]
    starts = repeated_indices + row_indices * REPEAT_WINDOW
    new_word_counts = np.minimum(np.diff(starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW)
    return np.bincount(row_indices, new_word_counts, words.texts).astype(np.int64)


def _count_byte_kinds(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_binary_array(texts)
    num_kinds = len(_BYTE_KINDS) + 1
    bin_indices = np.repeat(np.arange(len(texts)) * num_kinds, np.diff(offsets))
    bin_indices += _KIND_OF_BYTE.take(data)
    counts = np.bincount(bin_indices, minlength=len(texts) * num_kinds).reshape(
        -1, num_kinds
    )
    return dict(zip(_BYTE_KINDS, counts.T[1:]))


def _split_words(texts: pa.Array) -> tuple[_TextUnits, np.ndarray]:
    """Split on whitespace and return the words and their byte lengths."""
    word_lists = pc.ascii_split_whitespace(texts)
    lengths = pc.binary_length(word_lists.flatten()).to_numpy()
    return _TextUnits.of(word_lists, lengths > 0), lengths[lengths > 0]


def _split_lines(texts: pa.Array) -> _TextUnits:
    line_lists = pc.split_pattern(_as_strings(texts), "\n")
    trimmed = pc.ascii_trim_whitespace(line_lists.flatten())
    return _TextUnits.of(line_lists, pc.binary_length(trimmed).to_numpy() > 0)


def _as_strings(texts: pa.Array) -> pa.Array:
    """Rebuild as unsliced strings for Arrow's ASCII functions; ``ascii_lower`` misreads slices."""
    return to_binary_array(*flatten_binary_array(texts)).view(pa.large_string())
