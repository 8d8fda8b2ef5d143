"""Fuzzy matching of short licence notices, tolerant of typos and OCR errors.

A notice allowing ``k`` edits is split into ``k + 1`` seeds, so every match contains at least one
seed exactly. An Aho-Corasick automaton finds all seeds in a single pass, and the much slower fuzzy
regex runs only on a small window around each hit. No shuffle is required.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame

from hingeline.llm.batches import make_row_udf
from hingeline.llm.documents import add_fields, text_bytes

CHARACTERS_PER_EDIT = 10


class Notice(NamedTuple):
    label: str
    phrase: str


# Phrases that identify common licences or a reservation of rights.
NOTICES = (
    Notice("agpl", "gnu affero general public license"),
    Notice("all-rights-reserved", "all rights reserved"),
    Notice("apache-2", "apache license version 2"),
    Notice("bsd", "redistribution and use in source and binary forms"),
    Notice("bsd", "under the bsd license"),
    Notice("cc-by", "cc by 4"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike"),
    Notice("gpl", "under the gpl license"),
    Notice("gpl-2", "gnu general public license version 2"),
    Notice("gpl-3", "gnu general public license version 3"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("lgpl", "under the lgpl license"),
    Notice("mit", "permission is hereby granted free of charge"),
    Notice("mit", "under the mit license"),
    Notice("mpl", "mozilla public license"),
    Notice("mpl", "under the mpl license"),
    Notice("public-domain", "released into the public domain"),
)

# A word is a run of ASCII letters, digits and any non-ASCII characters.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_NORMALISATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()
_SCAN_SCHEMA = (
    "n_words long, notices array<struct<label: string, phrase: string, edits: int,"
    " word: long, start: long, stop: long>>"
)


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    characters_per_edit: int = CHARACTERS_PER_EDIT,
) -> DataFrame:
    """Add ``n_words`` and ``notices``, which lists every match in the full text by position.

    Texts and phrases are compared as word sequences, ignoring ASCII case and separators. A phrase
    allows one character insertion, deletion or substitution per ``characters_per_edit``, but
    version numbers must match exactly. Each match has a ``label``, ``phrase`` and ``edits``, the
    index of its first ``word``, and character offsets ``[start, stop)``; positions are zero-based.
    Exact matches are always reported. A fuzzy match is suppressed if a closer or earlier match
    covers most of it.

    Null or empty text has no words and no notices. Duplicate rows get the same results, empty
    input produces empty output, and existing columns with the output names are overwritten.
    """
    scanner = LicenseScanner(notices, characters_per_edit)
    return add_fields(docs, make_row_udf(scanner.scan, _SCAN_SCHEMA)(text_bytes()))


class _Match(NamedTuple):
    edits: int
    start: int
    stop: int
    notice: int


class LicenseScanner:
    """Matches licence notices using a seed automaton and precompiled fuzzy patterns."""

    def __init__(
        self, notices: Sequence[Notice], characters_per_edit: int = CHARACTERS_PER_EDIT
    ):
        normalised = (
            Notice(label, _normalise_text(phrase.encode()).strip(" "))
            for label, phrase in notices
        )
        self.notices = sorted(set(normalised))
        if (
            characters_per_edit < 2
            or not notices
            or not all(n.phrase for n in self.notices)
        ):
            raise ValueError(
                "give notices that hold words, and at least 2 characters per edit"
            )
        self.patterns, seeds = [], defaultdict(list)
        for notice_index, (_, phrase) in enumerate(self.notices):
            n_seeds = len(phrase) // characters_per_edit + 1
            offsets = [len(phrase) * i // n_seeds for i in range(n_seeds + 1)]
            for start, stop in zip(offsets, offsets[1:]):
                seeds[phrase[start:stop]].append((notice_index, stop))
            self.patterns.append(
                [_compile_fuzzy_pattern(phrase, edits) for edits in range(n_seeds)]
            )
        self.seeds = ahocorasick.Automaton()
        for seed, postings in seeds.items():
            self.seeds.add_word(seed, postings)
        self.seeds.make_automaton()

    def scan(self, data: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and notices of a UTF-8 text, as described in ``scan_licenses``."""
        normalised = _normalise_text(data)
        candidates = {
            (notice_index, end_index + 1 - seed_stop)
            for end_index, postings in self.seeds.iter(normalised)
            for notice_index, seed_stop in postings
        }
        matches = {
            match
            for candidate in candidates
            for match in self._verify(normalised, *candidate)
        }
        results = (
            self._report(
                data, normalised, _select_best_matches(matches, len(normalised))
            )
            if matches
            else []
        )
        return normalised.count(" ") - 1, list(results)

    def _verify(self, normalised: str, notice_index: int, start: int) -> list[_Match]:
        """Return a notice's matches with the fewest edits, within its edit budget of ``start``."""
        phrase = self.notices[notice_index].phrase
        patterns = self.patterns[notice_index]
        versions = {word for word in phrase.split(" ") if word.isdigit()}
        window_start = max(start - len(patterns), 0)
        window = normalised[window_start : start + len(phrase) + len(patterns)]
        for edits, pattern in enumerate(patterns):
            matches = [
                _Match(
                    edits,
                    window_start + match.start(),
                    window_start + match.end(),
                    notice_index,
                )
                for match in pattern.finditer(window, overlapped=True)
                if versions.issubset(match[0].split(" "))
            ]
            if matches:
                return matches
        return []

    def _report(
        self, data: bytes, normalised: str, matches: list[_Match]
    ) -> Iterator[tuple]:
        """Map match offsets in the normalised text back to character offsets in the original."""
        words = _WORD.finditer(data.decode(errors="replace"))
        n_words_needed = normalised.count(" ", 0, max(match.stop for match in matches))
        spans = [word.span() for word in islice(words, n_words_needed)]
        first_word, position = -1, 0
        for match in sorted(matches, key=lambda match: (match.start, match.notice)):
            first_word = first_word + normalised.count(" ", position, match.start)
            position = match.start
            last_word = first_word + normalised.count(" ", match.start, match.stop)
            yield *self.notices[match.notice], match.edits, first_word, spans[
                first_word
            ][0], spans[last_word][1]


def _normalise_text(data: bytes) -> str:
    """Return the lower-cased words joined by single spaces, with a leading and trailing space."""
    return b" ".join([b"", *data.translate(_NORMALISATION_TABLE).split(), b""]).decode(
        errors="replace"
    )


def _compile_fuzzy_pattern(phrase: str, max_edits: int) -> regex.Pattern:
    edit_constraint = f"{{e<={max_edits}}}" if max_edits else ""
    return regex.compile(
        f"(?<= )(?! )(?:{regex.escape(phrase)}){edit_constraint}(?<! )(?= )"
    )


def _select_best_matches(matches: set[_Match], text_length: int) -> list[_Match]:
    covered, selected = bytearray(text_length), []
    for match in sorted(matches):
        match_length = match.stop - match.start
        if (
            not match.edits
            or 2 * covered.count(1, match.start, match.stop) <= match_length
        ):
            covered[match.start : match.stop] = b"\x01" * match_length
            selected.append(match)
    return selected
