"""Tests for license scanning against brute-force phrase search and Levenshtein distance."""

from __future__ import annotations

import re

import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from hingeline.llm import jobs
from hingeline.llm.license_scan import NOTICES, Notice, LicenseScanner, scan_licenses
from hingeline.llm.tables import read_corpus_table
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_edge_case_texts,
    prose,
    create_texts_table,
    with_clashing_columns,
)

SCANNER = LicenseScanner(NOTICES)
BASE_LABELS = dict(zip(jobs.BASE_PHRASES, ["mit", "apache-2", "cc-by-nc"]))


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_phrase_positions(text: str | None, phrases) -> list[tuple[int, str]]:
    words = tokenize(text)
    return sorted(
        (start, phrase)
        for phrase in phrases
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    )


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*" -_é\n2", "CC", "by", "cc-BY-nc", "under the ", "MIT license"]
        )
    )
)
def test_finds_all_exact_matches(parts):
    text = "".join(parts)
    n_words, matches = SCANNER.scan(text.encode())
    exact = sorted(
        (word, phrase) for _, phrase, edits, word, *_ in matches if not edits
    )
    assert (n_words, exact) == (
        len(tokenize(text)),
        find_phrase_positions(text, [n.phrase for n in NOTICES]),
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.tuples(st.integers(0, 42), st.integers(0, 1), st.text("xe ", max_size=1))
    )
)
def test_finds_fuzzy_matches_within_max_edit_distance(changes):
    # The typos are synthetic.
    phrase = corrupted = "permission is hereby granted free of charge"
    for pos, removed, inserted in changes[:4]:
        corrupted = corrupted[:pos] + inserted + corrupted[pos + removed :]
    edits = distance(" ".join(corrupted.split()), phrase)
    assume(edits <= 4)
    text = f"Préambule: {corrupted.upper()}, to anybody."
    [(label, _, reported_edits, _, start, stop)] = SCANNER.scan(text.encode())[1]
    assert label == "mit"
    assert (
        reported_edits
        == distance(" ".join(tokenize(text[start:stop])), phrase)
        <= edits
    )


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Licensed under the Apache Licence, Version 2.0", ["apache-2"]),
        ("Licensed under the Apache License, Version 1.1", []),
        ("the GNU General Public License, version 3", ["gpl-3"]),
        ("Released under the MPL license", ["mpl"]),
        ("All r1ghts reserved.", ["all-rights-reserved"]),
        ("CC BY-ND, acc by nce", ["cc-by-nd"]),
        ("under the summit license", []),
    ],
)
def test_distinguishes_similar_notices(text, labels):
    assert [label for label, *_ in SCANNER.scan(text.encode())[1]] == labels


def test_handles_edge_cases_and_notice_at_end_of_long_text(spark):
    rows = [
        *make_edge_case_texts(),
        (1, f"{prose(1, 30_000)} 😀 Under the\nMIT  Licence!"),
    ]
    result = scan_licenses(
        with_clashing_columns(create_texts_table(spark, rows), "notices")
    ).collect()
    assert [row.n_words for row in result] == [len(tokenize(text)) for _, text in rows]
    assert_clashing_columns_preserved(result)
    [(text, notice)] = [(row.text, notice) for row in result for notice in row.notices]
    assert text[notice.start : notice.stop] == "Under the\nMIT  Licence"
    assert (notice.label, notice.edits, notice.word) == ("mit", 1, 30_001)


def test_handles_empty_table_and_rejects_notice_without_words(spark):
    assert scan_licenses(create_texts_table(spark, [])).collect() == []
    with pytest.raises(ValueError):
        LicenseScanner([Notice("none", "...")])


def test_job_reports_base_phrases(spark, medium_dir):
    expected = []
    for doc in read_corpus_table(spark, medium_dir, "documents").collect():
        matches = find_phrase_positions(doc.text, BASE_LABELS)
        starts = [start for start, _ in matches] or [None]
        labels = ",".join(sorted({BASE_LABELS[phrase] for _, phrase in matches}))
        n_words = len(tokenize(doc.text))
        expected.append(
            (doc.doc_id, n_words, len(matches), starts[0], starts[-1], labels)
        )
    result = jobs.license_notices(spark, medium_dir).collect()
    assert sorted(row[:6] for row in result) == sorted(expected)
    for row in result:
        assert row.base_labels in row.labels and (row.score > 0) == bool(row.labels)
    assert {"gpl-3", "all-rights-reserved"} <= {row.labels for row in result}
