"""Tests for substring deduplication against a brute-force sliding-window search."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hingeline.llm import jobs, repeated_spans
from hingeline.llm.anchors import find_anchor_runs
from hingeline.llm.batches import flatten_binary_array
from hingeline.llm.burrows_wheeler import bounded_common_prefixes, suffix_array
from hingeline.llm.repeated_spans import find_repeated_spans, remove_repeated_spans
from hingeline.llm.tables import read_corpus_table
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    by_id,
    make_edge_case_texts,
    prose,
    create_texts_table,
    with_clashing_columns,
)


def brute_force_repeated_spans(
    rows, min_bytes: int = 100
) -> dict[tuple, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id, text in sorted(set(rows), key=by_id):
        data = (text or "").encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            window = data[start : start + min_bytes]
            if window in seen:
                repeat_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(window)
        spans[doc_id, text] = [run.span() for run in re.finditer(b"x+", repeat_mask)]
    return spans


def assert_matches_brute_force(result, rows, min_bytes: int = 100) -> None:
    expected = brute_force_repeated_spans(rows, min_bytes)
    assert len(result) == len(rows)
    assert {
        (row.doc_id, row.text): list(map(tuple, row.spans)) for row in result
    } == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=80), st.integers(1, 12))
def test_suffix_and_lcp_arrays_match_brute_force(body, limit):
    text = [*body, 0]
    expected_order = sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(expected_order, expected_order[1:])
    ]
    symbols = np.array(text, np.uint16)
    suffixes = suffix_array(symbols)
    assert suffixes.tolist() == expected_order
    lcp = bounded_common_prefixes(symbols[suffixes - 1], limit)
    assert lcp.tolist() == [min(length, limit) for length in [0, *expected_lcp]]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=60), max_size=5), st.integers(1, 15))
def test_runs_cover_each_window_once_and_equal_windows_share_anchor(texts, window_size):
    texts = [*texts, "c" * window_size]
    runs = find_anchor_runs(
        *flatten_binary_array(pa.array(texts, pa.binary())), window_size
    )
    anchors, positions = {}, []
    for row, start, stop, anchor, periodic in zip(*runs):
        windows = [texts[row][pos : pos + window_size] for pos in range(start, stop)]
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert periodic or len(set(windows)) == len(windows)
        positions += [(row, pos) for pos in range(start, stop)]
    expected = [
        (row, pos)
        for row, text in enumerate(texts)
        for pos in range(len(text) - window_size + 1)
    ]
    assert positions == expected


def test_handles_edge_cases_and_repeats_near_min_length(spark):
    passage = prose(1, 80)
    other = prose(2, 80).encode("ascii", "ignore").decode()
    rows = [
        *make_edge_case_texts(),
        (7, f"{prose(3, 30)} {passage}"),
        (3, f"{passage} {prose(4, 30)}"),
        (8, passage + passage),
        (10, f"<{other}>"),
        (11, f"[{other[:99]}]"),
        (12, f"({other[:100]})"),
        (13, other[:60]),
        (14, other[60:120]),
        (15, "ab" * 51),
        (16, "z" * 100),
        (17, "y" * 101),
        (None, passage),
    ]
    result = find_repeated_spans(
        with_clashing_columns(create_texts_table(spark, rows), "spans")
    ).collect()
    assert_matches_brute_force(result, rows)
    assert_clashing_columns_preserved(result)


def test_skewed_anchors_and_small_batches_do_not_affect_results(
    spark, monkeypatch, tiny_limits
):
    monkeypatch.setattr(repeated_spans, "MAX_ANCHOR_BYTES", 400)
    monkeypatch.setattr(repeated_spans, "BLOCK_BYTES", 300)
    line = prose(0, 7)
    rows = [
        (n, f"{prose(n % 25, 6)} {line} {prose(100 + n % 7, 6)}") for n in range(60)
    ]
    rows += rows[:3]
    assert_matches_brute_force(
        find_repeated_spans(create_texts_table(spark, rows), 30).collect(), rows, 30
    )


def test_span_removal_preserves_valid_utf8_and_all_rows(spark):
    passage = prose(1, 40)
    rows = [
        (1, f"é{passage}é"),
        (2, f"start ©{passage}è end"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    rows.append((6, f"{prose(2, 20)}|{passage[:90]}|{prose(3, 20)}"))
    docs = with_clashing_columns(create_texts_table(spark, rows), "spans")
    cleaned_df = remove_repeated_spans(docs)
    assert cleaned_df.columns == docs.columns
    actual = {row.doc_id: (row.text, row.spans) for row in cleaned_df.collect()}
    expected_texts = {
        1: rows[0][1],
        2: "start  end",
        3: "",
        4: None,
        5: "",
        6: rows[-1][1],
    }
    assert actual == {
        doc_id: (text, "spans") for doc_id, text in expected_texts.items()
    }


def test_handles_empty_table_and_rejects_invalid_min_bytes(spark):
    assert find_repeated_spans(create_texts_table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="min_bytes"):
        find_repeated_spans(create_texts_table(spark, []), 0)


def test_job_counts_and_digests_match_brute_force(spark, small_dir):
    docs = read_corpus_table(spark, small_dir, "documents").select("doc_id", "text")
    expected = []
    for (doc_id, text), spans in brute_force_repeated_spans(
        map(tuple, docs.collect())
    ).items():
        remaining = bytearray(text.encode())
        original_size = len(remaining)
        for start, stop in reversed(spans):
            del remaining[start:stop]
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (doc_id, original_size, original_size - len(remaining), len(spans), digest)
        )
    assert (
        sorted(row[:5] for row in jobs.repeated_spans(spark, small_dir).collect())
        == expected
    )
