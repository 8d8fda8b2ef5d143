"""Tests for quality metrics against a pure-Python reference, and for the cutoff risk bounds."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hingeline.llm import jobs, quality_rules, text_statistics
from hingeline.llm.binomial import lower_tail, upper_bound
from hingeline.llm.quality_rules import (
    LENIENCY_FACTORS,
    apply_cutoffs,
    calibrate_cutoffs,
    add_quality_metrics,
)
from hingeline.llm.tables import read_corpus_table
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    junk,
    make_edge_case_texts,
    prose,
    with_clashing_columns,
)
from tests.support import create_dataframe

STRATIFIED = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int"


def compute_reference_counts(text: str | None) -> dict[str, int]:
    text = text or ""
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    repeated_positions = {start + offset for start in starts for offset in range(8)}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def assert_quality_metrics(row, text: str | None) -> None:
    counts = compute_reference_counts(text)
    assert {name: row[name] for name in counts} == counts
    assert row.base_failed == (
        row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
    )
    assert row.kept == (not row.base_failed and not row.broken_rules)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aAé#\n \t\x0b\x1c\xa0", "a b ", "c d e\n"])),
        min_size=1,
    )
)
def test_counts_match_reference(parts):
    texts = ["".join(fragments) * 3 for fragments in parts]
    result = text_statistics._compute_counts(
        pa.array(texts).cast(pa.binary())
    ).to_pylist()
    assert all(
        compute_reference_counts(text).items() <= counts.items()
        for text, counts in zip(texts, result)
    )


def test_binomial_tails_and_bounds_are_exact():
    expected = sum(math.comb(200, k) * 0.05**k * 0.95 ** (200 - k) for k in range(7))
    assert lower_tail(6, 200, 0.05) == pytest.approx(expected)
    assert lower_tail(0, 0, 0.05) == 1
    assert upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05**0.01)
    assert lower_tail(
        50_000, 10**6, upper_bound(50_000, 10**6, 0.01)
    ) == pytest.approx(0.01, 1e-4)


def test_selected_leniency_meets_risk_target_with_required_confidence():
    risks = 0.0501 * 0.9 ** (np.arange(len(LENIENCY_FACTORS)) - 5.0)
    probs = -np.diff(risks, prepend=1, append=0)
    rng = np.random.default_rng(0)
    selected_risks = []
    for _ in range(600):
        counts = enumerate(rng.multinomial(1000, probs))
        histogram = [
            {"rung": level, "good": n_good, "bad": 1000} for level, n_good in counts
        ]
        selected_risks.append(
            risks[
                LENIENCY_FACTORS.index(
                    quality_rules._certify_leniency(0.05, 0.1, histogram)[0]
                )
            ]
        )
    assert np.mean(np.array(selected_risks) > 0.05) <= 0.1
    assert np.median(selected_risks) > 0.035


def test_calibrates_cutoffs_per_stratum(spark):
    def make_good_text(lang: str | None, seed: int) -> str:
        return (
            prose(seed, 60).replace(" ", " & ", 20)
            if lang == "code"
            else prose(seed, 60)
        )

    strata = ["plain"] * 300 + ["code"] * 300 + [None] * 300 + ["rare"] * 30
    is_bad = [n % 5 == 0 for n in range(len(strata))]
    rows = [
        (n, junk(3 * n, 60) if is_bad[n] else make_good_text(s, n), s)
        for n, s in enumerate(strata)
    ]
    unlabelled = [(-1, make_good_text("code", 1), "plain"), (-2, junk(0, 60), "unseen")]
    labels = [(n, int(not bad)) for n, bad in enumerate(is_bad)] + [
        (1, 0),
        (2, None),
        (None, 1),
    ]
    metrics_df = add_quality_metrics(
        create_dataframe(spark, STRATIFIED, rows + unlabelled)
    )
    cutoffs = calibrate_cutoffs(metrics_df, create_dataframe(spark, LABELS, labels))

    cutoffs_by_stratum = {row.stratum: row for row in cutoffs.collect()}
    assert {
        name for name, row in cutoffs_by_stratum.items() if row.leniency == math.inf
    } == {"rare"}
    assert len(cutoffs_by_stratum) == 4
    assert all(row.risk_bound <= 0.05 for row in cutoffs_by_stratum.values())
    assert cutoffs_by_stratum["plain"].risk_bound == upper_bound(
        0, cutoffs_by_stratum["plain"].n_good, 0.05 / 4
    )
    rejected_ids = {
        row.doc_id
        for row in apply_cutoffs(metrics_df, cutoffs).collect()
        if not row.kept
    }
    assert rejected_ids == {-1} | {n for n in range(900) if is_bad[n]}


@pytest.mark.parametrize("rows", [make_edge_case_texts(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_table(spark, rows):
    docs = create_dataframe(spark, STRATIFIED, ((*row, None) for row in rows))
    metrics_df = add_quality_metrics(
        with_clashing_columns(docs, "n_words", "kept", "cutoffs", "quality")
    )
    labels = create_dataframe(spark, LABELS, ((doc_id, 1) for doc_id, _ in rows))
    result = apply_cutoffs(metrics_df, calibrate_cutoffs(metrics_df, labels)).collect()
    assert len(result) == len(rows)
    assert_clashing_columns_preserved(result)
    for row in result:
        assert_quality_metrics(row, row.text)


def test_job_rejects_junk_missed_by_base_rule_with_few_false_rejections(
    spark, medium_dir
):
    docs, labels = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    result = jobs.rule_verdicts(spark, medium_dir).join(docs, "doc_id")
    result = result.join(labels, "doc_id", "left").collect()
    for row in result:
        assert_quality_metrics(row, row.text)
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in result if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > 10
    )
