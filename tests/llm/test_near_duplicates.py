"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hingeline.llm import jobs, near_duplicates, shingles
from hingeline.llm.components import connected_components
from hingeline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from hingeline.llm.shingles import count_shared_shingles, similarity_sketch
from hingeline.llm.tables import read_corpus_table
from hingeline.workspace import scratch_tables
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    replace_random_words,
    make_edge_case_texts,
    prose,
    create_texts_table,
    with_clashing_columns,
)
from tests.support import create_dataframe


def shingle_set(text: str | None, shingle_size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    return {tuple(words[start : start + shingle_size]) for start in starts}


def brute_force_duplicate_groups(
    rows, shingle_size: int, threshold_pct: int
) -> dict[tuple, tuple]:
    shingle_sets = {row: shingle_set(row[1], shingle_size) for row in rows}
    groups = {row: {row} for row in shingle_sets}
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    min_ids = {
        row: min((doc_id for doc_id, _ in group if doc_id is not None), default=None)
        for row, group in groups.items()
    }
    return {
        row: (len(shingle_sets[row]), min_id, min_id == row[0])
        for row, min_id in min_ids.items()
    }


def assert_matches_brute_force(
    result, rows, shingle_size: int, threshold_pct: int
) -> None:
    actual = {row[:2]: (row.n_shingles, row.component_id, row.kept) for row in result}
    assert len(result) == len(rows)
    assert actual == brute_force_duplicate_groups(rows, shingle_size, threshold_pct)


@pytest.mark.parametrize("size", [1, 2, 7, 300])
def test_sketch_matches_reference_without_early_stopping(size):
    elements = np.random.default_rng(size).integers(2**63, size=size).astype(np.uint64)
    bins = 40
    hashes, values = shingles._hash_for_rounds(
        elements, np.arange(2 * bins, dtype=np.uint64)
    )
    expected = [2**64] * bins
    for (round_idx, element_idx), value in np.ndenumerate(values):
        hashed_bin = int(hashes[round_idx, element_idx]) % 2**32 * bins >> 32
        bin_idx = hashed_bin if round_idx < bins else round_idx - bins
        expected[bin_idx] = min(expected[bin_idx], int(value))
    assert similarity_sketch(elements, bins).tolist() == expected


@pytest.mark.parametrize("union", [5, 50, 2000])
def test_sketches_estimate_jaccard_similarity(union):
    rng, estimates = np.random.default_rng(union), []
    for _ in range(200):
        elements = rng.integers(2**63, size=union).astype(np.uint64)
        sketches = [
            similarity_sketch(subset, 180)
            for subset in (elements, elements[: union * 4 // 5])
        ]
        estimates.append(np.equal(*sketches).mean())
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.std(estimates) < 1.15 * (0.8 * 0.2 / 180) ** 0.5


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abA \n", max_size=30), min_size=1, max_size=5), st.integers(1, 4)
)
def test_shared_shingle_counts_are_exact(texts, shingle_size):
    texts = [f"{text} a" for text in texts]
    shingle_sets = [shingle_set(text, shingle_size) for text in texts]
    result = count_shared_shingles([text.encode() for text in texts], shingle_size)
    assert result.tolist() == [
        [len(left & right) for right in shingle_sets] for left in shingle_sets
    ]


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (300, 300),
    ]
    with scratch_tables(spark) as store:
        edges_df = create_dataframe(spark, "node long, root long", edges)
        result = connected_components(edges_df, store).collect()
    assert sorted(result) == [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in range(101, 200)
    ]


def test_handles_edge_cases_transitive_matches_and_threshold_ties(spark):
    words = [f"w{n}" for n in range(400)]
    rows = [
        *make_edge_case_texts(),
        *((20 - n, " ".join(words[6 * n : 6 * n + 100])) for n in range(8)),
        (30, " ".join(words[200:222])),
        (31, "\n".join(words[200:219]).upper()),
        (40, " ".join(words[300:322])),
        (41, " ".join(words[300:318])),
        (50, "É b"),
        (51, "é b"),
        (None, prose(907, 60)),
    ]
    docs = with_clashing_columns(create_texts_table(spark, rows), "kept")
    result = group_near_duplicates(docs, SimilarityConfig(3, 0.85)).collect()
    assert_matches_brute_force(result, rows, 3, 85)
    assert_clashing_columns_preserved(result)
    assert {(row.doc_id, row.component_id) for row in result} >= {
        (20, 13),
        (31, 30),
        (41, 41),
    }


def test_preserves_edges_when_neighborhoods_span_tasks(spark, monkeypatch, tiny_limits):
    monkeypatch.setattr(near_duplicates, "NODES_PER_PART", 3)
    original = prose(1, 200)
    boilerplate = prose(2, 150)
    variants = [replace_random_words(original, seed, 6) for seed in range(20)]
    texts = [
        *(replace_random_words(original, seed, seed % 4) for seed in range(100, 130)),
        *variants,
        *(
            replace_random_words(text, 200 + seed, 1)
            for seed, text in enumerate(variants)
        ),
        *(f"{boilerplate} {prose(300 + seed, 50)}" for seed in range(20)),
    ]
    rows = list(enumerate(texts))
    assert_matches_brute_force(
        group_near_duplicates(create_texts_table(spark, rows)).collect(), rows, 5, 80
    )


def test_avoids_pairwise_comparison_for_large_cluster_just_below_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "NODES_PER_PART", 20)
    row_counts = []
    original_verify = near_duplicates._verify

    def verify_spy(tiles, *args):
        row_counts.append(tiles.count())
        return original_verify(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    boilerplate = prose(1, 100)
    rows = [(n, f"{boilerplate} {prose(10 + n, 20)}") for n in range(600)]
    assert drop_near_duplicates(create_texts_table(spark, rows)).count() == len(rows)
    assert sum(row_counts[1:]) < 2 * len(rows)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text, other = prose(1, 200), prose(2, 200)
    rows = [
        (5, text),
        (2, replace_random_words(text, 1, 1)),
        (9, text),
        *[(7, other)] * 2,
        (3, ""),
        (4, None),
    ]
    docs = with_clashing_columns(create_texts_table(spark, rows), "kept")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row[:2] for row in deduped_df.collect()) == [
        rows[1],
        (3, ""),
        (4, None),
        (7, other),
    ]


def test_handles_empty_table_and_rejects_invalid_config(spark):
    assert group_near_duplicates(create_texts_table(spark, [])).collect() == []
    for invalid_kwargs in ({"words": 0}, {"threshold": 1.1}, {"threshold": 0.1}):
        with pytest.raises(ValueError):
            SimilarityConfig(**invalid_kwargs)


def test_job_matches_brute_force(spark, small_dir):
    docs = read_corpus_table(spark, small_dir, "documents").select("doc_id", "text")
    expected = brute_force_duplicate_groups(map(tuple, docs.collect()), 3, 85)
    actual = jobs.near_duplicates(spark, small_dir).collect()
    assert sorted(actual) == sorted(
        (row[0], *result) for row, result in expected.items()
    )
