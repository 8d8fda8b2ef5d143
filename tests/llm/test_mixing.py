"""Tests for source mixing against a reference implementation of the budget allocation."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hingeline.llm import jobs
from hingeline.llm.mixing import cycling_weights, mix_sources, named_weights, plan_mix
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_edge_case_texts,
    with_clashing_columns,
)
from tests.support import get_physical_plan, create_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def compute_source_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped_targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: weight * scale for source, weight in weights.items()
            }
        capped_targets |= {source: 3 * sizes[source] for source in over_cap}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in over_cap
        }


def assert_matches_source_targets(plan_rows) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    sum_squares = Counter()
    for row in plan_rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
        sum_squares[row.source] += row.size**2
    targets = compute_source_targets(sizes)
    for row in plan_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        rate = row.target / max(row.source_size, 1)
        assert math.floor(rate) <= row.copies <= math.ceil(rate) <= 3
    assert all(
        abs(sampled_sizes[s] - targets[s]) <= 2 * sum_squares[s] ** 0.5 for s in sizes
    )


@pytest.fixture(scope="module")
def docs(spark):
    counts = {"Z": 3, "a": 130, "b": 2000, "é": 900, "￮": 400, "😀": 700, None: 600}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(1000 + n, "w " * (1 + n % 9), source) for n, source in enumerate(sources)]
    rows += [(*row, "odd") for row in make_edge_case_texts()] + [
        (1, None, ""),
        (2, " ", ""),
    ]
    return with_clashing_columns(
        create_dataframe(spark, DOCUMENT_SCHEMA, rows), "size", "rate", "weight"
    )


def test_redistributes_excess_from_capped_targets_and_mix_matches_plan(docs):
    plan_rows = plan_mix(docs, cycling_weights([5, 2, 1])).collect()
    assert len(plan_rows) == docs.count()
    assert all(row.size == len((row.text or "").encode().split()) for row in plan_rows)
    assert_matches_source_targets(plan_rows)
    assert_clashing_columns_preserved(plan_rows)

    mixed_df = mix_sources(docs.repartition(3), cycling_weights([5, 2, 1]))
    assert mixed_df.columns == docs.columns
    expected = Counter(row[:3] for row in plan_rows for _ in range(row.copies))
    assert Counter(row[:3] for row in mixed_df.collect()) == expected


def test_named_weights_with_too_many_sources_to_broadcast(docs, tiny_limits):
    plan_df = plan_mix(docs, named_weights({"b": 3, None: 1}), budget=0.1)
    total = plan_df.agg(F.sum("size")).first()[0]
    targets = dict(
        plan_df.filter("copies > 0").select("source", "target").distinct().collect()
    )
    assert targets == pytest.approx({"b": 0.075 * total, None: 0.025 * total})


def test_handles_empty_table_and_rejects_negative_weight(spark):
    assert (
        mix_sources(
            create_dataframe(spark, DOCUMENT_SCHEMA, []), cycling_weights([1])
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        cycling_weights([1, -1])


def test_job_matches_targets_without_shuffling_documents(spark, medium_dir):
    mix_df = jobs.source_mix(spark, medium_dir)
    assert "hashpartitioning" not in get_physical_plan(mix_df)
    result = mix_df.collect()
    assert_matches_source_targets(result)
    assert all(row.taken == row.size * row.copies for row in result)
