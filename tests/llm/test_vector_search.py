"""Tests for approximate vector search against a brute-force baseline."""

from __future__ import annotations

import math

import numpy as np
import pytest

from hingeline.llm import jobs, vector_search
from hingeline.llm.partition_router import neighbour_graph, refine_partition
from hingeline.llm.tables import read_corpus_table
from hingeline.llm.vector_search import build_index
from tests.llm.corpus import with_clashing_columns
from tests.support import collect_sorted_rows, create_dataframe

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_top_k(vectors: dict, query_ids, k: int) -> list[tuple]:
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[vec_id] for vec_id in ids], np.float32).astype(float)
    results = []
    for query_id in sorted(query_ids):
        scores = np.cumsum(matrix * matrix[ids == query_id], axis=1)[:, -1]
        top_k = [
            row for row in np.argsort(-scores, kind="stable") if ids[row] != query_id
        ][:k]
        results += [
            (query_id, rank, ids[row], scores[row]) for rank, row in enumerate(top_k, 1)
        ]
    return results


def recall(actual, expected) -> float:
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    hits = {(row[0], *row[2:4]) for row in actual} & {
        (row[0], *row[2:]) for row in expected
    }
    return len(hits) / len(expected)


def make_clustered_vectors(size: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16))
    points = centres[np.arange(size) % 30] + 0.3 * rng.normal(size=(size, 16))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_refinement_keeps_partitions_balanced_and_reduces_edge_cut():
    neighbours = neighbour_graph(make_clustered_vectors(900))
    rng = np.random.default_rng(0)
    before = rng.permutation(900) % 6
    after = refine_partition(neighbours, before, 6, rng)
    cut_ratios = [
        np.mean(parts[:, None] != parts[neighbours]) for parts in (before, after)
    ]
    assert np.bincount(after).tolist() == [150] * 6
    assert cut_ratios[1] < cut_ratios[0] / 3


def test_clustered_vectors_need_few_probes(spark):
    vectors = dict(enumerate(make_clustered_vectors(3000).tolist()))
    df = create_dataframe(spark, VECTOR_SCHEMA, vectors.items())
    index = build_index(df)
    queries = df.filter("vec_id % 19 = 0")
    probes = index.probes_for_recall(queries)
    assert index.vectors.count() == 3000 and probes <= index.router.partitions / 4
    expected = brute_force_top_k(vectors, range(0, 3000, 19), 20)
    assert (
        recall(collect_sorted_rows(index.search(queries, probes=probes)), expected)
        >= 0.9
    )


def test_search_handles_invalid_rows_and_duplicate_vectors_across_tiles(
    spark, monkeypatch, tiny_limits
):
    monkeypatch.setattr(vector_search, "TILE_ROWS", 10)
    rng = np.random.default_rng(1)
    vectors = {n: (rng.normal(size=3) * (1 + n % 4)).tolist() for n in range(80)}
    vectors |= {n: [3.1, 2.7, 0.3] for n in range(80, 130)}
    invalid = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [-math.inf, 1.0, 1.0],
    ]
    rows = [*vectors.items(), *enumerate(invalid, 200)]
    rows += [(None, [9.0] * 3), (0, vectors[0]), (-10, [5.0])]
    vectors[-10] = [5.0, 0.0, 0.0]
    df = with_clashing_columns(
        create_dataframe(spark, VECTOR_SCHEMA, rows), "partition", "score"
    )
    index = build_index(df)
    result = index.search(
        df.filter("vec_id % 10 = 0 OR vec_id > 199"), 7, index.router.partitions
    )
    expected = brute_force_top_k(vectors, range(-10, 130, 10), 7)
    assert collect_sorted_rows(result.drop("partition")) == expected


@pytest.mark.parametrize("size", [0, 4])
def test_search_with_fewer_than_k_candidates(spark, size):
    vectors = {n: [1.0, -n / 2] for n in range(size)}
    df = create_dataframe(spark, VECTOR_SCHEMA, vectors.items())
    result = build_index(df).search(df).drop("partition")
    assert collect_sorted_rows(result) == brute_force_top_k(vectors, vectors, 20)


def test_nearest_embeddings_meets_recall_target(spark, large_dir):
    vectors = dict(
        read_corpus_table(spark, large_dir, "embeddings").drop("label").collect()
    )
    expected = brute_force_top_k(vectors, [n for n in vectors if n % 20 == 0], 20)
    assert (
        recall(collect_sorted_rows(jobs.nearest_embeddings(spark, large_dir)), expected)
        >= 0.9
    )
