"""Tests for operators that avoid the full Gram matrix, against brute-force references."""

import numpy as np
import pytest
from pyspark.sql.functions import lit, sin

from hingeline.functions.kernels import Gaussian, Polynomial
from hingeline.operators import gram, kernel_sums, neighbours
from hingeline.operators.bandwidth import median_distances
from hingeline.operators.density import class_densities
from hingeline.operators.neighbours import nearest_neighbours
from hingeline.operators.sparse_gram import compute_sparse_gram
from hingeline.plans import exploration
from hingeline.sources import inputs
from hingeline.sources.tables import points_from_arrays
from tests.support import (
    pairwise_squared_distances,
    collect_numpy_arrays,
    gaussian_kernel_matrix,
    collect_sorted_rows,
)


def make_point_clouds():
    rng = np.random.default_rng(3)
    blob = rng.normal(0, 0.3, (400, 2))
    outliers = [
        [40.0, -3.0],
        [-1e9, 1e9],
        [1e18, 0.1],
        [2e18, 0.1],
        [1e200, -1e300],
        [1.7e308, 0],
    ]
    return {
        "blob": blob,
        "strays": np.vstack([blob, outliers]),
        "crowds": np.vstack(
            [blob, *[blob[:1]] * 200, *[blob[1:3]] * 5, *[blob[3:5]] * 4]
        ),
        "tight_cluster": np.vstack([blob[:200], 0.2 + 1e-12 * blob[200:]]),
        "lattice": np.indices((15, 15)).reshape(2, -1).T / 8 - 1,
        "three": blob[:3],
        "one": blob[:1],
        "all_equal": np.ones((9, 2)),
        "empty": blob[:0],
    }


@pytest.fixture(params=list(make_point_clouds()))
def cloud(request):
    return make_point_clouds()[request.param]


def test_nearest_neighbours_are_exact(spark, cloud):
    squared_distances = pairwise_squared_distances(cloud, cloud)
    expected = [
        (i, rank, j, row[j])
        for i, row in enumerate(squared_distances)
        for rank, j in enumerate(
            [j for j in np.argsort(row, kind="stable") if j != i][:5], 1
        )
    ]
    assert (
        collect_sorted_rows(nearest_neighbours(points_from_arrays(spark, cloud), 5))
        == expected
    )


def test_neighbour_candidate_count_stays_linear_with_skewed_density(spark, monkeypatch):
    blob = np.random.default_rng(8).normal(0, 0.3, (6000, 2))
    points = np.vstack([blob[:2000], 0.2 + 1e-11 * blob[2000:4000], 1e4 * blob[4000:]])
    counts = []
    find_candidates = neighbours._candidates

    def candidates_spy(sites):
        counts.append(find_candidates(sites).count())
        return find_candidates(sites)

    monkeypatch.setattr(neighbours, "_candidates", candidates_spy)
    nearest_neighbours(
        points_from_arrays(spark, np.vstack([points, *[blob[:1]] * 3000])), 5
    )
    assert counts[0] < 20 * len(points)


def assert_finds_all_close_pairs(spark, vectors):
    result = compute_sparse_gram(
        points_from_arrays(spark, vectors), Gaussian(0.1), 0.01
    )
    is_close = np.triu(gaussian_kernel_matrix(vectors, vectors, 0.1) >= 0.01, 1)
    assert collect_sorted_rows(result.select("i", "j")) == list(
        zip(*np.nonzero(is_close))
    )


def test_sparse_gram_finds_all_close_pairs_in_2d(spark, cloud):
    assert_finds_all_close_pairs(spark, cloud)


def test_sparse_gram_finds_pairs_across_cell_boundaries_in_high_dimensions(spark):
    rng = np.random.default_rng(4)
    near_corners = rng.integers(-2, 3, (150, 12)) * 8 * Gaussian(0.1).reach(0.01)
    triplets = np.repeat(near_corners, 3, axis=0) + rng.normal(0, 0.06, (450, 12))
    assert_finds_all_close_pairs(spark, triplets)


@pytest.mark.parametrize("on_grid", [False, True])
@pytest.mark.parametrize("broadcast_limit", [0, 10_000])
def test_kernel_sums_include_distant_landmarks(
    spark, monkeypatch, broadcast_limit, on_grid
):
    monkeypatch.setattr(kernel_sums, "MAX_BROADCAST_VALUES", broadcast_limit)
    rng = np.random.default_rng(5)
    centres = np.vstack([rng.normal(0, 2, (1500, 2)), [[1e12, 0]]])
    centres = np.rint(centres * 16) / 16 if on_grid else centres
    targets = np.vstack([rng.normal(0, 4, (2000, 2)), [[1e12, 0.3], [-1e250, 1e250]]])
    landmarks = points_from_arrays(spark, centres).withColumn("weight", sin("id"))
    scored = kernel_sums.kernel_sums(
        points_from_arrays(spark, targets), landmarks, Gaussian(0.1)
    )
    exact = gaussian_kernel_matrix(targets, centres, 0.1) @ np.sin(
        np.arange(len(centres))
    )
    assert ((0 < abs(exact)) & (abs(exact) < 1e-100)).sum() > 50
    np.testing.assert_allclose(
        *collect_numpy_arrays(scored, "score"), exact, rtol=1e-8, atol=1e-300
    )


def test_kernel_sums_without_landmarks_are_zero(spark):
    empty_df = points_from_arrays(spark, np.empty((0, 2))).withColumn(
        "weight", lit(1.0)
    )
    scored = kernel_sums.kernel_sums(
        points_from_arrays(spark, [[0, 0]]), empty_df, Gaussian(0.1)
    )
    assert scored.first().score == 0


def assert_densities_are_close(result, features, labels):
    estimates = collect_numpy_arrays(result, "mean_negative", "mean_positive")
    for estimate, class_mask in zip(estimates, (labels < 1, labels >= 1)):
        assert len(estimate) == len(features)
        if class_mask.any():
            exact = gaussian_kernel_matrix(features, features[class_mask], 0.1).mean(
                axis=1
            )
            np.testing.assert_allclose(estimate, exact, rtol=0.02, atol=0.00005)
            assert (estimate >= 0).all()
        else:
            assert np.isnan(estimate).all()


def test_class_densities_on_edge_case_point_clouds(spark, cloud):
    labels = [(0, 7, None, 1, -1)[n % 5] for n in range(len(cloud))]
    result = class_densities(points_from_arrays(spark, cloud, labels), 0.1)
    assert_densities_are_close(result, cloud, np.array(labels, float))


def assert_approximates_median_distance(estimate, features):
    pairs = np.triu_indices(len(features), 1)
    distances = np.sqrt(pairwise_squared_distances(features, features))[pairs]
    assert (distances <= estimate + 1e-9).mean() >= 0.47
    assert (distances >= estimate - 1e-9).mean() >= 0.47


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_median_distance_per_dataset(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = (
        inputs.load_feed_points(spark, data_dir)
        .toArrow()
        .to_pandas()
        .groupby("dataset_id")
    )
    datasets = {
        key: np.stack(rows["features"]) for key, rows in groups if len(rows) > 1
    }
    result = collect_sorted_rows(exploration.median_pair_distance(spark, data_dir))
    assert [row[:2] for row in result] == [
        (key, len(rows)) for key, rows in datasets.items()
    ]
    for key, _, estimate in result:
        assert_approximates_median_distance(estimate, datasets[key])


@pytest.mark.usefixtures("tiny_limits")
def test_median_distance_of_sharded_dataset(spark):
    features = np.sort(np.random.default_rng(6).exponential(size=(4500, 2)), axis=0)
    points = points_from_arrays(spark, features).withColumn("key", lit(1))
    [(_, n, estimate)] = median_distances(points, "key").collect()
    assert n == len(features)
    assert_approximates_median_distance(estimate, features)


def test_ungrouped_gram_matrix(spark):
    points = points_from_arrays(spark, [[1, 2], [2, 0], [-1, -1], [0, -2]])
    entries = [
        k for *_, k in collect_sorted_rows(gram.gram_matrix(points, Polynomial(2)))
    ]
    assert entries == [36, 9, 4, 9, 9, 25, 1, 1, 4, 1, 9, 9, 9, 1, 9, 25]


def test_gram_rows_rejects_group_exceeding_max_landmarks(spark, monkeypatch):
    monkeypatch.setattr(gram, "MAX_LANDMARKS", 512)
    points = points_from_arrays(spark, np.ones((600, 2))).withColumn("key", lit(1))
    with pytest.raises(Exception, match="too many points"):
        gram.gram_rows(points, Polynomial(2), "key").collect()
