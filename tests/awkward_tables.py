"""Small synthetic input tables that reproduce common data quality problems.

They contain malformed vectors, invalid and missing labels, duplicate rows, ties, extreme outliers
and boundary values. Each table is skewed, with about a third of its rows on one key or point.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from hingeline.sources.tables import SCHEMAS

START = datetime(2025, 3, 3)
HOUR = timedelta(hours=1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write ``rows`` as a Parquet file with the schema of the named input table."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def build_edge_case_rows() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(7)
    tables = {
        "blobs": _with_ids(_make_plane_rows(rng, 120)),
        "moons": _with_ids(_make_plane_rows(rng, 130)),
        "circles": _with_ids(_make_plane_rows(rng, 141)),
        "swiss_roll": _with_ids(_make_swiss_roll_rows(rng)),
        "small_sets": _with_ids(_make_small_set_rows(rng)),
        "points": _with_duplicates(_with_ids(_make_feed_rows(rng))),
        "datasets": _DATASETS,
        "linear_models": _MODELS,
        "landmarks": _with_ids(_make_landmark_rows(rng)),
        "wide_vectors": _with_ids(_make_wide_vector_rows(rng)),
        "wide_labels": _with_duplicates(_with_ids(_make_wide_label_rows(rng))),
        "score_log": _with_duplicates(_with_ids(_make_score_rows(rng))),
        "embeddings": _with_ids(_make_embedding_rows(rng)),
    }
    return {
        name: [rows[i] for i in rng.permutation(len(rows))]
        for name, rows in tables.items()
    }


def write_edge_case_tables(folder: Path) -> None:
    for name, rows in build_edge_case_rows().items():
        write_rows(folder / f"{name}.parquet", name, rows)


def _with_ids(rows: list[tuple]) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows, start=-3)]


def _with_duplicates(rows: list[tuple]) -> list[tuple]:
    return rows + rows[::9] + rows[:1] * (len(rows) // 2)


def _make_invalid_vectors(dim: int) -> list:
    prefix = [0.5] * (dim - 1)
    return [
        None,
        [],
        prefix,
        [*prefix, 1.0, 2.0],
        *([*prefix, value] for value in (None, nan, inf, -inf)),
    ]


def _make_plane_rows(rng, size: int) -> list[tuple]:
    valid_rows = [
        (int(a * a + b * b < 0.3), [a, b]) for a, b in rng.normal(0, 0.45, (size, 2))
    ]
    invalid_labels = [
        (label, [0.1 * i, -0.2]) for i, label in enumerate([None, -1, 2, 7] * 3)
    ]
    duplicates = [(1, [0.25, 0.0]), (1, [0.25, -0.0])] * (size // 4)
    return [
        *valid_rows,
        *invalid_labels,
        *duplicates,
        (0, [3.0, -2.5]),
        *((1, vector) for vector in _make_invalid_vectors(2)),
    ]


def _make_swiss_roll_rows(rng) -> list[tuple]:
    valid_rows = [
        (t, [t * np.cos(t), 1.0, t * np.sin(t)]) for t in rng.uniform(4.7, 14.2, 120)
    ]
    edge_case_targets = [(t, [-8.0, 2.0, -5.0]) for t in (10.0, None, nan, inf)]
    outliers = [
        (None, [1e9, 0.0, -1e200]),
        (12.0, [16.0, 0.0, 1.0]),
        (5.0, [1.0, nan, 1.0]),
    ]
    return [
        *valid_rows,
        *valid_rows[:1] * 60,
        *edge_case_targets,
        *outliers,
        *((6.0, vector) for vector in _make_invalid_vectors(3)),
    ]


def _make_small_set_rows(rng) -> list[tuple]:
    single_row_groups = [(3, 1, [0.5, 0.5]), (4, None, [0.0, 1.0]), (5, 1, None)]
    single_class_group = [(6, 0, [0.05 * i, 0.0]) for i in range(6)]
    return (
        [(key, *row) for key in (1, 2) for row in _make_plane_rows(rng, 12 * key)]
        + single_row_groups
        + single_class_group
    )


def _make_feed_rows(rng) -> list[tuple]:
    sizes = {1: 110, 2: 10, 3: 12, 4: 6, 5: 4, 6: 4, 8: 4, 99: 4}
    rows = [
        (key, *row)
        for key, size in sizes.items()
        for row in _make_plane_rows(rng, size)
    ]
    rows += [(9, 1, [1.0, 0.0]), (10, 1, None)]
    arrival_times = [
        START + int(hours) * HOUR for hours in rng.integers(0, 72, len(rows))
    ]
    return [
        (*row, None if i % 11 == 0 else arrival_time - HOUR, arrival_time)
        for i, (row, arrival_time) in enumerate(zip(rows, arrival_times))
    ]


_DATASETS = [
    (1, "hot", "radial", 1.5, 0.001, 3, None),
    (2, "twin", "cubic", 0.7, 0.0, 50, "größer"),
    (3, "twin", "quadratic", 0.3, 0.00025, 20, ""),
    (4, "idle", "linear", 1.0, 0.001, 0, None),
    (5, "capital", "Linear", 1.0, 0.001, 10, None),
    (6, "padded", "radial ", 1.0, 0.001, 10, None),
    (7, "empty", "linear", 1.0, 0.001, 10, None),
    (8, "backwards", "linear", 1.0, 0.001, -2, None),
    (9, "single", "linear", 0.5, 0.0, 5, None),
]

_MODELS = [
    (14, 1, "radial", [0.1, -0.2, -4.0, 1.3], START + 10 * HOUR),
    (12, 1, "quadratic", [0.0, 0.3, 0.1, -3.0, -3.5, 1.0], START + 30 * HOUR),
    (13, 1, "cubic", [1.0, -1.0, 0.5, 0.25, -0.5, 2.0, -2.0, 0.1], START + 30 * HOUR),
    (15, 1, "linear", [1.0, nan, 0.0], START + 50 * HOUR),
    (21, 2, "linear", [0.0, 0.0, 1.0], START - 99 * HOUR),
    (22, 2, "linear", [0.0, 0.0, 0.0], START + 20 * HOUR),
    (31, 3, "LINEAR", [1.0, 1.0, 0.0], START),
    (32, 3, "radial", [1.0, 1.0, 0.0], START),
    (33, 3, "linear", None, START),
    (34, 3, "linear", [1.0, None, 0.0], START),
    (51, 5, "linear", [4.0, 0.0, 0.0], START + 999 * HOUR),
    (71, 7, "linear", [1.0, 2.0, 3.0], START),
    (91, 99, "linear", [-1.0, 2.0, 0.25], START),
]


def _make_landmark_rows(rng) -> list[tuple]:
    plane_points = [[a, b] for a, b in rng.normal(0, 0.45, (9, 2))]
    plane_rows = [
        (name, z, None)
        for name in ("moons", "circles")
        for z in plane_points + plane_points[:1] + _make_invalid_vectors(2)
    ]
    spiral_points = [[t * np.cos(t), t * np.sin(t)] for t in np.linspace(4.7, 14.2, 60)]
    spiral_rows = [
        ("spiral", z, weight) for z, weight in zip(spiral_points, rng.normal(size=60))
    ]
    edge_case_weights = [
        ("spiral", spiral_points[5], weight)
        for weight in (None, nan, inf, 0.0, 2.0, 2.0)
    ]
    return [*plane_rows, *spiral_rows, *edge_case_weights, ("Moons", [0.0, 0.0], 1.0)]


def _make_wide_vector_rows(rng) -> list[tuple]:
    base = (rng.normal(size=(90, 32)) * np.linspace(0.5, 20, 32) + 40).round(2)
    base[:, 19] = 0.1
    near_duplicates = base[:20].copy()
    near_duplicates[:, 20:] += rng.normal(0, 0.15, (20, 12))
    vectors = [
        *base.tolist(),
        *near_duplicates.tolist(),
        *base[:1].tolist() * 50,
        *_make_invalid_vectors(32),
        [0.0, 0.0],
    ]
    return [(vector, START + i * HOUR) for i, vector in enumerate(vectors, start=-3)]


def _make_wide_label_rows(rng) -> list[tuple]:
    initial_labels = [
        (i, int(rng.integers(4)), START + (i + 1) * HOUR) for i in range(175)
    ]
    day = 24 * HOUR
    microsecond = timedelta(microseconds=1)
    boundary_labels = [
        (5, 1, START + 5 * HOUR + offset)
        for offset in (-microsecond, 0 * day, day, day + microsecond)
    ]
    corrections = [(6, 3, START + 7 * HOUR), (7, None, START + 9 * HOUR), (8, 2, START)]
    conflicting_labels = [(9, i % 3, START + 10 * HOUR) for i in range(90)]
    return initial_labels + boundary_labels + corrections + conflicting_labels


def _make_score_rows(rng) -> list[tuple]:
    labels = rng.integers(2, size=240).tolist()
    tied_scores = [
        (1 + i % 3 // 2, y, round(y - 0.5 + rng.normal(), 1))
        for i, y in enumerate(labels)
    ]
    edge_case_scores = (None, nan, inf, -inf, 0.0, -0.0, 1e300)
    edge_case_rows = [
        (3, label, score) for label in (0, 1, None, -1, 7) for score in edge_case_scores
    ]
    single_row_groups = [(4, 0, -1.0), (5, None, 1.0), (6, 1, nan), (7, 1, 0.5)]
    tied_f1 = [(8, 1, 4.0), (8, 0, 3.0), (8, 0, 2.0), (8, 1, 1.0)]
    return [
        (*row, START + i * HOUR / 3)
        for i, row in enumerate(
            tied_scores + edge_case_rows + single_row_groups + tied_f1
        )
    ]


def _make_embedding_rows(rng) -> list[tuple]:
    vectors = rng.normal(0, 0.125, (30, 64)).tolist()
    all_vectors = [*vectors, *vectors[:1] * 15, [3e38] * 64, *_make_invalid_vectors(64)]
    return [
        (vector, None if i % 8 == 0 else i % 10) for i, vector in enumerate(all_vectors)
    ]
