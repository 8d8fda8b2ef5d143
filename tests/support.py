"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import hashlib
import importlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from hingeline.matrices import to_matrix
from hingeline.sources.tables import SCHEMAS


def create_dataframe(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(2)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in ascending order."""
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def collect_numpy_arrays(df: DataFrame, *columns: str) -> list[np.ndarray]:
    """Collect columns as NumPy arrays, sorted by the first column of ``df``; nulls become NaN."""
    table = df.toArrow().sort_by(df.columns[0])
    return [
        to_matrix(values) if pa.types.is_list(values.type) else values.to_numpy()
        for values in table.select(columns).columns
    ]


def trains(point_id: int) -> bool:
    return hashlib.md5(f"805:split:{point_id}".encode()).hexdigest() < "e666666666666"


def pairwise_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return sum(np.subtract.outer(x, z) ** 2 for x, z in zip(left.T, right.T))


def gaussian_kernel_matrix(
    left: np.ndarray, right: np.ndarray, sigma: float
) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.exp(-pairwise_squared_distances(left, right) / (2 * sigma**2))


def reference_gradient_descent(features, y, learning_rate, penalty, iterations=50):
    """Run summed-gradient descent on the hinge loss, excluding rows with y = 0 from training."""
    features, y = features[y != 0], y[y != 0]
    weights, costs = np.zeros(features.shape[1]), []
    for _ in range(iterations):
        margins = y * (features @ weights)
        costs.append(
            penalty * np.linalg.norm(weights) + np.maximum(1 - margins, 0).mean()
        )
        weights = weights - learning_rate * (
            len(y) * penalty * weights - (y * (margins < 1)) @ features
        )
    return weights, costs


def get_reference_sql(job) -> str | None:
    """Return the SQL query that defines a job's expected output, or None if there is none."""
    return getattr(
        importlib.import_module(f"{job.__module__}_sql"), job.__name__.upper(), None
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(connection.sql(query))


def assert_same_rows(df: DataFrame, expected: pa.Table, atol: float = 1e-9) -> None:
    """Assert that columns, types and rows match, ignoring row order and small float differences."""
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert list(map(_plain, actual.schema.types)) == list(
        map(_plain, expected.schema.types)
    )
    assert len(actual) == len(expected)

    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending") for field in sorted(scalar_fields, key=_is_double)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col) == pc.list_value_length(
                expected_col
            ), name
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null() == expected_col.is_null(), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=atol, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _plain(kind: pa.DataType):
    return [kind.value_type] if pa.types.is_list(kind) else kind


def _is_double(field: pa.Field) -> bool:
    return pa.types.is_floating(field.type)
