"""Apply matrix functions to a DataFrame's feature vectors, one block of rows at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from hingeline.matrices import VALUES_PER_BLOCK, MatrixFunction, to_lists, to_matrix

# Results are returned to Spark in batches of about this many values.
VALUES_PER_BATCH = 2 * VALUES_PER_BLOCK


def map_features(
    points: DataFrame, func: MatrixFunction, output_size: int
) -> DataFrame:
    """Replace ``features`` with the ``output_size`` values that ``func`` returns per matrix row."""
    rows_per_block = max(1, VALUES_PER_BATCH // max(output_size, 1))
    features_index = points.columns.index("features")

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), rows_per_block):
                block = batch.slice(start, rows_per_block)
                mapped = to_lists(func(to_matrix(block[features_index])))
                yield block.set_column(features_index, "features", mapped)

    fields = list(points.schema)
    fields[features_index] = StructField("features", ArrayType(DoubleType()))
    return points.mapInArrow(map_batches, StructType(fields))


def with_score(
    points: DataFrame, func: MatrixFunction, output_column: str = "score"
) -> DataFrame:
    """Add ``output_column`` with the scalar that ``func`` returns for each feature matrix row."""

    @arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(func(to_matrix(features)))

    return points.withColumn(output_column, score("features"))
