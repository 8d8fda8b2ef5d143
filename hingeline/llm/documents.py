"""The document schema shared by all operators: ``doc_id``, ``text`` and any additional columns.

A *document* is a distinct (id, text) pair. Rows with the same id and text are one document and get
the same results; rows that share only the id are different documents. Null ids sort last.
Additional columns may have any name and pass through, unless an output column overwrites them.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

KEY = ["id", "version"]
NULL_ID_SENTINEL = 2**63 - 1


def text() -> Column:
    """Return the document text, treating null as an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, which Python splits and lower-cases by ASCII rules only."""
    return text().cast("binary")


def document_key() -> list[Column]:
    """Return the non-null ``KEY`` columns that identify and order documents."""
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(NULL_ID_SENTINEL)).alias("id"),
        xxhash64(doc_id.isNull(), col("text").cast("string")).alias("version"),
    ]


def unique_column_name(df: DataFrame, prefix: str = "result") -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def add_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    struct_name = unique_column_name(df)
    return _flatten_struct(df.withColumn(struct_name, struct_col), struct_name)


def join_on_document_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which has one row per ``KEY``; unmatched documents get nulls."""
    struct_name = unique_column_name(docs)
    join_key = unique_column_name(docs, "key")
    fields = struct(*results.drop(*KEY).columns)
    # Compute the join key as its own column so the text is shuffled only if needed downstream.
    keyed = docs.withColumn(join_key, struct(*document_key()))
    joined = keyed.join(
        results.select(struct(*KEY).alias(join_key), fields.alias(struct_name)),
        join_key,
        "left",
    )
    return _flatten_struct(joined.drop(join_key), struct_name)


def wrap_rows(df: DataFrame, *columns: Column) -> DataFrame:
    """Return ``(row, *columns)``, nesting the input columns in ``row`` to avoid name collisions."""
    return df.select(struct("*").alias("row"), *columns)


def unwrap_rows(wrapped_df: DataFrame, *result_cols: Column | str) -> DataFrame:
    """Restore the original columns from the ``row`` struct and add ``result_cols``."""
    struct_name = unique_column_name(wrapped_df.select("row.*"))
    return _flatten_struct(
        wrapped_df.select("row.*", struct(*result_cols).alias(struct_name)), struct_name
    )


def null_safe_key(column: Column | str) -> Column:
    """Wrap a column in a struct so that nulls compare equal in both grouping and joins."""
    return struct((col(column) if isinstance(column, str) else column).alias("value"))


def _flatten_struct(df: DataFrame, struct_name: str) -> DataFrame:
    fields = df.schema[struct_name].dataType.names
    return df.withColumns({field: col(struct_name)[field] for field in fields}).drop(
        struct_name
    )
