"""Connected components of an edge list, in a logarithmic number of shuffle rounds.

Uses the large-star and small-star steps of Kiveris et al., "Connected components in MapReduce and
beyond", 2014. Each step is a per-node minimum and a join, so no task collects a node's neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from hingeline.operators.partitioning import join_aggregate
from hingeline.workspace import Store


def connected_components(input_edges: DataFrame, store: Store) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; the root is its component's smallest node.

    ``input_edges`` holds undirected edges in the same two columns. ``store`` materialises each
    iteration to truncate its lineage.
    """
    oriented_edges = input_edges.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    edges = store(_clean_edges(oriented_edges))
    while not _is_star_forest(edges):
        edges = store(_clean_edges(_small_star(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_aggregate(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = join_aggregate(edges, _min_neighbours(edges), ["node"])
    return joined.select(new_node.alias("node"), col("lowest").alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _clean_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(col("node") != col("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("edges")
    )
    return degrees.filter((col("has_root") == 1) & (col("edges") > 1)).count() == 0
