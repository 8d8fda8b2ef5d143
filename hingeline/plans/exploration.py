"""Exploratory analysis jobs: dataset shapes, class distributions, scatter plots and distances."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, transform, when

from hingeline.functions import vectors
from hingeline.functions.kernels import ColumnKernel
from hingeline.operators import profiling
from hingeline.operators.bandwidth import median_distances
from hingeline.plans import presets
from hingeline.sources import inputs
from hingeline.sources.tables import read_table

# Source table and grid cell size for each scatter plot.
FIGURES = {
    "blobs": ("blobs", 0.5),
    "spiral": ("swiss_roll", 0.5),
    "moons": ("moons", 0.0625),
    "circles": ("circles", 0.0625),
}


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each dataset's size, training set size and vector dimensions to detect ragged rows."""
    return profiling.profile_shapes(read_table(spark, data_dir, "points"), "dataset_id")


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of each class per dataset."""
    labelled_df = inputs.filter_labelled(read_table(spark, data_dir, "points"))
    return profiling.class_shares(
        labelled_df.select("id", "dataset_id", "label").distinct(), "dataset_id"
    )


def class_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points per class and grid cell for scatter plots of the four 2D datasets."""
    grid_dfs = []
    for figure, (table, cell_size) in FIGURES.items():
        points_df = inputs.filter_labelled(
            inputs.load_plane_points(spark, data_dir, table)
        )
        grid_df = profiling.scatter_grid(points_df, cell_size)
        grid_dfs.append(grid_df.select(lit(figure).alias("figure"), "*"))
    return reduce(DataFrame.unionByName, grid_dfs)


def median_pair_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dataset's kernel bandwidth as its approximate median pairwise distance."""
    return median_distances(inputs.load_feed_points(spark, data_dir), "dataset_id")


def vec_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the L2 norm and unit vector of each wide vector, regardless of dimension.

    Both are null for vectors with non-finite values.
    """
    norm_col = col("norm")
    norm_expr = when(vectors.all_finite("features"), vectors.norm("features"))
    unit_vector = when(norm_col > 0, transform("features", lambda x: x / norm_col))
    with_norm_df = read_table(spark, data_dir, "wide_vectors").withColumn(
        "norm", norm_expr
    )
    return with_norm_df.select("vector_id", "norm", unit_vector.alias("unit_vector"))


def centroid_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled wide vector's dot product with and distance to its class centroid."""
    return _load_points_with_class_centroids(spark, data_dir).select(
        "vector_id",
        "label",
        vectors.dot("features", "centroid").alias("inner_product"),
        vectors.distance("features", "centroid").alias("distance"),
    )


def vec_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each labelled wide vector with its class centroid, element by element.

    Returns their difference, midpoint and element-wise product.
    """
    return _load_points_with_class_centroids(spark, data_dir).select(
        "vector_id",
        vectors.subtract("features", "centroid").alias("difference"),
        vectors.scale(vectors.add("features", "centroid"), 0.5).alias("midpoint"),
        vectors.multiply("features", "centroid").alias("product"),
    )


def vec_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dot product of each ``small_sets`` point with its set's centroid."""
    return _compare_to_set_centroids(
        spark,
        data_dir,
        inner_product=lambda x, z: vectors.dot(x, z, inputs.PLANE_WIDTH),
    )


def vec_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ``small_sets`` point's distance and squared distance to its set's centroid."""
    return _compare_to_set_centroids(
        spark,
        data_dir,
        distance=lambda x, z: vectors.distance(x, z, inputs.PLANE_WIDTH),
        squared_distance=lambda x, z: vectors.squared_distance(
            x, z, inputs.PLANE_WIDTH
        ),
    )


def rbf_kernel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the RBF kernel between each ``small_sets`` point and its set's centroid."""
    return _compare_to_set_centroids(spark, data_dir, k=presets.GAUSSIAN)


def poly_kernel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the polynomial kernel between each ``small_sets`` point and its set's centroid."""
    return _compare_to_set_centroids(spark, data_dir, k=presets.POLYNOMIAL)


def _load_points_with_class_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    points_df = inputs.load_wide_points(spark, data_dir).withColumnRenamed(
        "id", "vector_id"
    )
    return profiling.with_centroids(points_df, ["label"], inputs.WIDE_WIDTH)


def _compare_to_set_centroids(
    spark: SparkSession, data_dir: str, **measures: ColumnKernel
) -> DataFrame:
    points_df = inputs.load_plane_points(spark, data_dir, "small_sets")
    vector_cols = col("features"), col("centroid")
    measure_cols = [
        measure(*vector_cols).alias(name) for name, measure in measures.items()
    ]
    with_centroids_df = profiling.with_centroids(
        points_df, ["set_id"], inputs.PLANE_WIDTH
    )
    return with_centroids_df.select("id", "set_id", *measure_cols)
