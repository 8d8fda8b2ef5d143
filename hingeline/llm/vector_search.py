"""Approximate maximum inner product search (MIPS) over learned partitions.

A router trained on a bounded sample assigns each vector to one partition and routes each query to
its most probable partitions, where vectors are scored exactly. The number of partitions to probe is
calibrated against an exhaustive search for a sample of the queries.

Each partition and its queries are split into tiles of bounded size, so skew from duplicate vectors
or similar queries is spread across as many tasks as needed. Only each tile's top-k results are
shuffled downstream.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, exists, explode, forall, lit

from hingeline.functions.randomness import DEFAULT_SEED
from hingeline.llm.batches import map_group_batches, concat_ranges
from hingeline.llm.partition_router import Router, fit_router
from hingeline.llm.sampling import bounded_sample
from hingeline.operators.ordering import top_n_per_key
from hingeline.operators.partitioning import explode_shards, hash_shard
from hingeline.workspace import write_and_reread

NEIGHBOURS = 20
TARGET_RECALL = 0.95
MAX_SAMPLE = 8192
CALIBRATION_QUERIES = 256
# Approximate maximum number of indexed vectors per tile. The same limit applies to queries.
TILE_ROWS = 16_384

_MIN_SAMPLE_PER_PARTITION = 16
_PRODUCTS_AT_ONCE = 2**21
_FOUND = "query_id long, vec_id long, score double, partition int"


@dataclass(frozen=True)
class VectorIndex:
    """A router and the ``(vec_id, embedding, partition)`` table of indexed vectors."""

    router: Router
    vectors: DataFrame

    def search(
        self,
        queries: DataFrame,
        neighbours: int = NEIGHBOURS,
        probes: int | None = None,
    ) -> DataFrame:
        """Return approximate nearest neighbours as ``(query_id, rank, vec_id, score, partition)``.

        ``queries`` follows the input rules of ``build_index``, and a query never matches its own ID.
        Scores are inner products summed sequentially in double precision, with ties broken by the
        smaller ID. ``probes`` defaults to the result of ``probes_for_recall``. A query probes extra
        partitions if needed to reach ``neighbours`` candidates, so it returns fewer results only if
        the index is too small.
        """
        queries = _deduplicate_by_id(_filter_valid_vectors(queries))
        probes = probes or self.probes_for_recall(queries, neighbours)
        sizes = _partition_sizes(self.vectors, self.router)
        routes = _probe_partitions(self.router, probes, sizes, neighbours + 1)
        routed_df = write_and_reread(queries.withColumn("routes", routes))
        routed_df = routed_df.select(
            "vec_id", "embedding", explode("routes").alias("partition")
        )

        num_shards = _tiles_per_side(sizes)
        num_blocks = _tiles_per_side(_partition_sizes(routed_df, self.router))
        index_df = self.vectors.select(
            "*",
            hash_shard("vec_id", num_shards).alias("shard"),
            explode_shards(num_blocks).alias("block"),
        )
        query_df = routed_df.select(
            "*",
            explode_shards(num_shards).alias("shard"),
            hash_shard("vec_id", num_blocks).alias("block"),
        )
        combined_df = index_df.withColumn("asks", lit(False))
        combined_df = combined_df.union(query_df.withColumn("asks", lit(True)))
        tile_keys = ["partition", "shard", "block"]
        candidates_df = map_group_batches(
            combined_df, tile_keys, partial(_search_tiles, neighbours), _FOUND
        )
        ranked_df = top_n_per_key(
            candidates_df, ["query_id"], [desc("score"), "vec_id"], neighbours
        )
        rank = col("place").alias("rank")
        return ranked_df.select("query_id", rank, "vec_id", "score", "partition")

    def recall_by_probes(
        self, queries: DataFrame, neighbours: int = NEIGHBOURS
    ) -> np.ndarray:
        """Estimate recall at 1, 2, ... probes from ``CALIBRATION_QUERIES`` exhaustive searches."""
        sample = bounded_sample(
            _deduplicate_by_id(_filter_valid_vectors(queries)),
            CALIBRATION_QUERIES,
            "calibration",
        )
        sample_df = queries.sparkSession.createDataFrame(sample)
        ground_truth = self.search(
            sample_df, neighbours, self.router.partitions
        ).toArrow()
        if not len(ground_truth):
            return np.ones(self.router.partitions)
        sample = sample.sort_by("vec_id")
        probe_ranks = np.argsort(
            self.router.ranking(
                _to_padded_matrix(sample["embedding"], self.router.width)
            )
        )
        query_indices = np.searchsorted(
            sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        hit_ranks = probe_ranks[query_indices, ground_truth["partition"].to_numpy()]
        return np.cumsum(
            np.bincount(hit_ranks, minlength=self.router.partitions)
        ) / len(ground_truth)

    def probes_for_recall(
        self,
        queries: DataFrame,
        neighbours: int = NEIGHBOURS,
        target_recall: float = TARGET_RECALL,
    ) -> int:
        """Return the minimum number of probes whose measured recall reaches ``target_recall``."""
        return 1 + int(
            np.searchsorted(self.recall_by_probes(queries, neighbours), target_recall)
        )


def build_index(
    vectors: DataFrame,
    num_partitions: int | None = None,
    max_sample: int = MAX_SAMPLE,
    seed: int = DEFAULT_SEED,
) -> VectorIndex:
    """Fit a router on up to ``max_sample`` rows of ``(vec_id, embedding)``, then index all rows.

    ``num_partitions`` defaults to the cube root of the row count and is capped at one partition per
    16 sampled rows. Rows are dropped if the ID is null or the vector is null, empty, all zeros or
    has non-finite values. Duplicate IDs keep the lexicographically smallest vector. Shorter vectors
    are zero-padded and other columns are ignored. An empty input gives an index with no matches.
    """
    valid_df = _filter_valid_vectors(vectors)
    sample = bounded_sample(valid_df, max_sample, f"{seed}:router")[
        "embedding"
    ].combine_chunks()
    num_partitions = num_partitions or round(valid_df.count() ** (1 / 3))
    num_partitions = max(
        1, min(num_partitions, len(sample) // _MIN_SAMPLE_PER_PARTITION)
    )
    width = int(np.median(sample.value_lengths())) if len(sample) else 1
    router = fit_router(_to_padded_matrix(sample, width), num_partitions, seed)

    def assign_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(router.ranking(_to_padded_matrix(embeddings, width))[:, 0])

    index_df = _deduplicate_by_id(valid_df).withColumn(
        "partition", arrow_udf(assign_partition, "int")("embedding")
    )
    return VectorIndex(router, write_and_reread(index_df))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return vectors.select(col("vec_id").cast("long"), "embedding").filter(is_valid)


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _partition_sizes(df: DataFrame, router: Router) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array(
        [counts.get(partition, 0) for partition in range(router.partitions)]
    )


def _tiles_per_side(sizes: np.ndarray) -> Column:
    """Return the tile count along one side (vectors or queries) of each row's partition."""
    return lit(np.maximum(-(-sizes // TILE_ROWS), 1).astype(np.int32))[col("partition")]


def _probe_partitions(
    router: Router, probes: int, sizes: np.ndarray, min_rows: int
) -> Column:
    """Select each query's top ``probes`` partitions, adding more to cover ``min_rows`` rows."""

    def route_queries(embeddings: pa.Array) -> pa.Array:
        ranking = router.ranking(_to_padded_matrix(embeddings, router.width))
        preceding_rows = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
        probe_mask = (np.arange(router.partitions) < probes) | (
            preceding_rows < min_rows
        )
        offsets = np.append(0, np.cumsum(probe_mask.sum(axis=1))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ranking[probe_mask])

    return arrow_udf(route_queries, "array<int>")("embedding")


def _search_tiles(
    neighbours: int, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for start, stop in zip(bounds, bounds[1:]):
        tile = batch.slice(start, stop - start)
        is_query = tile["asks"].to_numpy(zero_copy_only=False)
        ids = tile["vec_id"].to_numpy()
        if is_query.all() or not is_query.any():
            continue
        lengths = tile["embedding"].value_lengths().to_numpy()
        matrix = _to_padded_matrix(
            tile["embedding"], min(lengths[is_query].max(), lengths[~is_query].max())
        )
        vectors = matrix[~is_query]
        vector_ids = ids[~is_query]
        query_indices = np.flatnonzero(is_query)
        for block in np.array_split(
            query_indices, -(-len(query_indices) * len(vectors) // _PRODUCTS_AT_ONCE)
        ):
            matches = _top_k_neighbours(
                matrix[block], ids[block], vectors, vector_ids, neighbours
            )
            partition = pa.repeat(tile["partition"][0], len(matches["score"]))
            yield pa.record_batch({**matches, "partition": partition})


def _top_k_neighbours(
    queries: np.ndarray,
    query_ids: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> dict[str, np.ndarray]:
    """Return the top ``k`` vectors by inner product for each query.

    Matrix multiplication rounding varies between tiles, so it is only used to select candidates,
    with a tolerance for that error. Candidates are then rescored in a fixed summation order.
    """
    approx_scores = queries @ vectors.T
    is_not_self = query_ids[:, None] != ids
    approx_scores[~is_not_self] = -np.inf
    kth_index = max(len(ids) - k, 0)
    relative_error = 4 * queries.shape[1] * np.finfo(float).eps
    tolerance = (
        relative_error
        * np.linalg.norm(queries, axis=1)
        * np.linalg.norm(vectors, axis=1).max()
    )
    threshold = np.partition(approx_scores, kth_index, axis=1)[:, kth_index] - tolerance
    rows, columns = np.nonzero((approx_scores >= threshold[:, None]) & is_not_self)

    scores = np.zeros(len(rows))
    for left, right in zip(queries.T, vectors.T):
        scores += left[rows] * right[columns]
    order = np.lexsort([ids[columns], -scores, rows])
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return {
        "query_id": query_ids[rows[top_k]],
        "vec_id": ids[columns[top_k]],
        "score": scores[top_k],
    }


def _to_padded_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, truncating or zero-padding each to ``width``."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    lengths = np.minimum(embeddings.value_lengths().to_numpy(), width)
    values = embeddings.values.to_numpy()[
        concat_ranges(embeddings.offsets.to_numpy()[:-1], lengths)
    ]
    matrix = np.zeros((len(embeddings), width))
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
