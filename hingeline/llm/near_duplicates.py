"""Near-duplicate clustering using locality-sensitive hashing (LSH) and exact verification.

1. Each text is sketched once. Texts with the same shingle set are deduplicated into one *node*.
2. Nodes that match in an LSH band share a bucket. Buckets with the same smallest node form a
   *neighbourhood*, so a text is shuffled once for all bands that yield the same candidates.
3. A task compares the full shingle sets of a neighbourhood and emits a spanning forest, not pairs.
4. An oversized neighbourhood is first split into random parts that each include its most central
   node, which merges a large cluster of near duplicates in linear time. If multiple components
   remain, the nodes are regrouped by their rarest shingles (prefix filtering, which loses no edges)
   and compared in tiles.

Bucket sizes are not capped, so every candidate is verified, pruned by a bound or already connected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    row_number,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from hingeline.llm.batches import map_group_batches, make_row_udf, sorted_distinct
from hingeline.llm.components import connected_components
from hingeline.llm.documents import (
    KEY,
    NULL_ID_SENTINEL,
    join_on_document_key,
    document_key,
    text_bytes,
    wrap_rows,
)
from hingeline.llm.shingles import (
    MAX_SKETCH_SIZE,
    band_keys,
    count_shared_shingles,
    padded_words,
    similarity_sketch,
    window_hashes,
)
from hingeline.operators.ordering import top_n_per_key
from hingeline.operators.partitioning import (
    explode_shards,
    join_aggregate,
    hash_shard,
    shard_count,
)
from hingeline.workspace import Store, scratch_tables, write_and_reread

# Target shingle count and approximate maximum node count for each part of a neighbourhood.
SHINGLES_PER_PART = 400_000
NODES_PER_PART = 400


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if the Jaccard similarity of their ``words``-word shingle sets is at least
    ``threshold``. The number of bands, each of ``band_size`` bins, is chosen so that a pair at the
    threshold has a false negative probability of at most ``miss``, assuming independent bins.
    """

    words: int = 5
    threshold: float = 0.8
    band_size: int = 5
    miss: float = 1e-9

    def __post_init__(self):
        fractions_in_range = 0 < self.threshold <= 1 and 0 < self.miss < 1
        if min(self.words, self.band_size) < 1 or not fractions_in_range:
            raise ValueError(
                f"sizes must be positive and shares between 0 and 1 in {self}"
            )
        if self.bands * self.band_size > MAX_SKETCH_SIZE:
            raise ValueError("so low a threshold needs a smaller band_size")

    @property
    def bands(self) -> int:
        collision_prob = self.threshold**self.band_size
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss) / math.log1p(-collision_prob))
        )

    def reached(self, intersection, union):
        """Return whether ``intersection / union`` meets the threshold, for arrays or columns.

        Uses integer arithmetic so that pairs exactly at the threshold match.
        """
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * ratio.denominator >= union * ratio.numerator

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        return sorted_distinct(
            window_hashes(padded_words(text, self.words), self.words)
        )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's smallest id) and ``kept``.

    Words are split on ASCII whitespace and lower-cased (A to Z only); long texts are not truncated.
    A text shorter than one shingle forms a single shingle. Null, empty or blank text has no
    shingles and matches nothing. ``kept`` is true when the row's id equals its component id, so
    duplicate rows all get the same value. A component containing only null ids has a null id.
    Empty input produces empty output, and existing columns with the output names are overwritten.
    """
    representative_id = col("leader.id")
    results = _find_representatives(docs, similarity).select(
        *KEY,
        "n_shingles",
        nullif(representative_id, lit(NULL_ID_SENTINEL)).alias("component_id"),
        (representative_id == col("id")).alias("kept"),
    )
    return join_on_document_key(docs, results)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unchanged row per component found by ``group_near_duplicates``.

    The row with the smallest id is kept. Ties are broken by hash, including among duplicate rows.
    """
    representatives = _find_representatives(docs, similarity).filter(
        struct(*KEY) == col("leader")
    )
    tie_breaker = xxhash64(col("row").dropFields("text").cast("string"))
    deduplicated = top_n_per_key(
        wrap_rows(docs, *document_key()), KEY, [tie_breaker], 1
    )
    return deduplicated.join(representatives, KEY, "semi").select("row.*")


def _find_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(*KEY, n_shingles, leader)`` per document; ``leader`` is its component's min key."""
    texts = docs.select(*document_key(), text_bytes().alias("text"))
    with scratch_tables(docs.sparkSession) as store:
        sketched = texts.select(
            *KEY, _compute_sketch(col("text"), similarity).alias("sketch")
        )
        sketches = store(sketched.select(*KEY, "sketch.*"))
        nodes = top_n_per_key(
            sketches.filter(col("n_shingles") > 0), ["digest"], KEY, 1
        )
        nodes = store(
            nodes.withColumn("node", monotonically_increasing_id()).drop("place")
        )

        members = _build_neighbourhoods(nodes, store)
        candidates = nodes.join(members, "node", "semi").select(*KEY, "node")
        node_texts = store(
            texts.join(candidates, KEY).select("node", "text").dropDuplicates(["node"])
        )
        roots = connected_components(
            _verify(_split_into_tiles(members), node_texts, similarity), store
        )
        oversized = members.filter(col("parts") > 1)
        if not oversized.isEmpty():
            roots = _merge_components_across_parts(
                oversized, roots, node_texts, similarity, store
            )

        nodes_with_roots = _with_roots(nodes.select("node", "digest", *KEY), roots)
        min_keys = nodes_with_roots.groupBy("root").agg(
            F.min(struct(*KEY)).alias("leader")
        )
        representatives = join_aggregate(nodes_with_roots, min_keys, ["root"]).select(
            "digest", "leader"
        )
        joined = (
            sketches.drop("bands").distinct().join(representatives, "digest", "left")
        )
        representative_key = coalesce("leader", struct(*KEY)).alias("leader")
        return write_and_reread(joined.select(*KEY, "n_shingles", representative_key))


def _compute_sketch(text_col: Column, similarity: SimilarityConfig) -> Column:
    n_bands = similarity.bands

    def sketch(data: bytes) -> tuple:
        hashes = similarity.shingle_hashes(data)
        keys = None
        if len(hashes):
            keys = band_keys(
                similarity_sketch(hashes, n_bands * similarity.band_size), n_bands
            )
        return len(hashes), xxh3_128_digest(hashes.tobytes()), keys

    return make_row_udf(sketch, "n_shingles long, digest binary, bands array<long>")(
        text_col
    )


def _build_neighbourhoods(nodes: DataFrame, store: Store) -> DataFrame:
    """Return ``(head, node, n_shingles, parts, centre)``, where ``head`` is the neighbourhood id.

    The centre is the member with the largest total bucket size, typically the original among a set
    of edited copies.
    """
    entries = nodes.select("node", "n_shingles", explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("head"), count("*").alias("size")
    )
    members = store(
        join_aggregate(entries, buckets.filter(col("size") > 1), ["bucket"])
        .groupBy("node", "n_shingles")
        .agg(collect_set("head").alias("heads"), F.sum("size").alias("peers"))
        .select(explode("heads").alias("head"), "node", "n_shingles", "peers")
    )
    centre = F.max(struct("peers", "node"))["node"].alias("centre")
    sizes = members.groupBy("head").agg(_part_count(lit(True)).alias("parts"), centre)
    return store(join_aggregate(members.drop("peers"), sizes, ["head"]))


def _part_count(condition: Column) -> Column:
    """Return the number of parts needed for the neighbourhood members matching ``condition``."""
    load = greatest("n_shingles", lit(SHINGLES_PER_PART // NODES_PER_PART))
    return shard_count(F.sum(when(condition, load)), SHINGLES_PER_PART)


def _split_into_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each neighbourhood into tiles, replicating its centre to every tile."""
    is_centre = col("node") == col("centre")
    shard = hash_shard(struct("head", "node"), col("parts"))
    sharded = members.filter(~is_centre).withColumn("left", shard)
    replicated = members.filter(is_centre).withColumn(
        "left", explode_shards(col("parts"))
    )
    return sharded.unionByName(replicated).select(
        "head", "left", col("left").alias("right"), "node"
    )


def _merge_components_across_parts(
    oversized: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    store: Store,
) -> DataFrame:
    """Merge components connected by edges between different parts of a neighbourhood."""
    members = _with_roots(oversized.select("head", "node", "n_shingles"), roots)
    members = store(_filter_unresolved_groups(members, "head"))
    if members.isEmpty():
        return roots
    members = store(
        _regroup_by_prefix_filter(
            members.drop("head").distinct(), texts, similarity, store
        )
    )
    if members.isEmpty():
        return roots
    edges = _verify(_cross_component_tiles(members, store), texts, similarity)
    return connected_components(roots.unionByName(edges), store)


def _filter_unresolved_groups(members: DataFrame, group_col: str) -> DataFrame:
    """Keep the members of groups that span more than one component."""
    group_flags = members.groupBy(group_col).agg(
        (F.min("root") < F.max("root")).alias("mixed")
    )
    return join_aggregate(members, group_flags.filter("mixed"), [group_col], "semi")


def _regroup_by_prefix_filter(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Regroup nodes into much smaller neighbourhoods without losing any cross-component match.

    Shingles are sorted by ascending frequency. The intersection of two sets starts at their first
    shared shingle, so each set is indexed only under shingles whose suffix is long enough to meet
    the threshold (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
    Frequent shingles, from boilerplate or an original with many edited copies, sort too late to
    generate candidates.
    """
    shingle_udf = make_row_udf(
        lambda text: similarity.shingle_hashes(text).view("i8"), "array<long>"
    )
    entries = nodes.join(texts, "node").withColumn(
        "shingle", explode(shingle_udf("text"))
    )
    entries = store(entries.drop("text"))
    size = col("n_shingles")
    suffix_size = col("rest")
    frequency = col("count")
    position = (
        row_number().over(Window.partitionBy("node").orderBy(frequency, "shingle")) - 1
    )
    prefix_index = store(
        join_aggregate(entries, entries.groupBy("shingle").count(), ["shingle"])
        .withColumn("rest", size - position)
        .filter((frequency > 1) & similarity.reached(suffix_size, size))
    )
    shingle_stats = prefix_index.groupBy("shingle").agg(
        F.min(size).alias("least"), F.min("node").alias("head")
    )
    can_match = similarity.reached(suffix_size, size + col("least") - suffix_size)
    candidates = store(
        join_aggregate(prefix_index, shingle_stats, ["shingle"]).filter(can_match)
    )
    return (
        _filter_unresolved_groups(candidates, "shingle")
        .select("head", *nodes.columns)
        .distinct()
    )


def _cross_component_tiles(members: DataFrame, store: Store) -> DataFrame:
    """Build tiles pairing each node outside a neighbourhood's largest component with all others."""
    sizes = members.groupBy("head", "root").count()
    largest = sizes.groupBy("head").agg(
        F.max(struct("count", "root"))["root"].alias("largest")
    )
    members = store(join_aggregate(members, largest, ["head"]))
    is_outside = col("root") != col("largest")
    part_counts = members.groupBy("head").agg(
        _part_count(is_outside).alias("outer"), _part_count(~is_outside).alias("inner")
    )
    n_outer, n_inner = col("outer"), col("inner")
    own_part = when(is_outside, hash_shard("node", n_outer)).otherwise(
        n_outer + hash_shard("node", n_inner)
    )
    other_part = explode_shards(when(is_outside, n_outer + n_inner).otherwise(n_outer))
    tiled = join_aggregate(members, part_counts, ["head"]).select(
        "head", "node", own_part.alias("own"), other_part.alias("other")
    )
    tile_keys = least("own", "other").alias("left"), greatest("own", "other").alias(
        "right"
    )
    return tiled.select("head", *tile_keys, "node")


def _verify(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a ``(node, root)`` spanning forest of each tile's pairs that meet the threshold."""

    def build_forests(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        nodes = batch["node"].to_numpy()
        roots = nodes.copy()
        for start, stop in zip(offsets, offsets[1:]):
            intersection = count_shared_shingles(
                batch["text"][start:stop].to_pylist(), similarity.words
            )
            union = (
                np.add.outer(intersection.diagonal(), intersection.diagonal())
                - intersection
            )
            roots[start:stop] = nodes[
                start + _label_components(similarity.reached(intersection, union))
            ]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)

    tile_keys = ["head", "left", "right"]
    return map_group_batches(
        tiles.join(texts, "node"), tile_keys, build_forests, "node long, root long"
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, len(adjacency)).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
