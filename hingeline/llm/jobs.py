"""Jobs that run each corpus operator on its full input table, given ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from hingeline.llm.chat import rotate_perspectives
from hingeline.llm.chat_tokens import load_chat_encoding, tokenize_examples
from hingeline.llm.documents import text_bytes
from hingeline.llm.license_scan import scan_licenses
from hingeline.llm.mixing import cycling_weights, plan_mix
from hingeline.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from hingeline.llm.pieces import encode, load_vocabulary
from hingeline.llm.quality_classifier import QualityModel, train_quality_classifier
from hingeline.llm.quality_rules import (
    apply_cutoffs,
    calibrate_cutoffs,
    add_quality_metrics,
)
from hingeline.llm.repeated_spans import bytes_outside_spans, find_repeated_spans
from hingeline.llm.sharding import shuffle_into_shards
from hingeline.llm.tables import read_corpus_table
from hingeline.llm.vector_search import build_index
from hingeline.workspace import write_and_reread

SOURCE_WEIGHTS = (5, 2, 1)
LABEL_FOLDS = 5
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")
SHARDS = 24
RECORD_HEADER_BYTES = 8
QUERY_SPACING = 20


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 5, 2, 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    mix_plan = plan_mix(docs, cycling_weights(SOURCE_WEIGHTS))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a classifier trained on positive labels from 4 of 5 folds."""
    docs = _read_texts(spark, data_dir)
    scored = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    ).score(docs)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing every duplicate of a 100-byte substring."""
    spans_df = find_repeated_spans(_read_texts(spark, data_dir))
    removed_bytes = aggregate(
        "spans", lit(0), lambda acc, span: acc + span.stop - span.start
    )
    return spans_df.select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        removed_bytes.cast("long").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2(bytes_outside_spans(text_bytes(), col("spans")), 256).alias("kept_sha256"),
        "spans",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licences per document: exact matches of three base phrases, and all fuzzy matches."""

    def join_labels(notices_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{notices_col}.label")), ",")

    base_matches = F.filter(
        "notices",
        lambda notice: (notice.edits == 0) & notice.phrase.isin(*BASE_PHRASES),
    )
    similarities = transform(
        "notices", lambda notice: 1 - notice.edits / length(notice.phrase)
    )
    scanned = scan_licenses(_read_texts(spark, data_dir)).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        join_labels("base").alias("base_labels"),
        join_labels("notices").alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
        "notices",
    )


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four best SentencePiece segmentations and whether it round-trips."""
    encoded = encode(_read_texts(spark, data_dir), load_vocabulary())
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded.select(
        "doc_id", n_tokens, "ids", "score", "alternatives", "round_trips"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and filter result under cutoffs calibrated per language."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    metrics_df = write_and_reread(add_quality_metrics(docs).drop("text"))
    cutoffs = calibrate_cutoffs(
        metrics_df, read_corpus_table(spark, data_dir, "labels")
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = apply_cutoffs(metrics_df, cutoffs)
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "broken_rules"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 3-word shingles and a Jaccard threshold of 0.85."""
    grouped = group_near_duplicates(
        _read_texts(spark, data_dir), SimilarityConfig(words=3, threshold=0.85)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def uniform_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position after a uniform shuffle into 24 shards of equal row count.

    Sizes and checksums are computed on the texts after the shuffle.
    """
    return shuffle_into_shards(_read_texts(spark, data_dir), SHARDS).select(
        "doc_id",
        (length(text_bytes()).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    neighbours = build_index(vectors).search(
        vectors.filter(col("vec_id") % QUERY_SPACING == 0)
    )
    return neighbours.select("query_id", "rank", "vec_id", "score")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with the spans and tokens to train on."""
    examples = rotate_perspectives(read_corpus_table(spark, data_dir, "conversations"))
    return tokenize_examples(examples, load_chat_encoding())


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a classifier for ``docs`` using the positive labels outside the held-out fold."""
    return train_quality_classifier(
        docs, labels.filter((col("quality") == 1) & ~_is_held_out())
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % LABEL_FOLDS == 0


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
