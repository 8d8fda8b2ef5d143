"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every
stage but the last preserves its input columns. See each operator's docstring for how it handles
edge cases. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from hingeline.llm.jobs import SOURCE_WEIGHTS, train_quality_model
from hingeline.llm.mixing import cycling_weights, mix_sources
from hingeline.llm.near_duplicates import drop_near_duplicates
from hingeline.llm.pieces import encode, load_vocabulary
from hingeline.llm.repeated_spans import remove_repeated_spans
from hingeline.llm.tables import read_corpus_table
from hingeline.workspace import scratch_tables, write_and_reread


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as empty text."""
    return train_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts with no words never count as duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans seen earlier in the corpus and recompute ``n_chars``. No rows are dropped."""
    return remove_repeated_spans(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents by source weight. Copies keep their ``doc_id``."""
    return mix_sources(docs, cycling_weights(SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its best-scoring tokenizations. Null or empty text yields no ids."""
    encoded_df = encode(docs, load_vocabulary()).drop("text")
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_spans),
    ("source_mix", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return write_and_reread(final_stage(spark, docs, sf_dir))
