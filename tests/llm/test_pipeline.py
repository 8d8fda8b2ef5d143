"""End-to-end tests for the five pipeline stages on a corpus with known data quality issues."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from hingeline.llm.pieces import decode, load_vocabulary
from hingeline.workspace import write_and_reread
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_clashing_columns_preserved,
    replace_random_words,
    junk,
    make_edge_case_texts,
    prose,
    with_clashing_columns,
)
from tests.support import create_dataframe

LABEL_SCHEMA = "doc_id long, quality int"


def write_tables(spark, data_dir, texts, labels) -> None:
    rows = [
        (n, text, None, ["a", "b", None][(n or 0) % 3], len(text or ""))
        for n, text in texts
    ]
    docs = with_clashing_columns(
        create_dataframe(spark, DOCUMENTS_SCHEMA, rows), "kept", "size", "spans"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_dataframe(spark, LABEL_SCHEMA, labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = {n: prose(n, 100 + n % 50) for n in range(200)}
    passage = prose(1000, 60)
    duplicates = {
        300: clean[0],
        301: replace_random_words(clean[1], 1, 1),
        302: f"{prose(302, 50)} {passage}",
        303: f"{prose(303, 50)}|{passage}",
    }
    spam = {n: junk(n, 100) for n in range(400, 440)}
    texts = [
        *clean.items(),
        *duplicates.items(),
        *spam.items(),
        *make_edge_case_texts(),
    ]
    write_tables(spark, tmp_path, texts, [(n, 1) for n in clean] + [(None, None)])

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    stage_outputs = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = write_and_reread(stage(spark, docs, str(tmp_path)))
        stage_outputs.append(docs.collect())
        assert_clashing_columns_preserved(stage_outputs[-1])
    filtered, deduped, span_deduped, mixed = (
        Counter(row.doc_id for row in rows) for rows in stage_outputs[:4]
    )
    texts = {row.doc_id: row.text for row in stage_outputs[2]}

    assert (
        filtered.keys() >= {*clean, *duplicates} and not filtered.keys() & spam.keys()
    )
    assert (
        filtered - deduped >= Counter([300, 301, 907])
        and deduped.keys() >= clean.keys()
    )
    assert span_deduped == deduped and texts.items() >= clean.items()
    assert (texts[302], texts[303]) == (duplicates[302], f"{prose(303, 50)}|")
    assert all(
        row.n_chars == (row.text and len(row.text))
        for row in stage_outputs[2]
        if row.text != ""
    )
    assert set(mixed.values()) >= {1, 2} and mixed.keys() < span_deduped.keys()
    decoded = docs.select("doc_id", decode("ids", load_vocabulary())).collect()
    assert Counter(decoded) == Counter(
        (row.doc_id, row.text or "") for row in stage_outputs[3]
    )


def test_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
