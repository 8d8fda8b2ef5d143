"""Tests for subword tokenization using brute-force enumeration, SentencePiece and round trips."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import array, concat
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from hingeline.llm import jobs, pieces
from hingeline.llm.pieces import decode, encode, load_vocabulary, segmentation
from hingeline.llm.tables import read_corpus_table
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_edge_case_texts,
    prose,
    create_texts_table,
    with_clashing_columns,
)
from tests.support import get_physical_plan, create_dataframe


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture
def model():
    content = Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL).read_bytes()
    return model_format.ModelProto.FromString(content)


def get_n_best_segmentations(
    spark, texts, vocabulary, n_best: int
) -> list[list[tuple]]:
    """Return the n-best ``(score, ids)`` pairs for each text, highest score first."""
    encoded_df = encode(create_texts_table(spark, enumerate(texts)), vocabulary, n_best)
    scores = concat(array("score"), "alternatives.score")
    rows = encoded_df.select(
        "doc_id", scores, array(*map(segmentation, range(n_best)))
    ).collect()
    return [list(zip(scores, paths)) for _, scores, paths in sorted(rows)]


def test_n_best_segmentations_match_brute_force(spark, vocabulary, model):
    ids = {
        entry.piece: n
        for n, entry in enumerate(model.pieces)
        if entry.type == entry.NORMAL
    }

    def enumerate_paths(suffix: str) -> list[list[int]]:
        ends = [end for end in range(1, len(suffix) + 1) if suffix[:end] in ids]
        return [
            [ids[suffix[:end]], *tail]
            for end in ends
            for tail in enumerate_paths(suffix[end:])
        ] or [[]]

    texts = (
        "a|in|the the the|unbelievable|to be, or no|a  b   c|été 2024|aaaaaaaa".split(
            "|"
        )
    )
    for text, result in zip(
        texts, get_n_best_segmentations(spark, texts, vocabulary, 12)
    ):
        paths = enumerate_paths(f" {text}".replace(" ", "▁"))
        expected_scores = sorted(
            (vocabulary.scores[path].sum() for path in paths), reverse=True
        )
        assert [score for score, _ in result] == expected_scores[:12]
        for score, path in result:
            assert path in paths and vocabulary.scores[path].sum() == score
        assert len({tuple(path) for _, path in result}) == len(result)


def test_unigram_ranking_matches_sentencepiece(spark, vocabulary, model, tmp_path):
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece, score in zip(model.pieces, vocabulary.scores):
        piece.score = score if piece.type == piece.NORMAL else 0
    (model_file := tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    processor = SentencePieceProcessor(model_file=str(model_file))

    texts = [prose(seed, 30) for seed in range(10)]
    for text, result in zip(
        texts,
        get_n_best_segmentations(spark, texts, load_vocabulary(str(model_file)), 5),
    ):
        expected = [
            vocabulary.scores[path].sum()
            for path in processor.nbest_encode_as_ids(text, 5)
        ]
        assert [score for score, _ in result] == pytest.approx(expected, abs=2e-3)


def test_edge_case_texts_round_trip(spark, vocabulary, model, monkeypatch):
    monkeypatch.setattr(pieces, "PORTION_BYTES", 1)
    rows = [
        *make_edge_case_texts(),
        (1, "<s> <unk> </s> <0x41>"),
        (2, "  leading and trailing  "),
        (3, "▁x"),
    ]
    encoded_df = encode(
        with_clashing_columns(create_texts_table(spark, rows), "ids"), vocabulary
    )
    result = encoded_df.withColumns(
        {
            "best": decode("ids", vocabulary),
            "third": decode(segmentation(2), vocabulary),
        }
    ).collect()
    processor = SentencePieceProcessor(model_proto=model.SerializeToString())
    assert len(result) == len(rows)
    assert_clashing_columns_preserved(result)
    for row in result:
        assert row.round_trips and not {0, 1, 2} & set(row.ids)
        assert row.best == processor.decode(row.ids) == (row.text or "")
        assert row.third == (row.text if len(row.alternatives) > 1 else None)


def test_decode_handles_special_invalid_and_null_ids(spark, vocabulary):
    letter_id, invalid_utf8_id = (
        int(vocabulary.byte_ids[byte]) for byte in (0x41, 0xFF)
    )
    ids_df = create_dataframe(
        spark,
        "ids array<int>",
        [([1, letter_id, None, -4, 10**6, invalid_utf8_id, 2],), (None,)],
    )
    assert [text for text, in ids_df.select(decode("ids", vocabulary)).collect()] == [
        "A�",
        None,
    ]


def test_handles_empty_table_and_rejects_lossy_model(
    spark, vocabulary, model, tmp_path
):
    assert encode(create_texts_table(spark, []), vocabulary).collect() == []
    model.normalizer_spec.remove_extra_whitespaces = True
    (model_file := tmp_path / "lossy.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="normalizes"):
        load_vocabulary(str(model_file))


def test_job_encodes_all_texts_in_one_python_pass(spark, small_dir, model):
    processor = SentencePieceProcessor(model_proto=model.SerializeToString())
    docs = read_corpus_table(spark, small_dir, "documents")
    texts = dict(docs.select("doc_id", "text").collect())
    encoded_df = jobs.piece_segmentations(spark, small_dir)
    assert {
        row.doc_id: processor.decode(row.ids) for row in encoded_df.collect()
    } == texts
    plan = get_physical_plan(encoded_df)
    assert plan.count("on_batches") == 1 and "Exchange" not in plan
