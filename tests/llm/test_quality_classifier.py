"""Tests for the positive-unlabelled (PU) classifier, based on its accuracy on held-out texts."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from hingeline.llm import jobs, quality_classifier
from hingeline.llm.quality_classifier import (
    fit_quality,
    train_quality_classifier,
    profile_documents,
)
from hingeline.llm.tables import read_corpus_table
from hingeline.llm.text_statistics import compute_text_profiles
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    junk,
    make_edge_case_texts,
    prose,
    create_texts_table,
    with_clashing_columns,
)
from tests.support import collect_numpy_arrays, create_dataframe


def make_web_text(seed: int) -> str:
    """Generate synthetic web text: junk for 30% of seeds, prose for the rest."""
    return (junk if seed % 10 < 3 else prose)(seed, 20 + seed % 150)


@pytest.fixture(scope="module")
def trusted(spark):
    return profile_documents(
        create_texts_table(spark, ((n, prose(-n, 20 + n % 150)) for n in range(300)))
    )


@pytest.fixture(scope="module")
def unlabelled(spark):
    return profile_documents(
        create_texts_table(spark, ((n, make_web_text(n)) for n in range(1000, 2000)))
    )


@pytest.fixture(scope="module")
def model(trusted, unlabelled):
    return fit_quality(trusted, unlabelled)


def test_estimates_prior_and_filters_junk_without_negative_labels(spark, model):
    assert 0.55 < model.prior < 0.7
    held_out_df = create_texts_table(
        spark, ((n, make_web_text(n)) for n in range(5000, 5300))
    )
    filtered_df = model.keep_good(held_out_df)
    assert filtered_df.columns == held_out_df.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        n for n in range(5000, 5300) if n % 10 >= 3
    }


@pytest.mark.parametrize("prior", [0.6, 0.75, 0.95])
def test_weights_locally_minimize_non_negative_risk(trusted, unlabelled, prior):
    weights = np.array(fit_quality(trusted, unlabelled, prior).weights)
    x_pos = quality_classifier._piecewise_linear_basis(
        *collect_numpy_arrays(trusted, "features")
    )
    x_unlabelled = quality_classifier._piecewise_linear_basis(
        *collect_numpy_arrays(unlabelled, "features")
    )
    penalty = quality_classifier._PENALTY / len(x_pos) ** 0.5

    def compute_risk(w: np.ndarray) -> float:
        pos_loss, pos_as_neg_loss, unlabelled_loss = (
            np.logaddexp(0, x @ w).mean() for x in (-x_pos, x_pos, x_unlabelled)
        )
        return (
            prior * pos_loss
            + max(0, unlabelled_loss - prior * pos_as_neg_loss)
            + penalty * w @ w / 2
        )

    perturbations = np.random.default_rng(0).normal(0, 0.02, (100, len(weights)))
    perturbed_weights = [*(weights + perturbations), 0.9 * weights, 1.1 * weights]
    assert compute_risk(weights) < min(map(compute_risk, perturbed_weights)) + 3e-4


def test_text_profile_is_independent_of_other_texts_in_batch():
    texts = pa.array([make_web_text(n).encode() for n in range(10)])
    assert (
        compute_text_profiles(texts[4:7]) == compute_text_profiles(texts)[4:7]
    ).all()


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    text_with_junk_suffix = f"{prose(1, 2000)} {junk(0, 20_000)}"
    docs = with_clashing_columns(
        create_texts_table(
            spark, [*make_edge_case_texts(), (1, text_with_junk_suffix)]
        ),
        "score",
    )
    result = model.score(docs).collect()
    assert_clashing_columns_preserved(result)
    assert len(result) == len(make_edge_case_texts()) + 1
    scores = {}
    for row in result:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        assert scores.setdefault(row.text or "", row.score) == row.score
    assert scores[text_with_junk_suffix] < 0.3 <= scores[prose(907, 60)]
    assert model.score(create_texts_table(spark, [])).collect() == []


def test_keeps_all_rows_without_training_data(spark):
    empty_ids, nonempty_ids = (
        create_dataframe(spark, "doc_id long", ids) for ids in ([], [(1,), (2,)])
    )
    for rows, ids in (make_edge_case_texts(), empty_ids), ([], nonempty_ids):
        docs = create_texts_table(spark, rows)
        assert train_quality_classifier(docs, ids).keep_good(docs).count() == len(rows)


def test_job_is_accurate_on_held_out_fold(spark, medium_dir):
    labels = read_corpus_table(spark, medium_dir, "labels")
    result = jobs.quality_scores(spark, medium_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in result
    )
    assert (
        np.mean([row.predicted == row.quality for row in result if row.held_out]) > 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir):
    docs, labels = (
        read_corpus_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_labels = labels.withColumn(
        "quality", F.abs(labels.quality - held_out.cast("int"))
    )
    assert jobs.train_quality_model(docs, flipped_labels) == jobs.train_quality_model(
        docs, labels
    )
