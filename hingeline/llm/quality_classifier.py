"""A text quality classifier trained by positive-unlabelled (PU) learning, with no negative labels.

If a fraction ``prior`` of the unlabelled texts is good, the negative-class risk is the risk of
classifying all unlabelled texts as bad, minus ``prior`` times that of classifying trusted texts as
bad. Overfitting drives this difference below zero, so it is clipped at zero (Kiryo et al.,
"Positive-unlabeled learning with non-negative risk estimator", 2017):

    prior * R(trusted as good) + max(0, R(unlabelled as bad) - prior * R(trusted as bad))

The model is a sum of piecewise linear functions of the text features. With logistic loss the risk
is convex and converges in about ten Newton steps, each a single pass over the unlabelled data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from hingeline.llm.batches import make_text_batch_udf
from hingeline.llm.documents import text_bytes
from hingeline.llm.sampling import bounded_sample
from hingeline.llm.text_statistics import compute_text_profiles, text_profile
from hingeline.matrices import row_products, to_matrix, with_ones
from hingeline.training.blocks import RowBlocks, row_blocks
from hingeline.workspace import scratch_tables

MAX_TRUSTED = 20_000
MIN_SCORE = 0.3

# Breakpoints of each feature's piecewise linear function.
_KNOTS = np.array([0, 1 / 256, 1 / 64, 1 / 16, 1 / 8, 1 / 4, 3 / 8, 1 / 2, 3 / 4, 1])
# The ridge penalty is this value divided by the square root of the number of trusted texts.
_PENALTY = 0.2
# Bad texts that resemble good ones inflate the prior estimate. An overestimate causes false
# positives, while an underestimate only rescales good texts' scores, so discount the estimate.
_PRIOR_DISCOUNT = 0.9
_MAX_STEPS = 25
_MAX_HALVINGS = 10
_TOLERANCE = 2e-4


@dataclass(frozen=True)
class QualityModel:
    """Fitted weights and class prior. The weights are empty if training data was insufficient."""

    weights: tuple[float, ...] = ()
    prior: float = 0.5

    def score(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Add ``score`` (the probability that the text is good) and ``predicted`` (1 or 0).

        Scoring uses the full text and no other column; null is treated as empty. Identical texts
        get identical scores, and ``min_score`` is inclusive. Empty input returns an empty
        DataFrame, and existing output columns are overwritten.
        """
        scored = docs.withColumn("score", self._probability())
        return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))

    def keep_good(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Filter to rows scoring at least ``min_score``, leaving their columns unchanged."""
        return docs.filter(self._probability() >= min_score)

    def _probability(self) -> Column:
        if not self.weights:
            return lit(self.prior)
        weights = np.array(self.weights)[:, None]

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    row_products(
                        _piecewise_linear_basis(compute_text_profiles(texts)), weights
                    )[:, 0]
                )
            )

        return make_text_batch_udf(predict_proba, "double")(text_bytes())


def train_quality_classifier(
    docs: DataFrame, trusted_ids: DataFrame, max_trusted: int = MAX_TRUSTED
) -> QualityModel:
    """Train on an unlabelled corpus, with the ``doc_id`` values in ``trusted_ids`` as positives."""
    with scratch_tables(docs.sparkSession) as materialize:
        corpus = materialize(profile_documents(docs))
        trusted = corpus.join(trusted_ids.select("doc_id").distinct(), "doc_id", "semi")
        return fit_quality(trusted, corpus, max_trusted=max_trusted)


def profile_documents(docs: DataFrame) -> DataFrame:
    """Extract ``(doc_id, features)`` from each document, as input for ``fit_quality``."""
    return docs.select("doc_id", text_profile(text_bytes()).alias("features"))


def fit_quality(
    trusted: DataFrame,
    unlabelled: DataFrame,
    prior: float | None = None,
    max_trusted: int = MAX_TRUSTED,
) -> QualityModel:
    """Fit on all unlabelled profiles and a hash sample of up to ``max_trusted`` trusted profiles.

    The prior is estimated if not provided, and trusted rows are deduplicated. With fewer than two
    trusted texts or no unlabelled texts, every text scores 0.5 and passes the default threshold.
    """
    sample = bounded_sample(trusted, max_trusted, "trusted")
    if len(sample) < 2 or unlabelled.isEmpty():
        return QualityModel()
    positives = _piecewise_linear_basis(to_matrix(sample["features"]))
    with row_blocks(unlabelled.select("features"), positives.shape[1]) as corpus:
        prior = _estimate_prior(positives, corpus) if prior is None else prior
        weights = _minimise_risk(positives, corpus, prior, subtracted=prior)
    return QualityModel(tuple(weights.tolist()), float(prior))


class _Loss(NamedTuple):
    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    @classmethod
    def unpack(cls, packed: np.ndarray) -> _Loss:
        return cls(packed[0, 0], packed[1], packed[2:])


def _estimate_prior(positives: np.ndarray, corpus: RowBlocks) -> float:
    """Conservatively estimate the class prior using best bin estimation (Garg et al., 2021).

    Trains a classifier to separate half of the positives from the corpus and holds out the rest.
    Above any threshold, the corpus fraction is at least the prior times the holdout fraction, so
    each threshold bounds the prior. The tightest bound is used.
    """
    weights = _minimise_risk(positives[::2], corpus, prior=1.0, subtracted=0.0)
    thresholds = np.sort(positives[1::2] @ weights)

    def compute_histogram(block: dict) -> np.ndarray:
        bins = np.searchsorted(
            thresholds - 1e-9, _piecewise_linear_basis(block["features"]) @ weights
        )
        return np.bincount(bins, minlength=len(thresholds) + 1)

    corpus_above = 1 - np.cumsum(corpus.sum(compute_histogram))[:-1] / corpus.rows
    trusted_above = 1 - np.searchsorted(thresholds, thresholds) / len(thresholds)
    sampling_error = 2 * (len(thresholds) ** -0.5 + corpus.rows**-0.5)
    best_bin = np.argmin((corpus_above + sampling_error) / trusted_above)
    estimate = min(corpus_above[best_bin] / trusted_above[best_bin], 1.0)
    return max(estimate * (_PRIOR_DISCOUNT - len(positives) ** -0.5), 1 / corpus.rows)


def _minimise_risk(
    positives: np.ndarray, corpus: RowBlocks, prior: float, subtracted: float
) -> np.ndarray:
    """Minimise the non-negative PU risk; ``subtracted=0`` treats the whole corpus as negative."""
    dim = positives.shape[1]
    penalty = _PENALTY / len(positives) ** 0.5

    def compute_risks(weights: np.ndarray) -> tuple[_Loss, _Loss]:
        ridge = np.vstack([np.full(dim, weights @ weights / 2), weights, np.eye(dim)])
        pos = (
            prior * _logistic_sums(-positives, weights) / len(positives)
            + penalty * ridge
        )
        total = corpus.sum(
            lambda block: _logistic_sums(
                _piecewise_linear_basis(block["features"]), weights
            )
        )
        neg = total / corpus.rows - subtracted * _logistic_sums(
            positives, weights
        ) / len(positives)
        return _Loss.unpack(pos), _Loss.unpack(neg)

    return _newton_minimise(compute_risks, np.zeros(dim))


def _newton_minimise(
    compute_risks: Callable[[np.ndarray], tuple[_Loss, _Loss]], weights: np.ndarray
) -> np.ndarray:
    """Minimise ``pos + max(0, neg)`` using Newton's method with backtracking line search.

    The clipped term is the maximum of ``dual * neg`` over a dual variable in [0, 1]. Each step
    sets that variable to its value at the saddle point of the quadratic approximation.
    """
    (pos, neg), dual = compute_risks(weights), 1.0
    for _ in range(_MAX_STEPS):
        gradients = np.column_stack([pos.gradient, neg.gradient])
        pos_step, neg_step = -np.linalg.solve(
            pos.hessian + dual * neg.hessian, gradients
        ).T
        dual_curvature = max(-neg.gradient @ neg_step, 1e-300)
        dual = (
            np.clip(neg.value + neg.gradient @ pos_step, 0, dual_curvature)
            / dual_curvature
        )
        step = pos_step + dual * neg_step
        risk = pos.value + max(neg.value, 0)
        predicted_risk = (
            pos.value + pos.gradient @ step + max(neg.value + neg.gradient @ step, 0)
        )
        if risk - predicted_risk < _TOLERANCE:
            break
        for _ in range(_MAX_HALVINGS):
            pos, neg = compute_risks(weights + step)
            if pos.value + max(neg.value, 0) < risk:
                break
            step = step / 2
        else:
            break
        weights = weights + step
    return weights


def _logistic_sums(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the summed negative-class logistic loss, stacked with its gradient and Hessian."""
    logits = inputs @ weights
    probs = _sigmoid(logits)
    scaled = inputs * np.sqrt(probs * (1 - probs))[:, None]
    loss = np.full(len(weights), np.logaddexp(0, logits).sum())
    return np.vstack([loss, probs @ inputs, scaled.T @ scaled])


def _piecewise_linear_basis(features: np.ndarray) -> np.ndarray:
    """Expand each feature into one 0-to-1 ramp per knot interval and add an intercept column."""
    ramps = np.clip((features[:, :, None] - _KNOTS[:-1]) / np.diff(_KNOTS), 0, 1)
    return with_ones(ramps.reshape(len(features), -1))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
