"""Classification metrics for rows with a ``label`` and a ``score`` or ``prediction``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    isnan,
    percentile_approx,
    try_divide,
    when,
    zeroifnull,
)

from hingeline.functions.margins import predicted_class
from hingeline.functions.metrics import OUTCOMES, f1, is_outcome, outcome_counts
from hingeline.functions.vectors import is_finite
from hingeline.operators.ordering import top_n_per_key, running
from hingeline.operators.tiles import tile_square_matrix
from hingeline.workspace import checkpoint

# Limits the rank error of approximate quantiles to 1/1,000 of the group size.
QUANTILE_ACCURACY = 1000


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add ``prediction``: 1 for a score above 0, else 0."""
    return scored_df.withColumn("prediction", predicted_class(col("score")))


def classify_scored_rows(scored_df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN score and add ``prediction``. Infinite scores are kept."""
    return with_prediction(scored_df.filter(col("score").isNotNull() & ~isnan("score")))


def with_f1(counts_df: DataFrame) -> DataFrame:
    """Add ``f1`` to rows of confusion counts."""
    return counts_df.withColumn("f1", f1(col("tp"), col("fp"), col("fn")))


def confusion_counts(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``(*keys, tp, fp, fn, tn, f1)`` in one scan; without keys, return one global row."""
    counts = outcome_counts(col("label"), col("prediction"))
    return with_f1(
        predictions.groupBy(*keys).agg(*(n.alias(name) for name, n in counts.items()))
    )


def confusion_matrix(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``(*keys, label, prediction, n)``, including zero counts.

    Covers every class that appears as either a label or a prediction.
    """
    group_cols = [*keys, "label", "prediction"]
    counts_df = checkpoint(
        predictions.dropna(subset=group_cols[-2:]).groupBy(*group_cols).count()
    )
    class_id = explode(array("label", "prediction")).alias("id")
    grid_df = tile_square_matrix(
        counts_df.select(*keys, class_id).distinct(), keys
    ).entries()
    grid_df = grid_df.withColumnsRenamed({"i": "label", "j": "prediction"})
    return grid_df.join(counts_df, group_cols, "left").select(
        *group_cols, zeroifnull("count").alias("n")
    )


def filter_by_outcome(predictions: DataFrame, outcomes: Sequence[str]) -> DataFrame:
    """Keep rows with one of the given outcomes, such as ``fp``, and add an ``outcome`` column."""
    label = col("label")
    prediction = col("prediction")
    outcome = coalesce(
        *(when(is_outcome(name, label, prediction), name) for name in outcomes)
    )
    # The label filter is logically redundant, but it can be pushed down to the scan.
    candidates_df = predictions.filter(
        label.isin([OUTCOMES[name][0] for name in outcomes])
    )
    return candidates_df.withColumn("outcome", outcome).filter(
        col("outcome").isNotNull()
    )


def best_thresholds(scored_df: DataFrame, key: str) -> DataFrame:
    """Return ``(key, threshold, tp, fp, fn, tn, f1)`` at the threshold that maximises F1.

    Each distinct score is a candidate, predicting 1 for scores at or above it. Ties go to the
    lowest threshold. Keys with no positive rows have no F1 to optimise and are omitted.
    """
    tp = col("running_positives")
    fp = col("running_negatives")
    candidates_df = (
        _cumulative_class_counts(scored_df, key)
        .filter(col("total_positives") > 0)
        .select(
            key,
            col("score").alias("threshold"),
            tp.alias("tp"),
            fp.alias("fp"),
            (col("total_positives") - tp).alias("fn"),
            (col("total_negatives") - fp).alias("tn"),
        )
    )
    order_by = [desc("f1"), "threshold"]
    return top_n_per_key(with_f1(candidates_df), [key], order_by, 1).drop("place")


def ranking_quality(scored_df: DataFrame, key: str) -> DataFrame:
    """Return ``(key, n_positive, n_negative, roc_auc, average_precision)``.

    Both metrics are exact and computed without enumerating pairs. ROC AUC is the fraction of
    positive-negative pairs in which the positive scores higher, with ties counting half; it
    requires both classes. Precision is evaluated at each positive row's score.
    """
    positives = col("positives")
    negatives = col("negatives")
    tp = col("running_positives")
    fp = col("running_negatives")
    u_stat = F.sum(negatives * (tp - positives / 2))
    precision_sum = F.sum(positives * (tp / (tp + fp)))
    return (
        _cumulative_class_counts(scored_df, key)
        .groupBy(key)
        .agg(
            F.sum(positives).alias("n_positive"),
            F.sum(negatives).alias("n_negative"),
            try_divide(try_divide(u_stat, F.sum(positives)), F.sum(negatives)).alias(
                "roc_auc"
            ),
            try_divide(precision_sum, F.sum(positives)).alias("average_precision"),
        )
    )


def class_quantiles(
    scored_df: DataFrame, key: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return approximate score quantiles per class as ``(key, label, n, *quantiles)``."""
    values = percentile_approx("score", list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        filter_binary_scores(scored_df)
        .groupBy(key, "label")
        .agg(count("*").alias("n"), values.alias("values"))
        .withColumns(
            {name: get("values", index) for index, name in enumerate(quantiles)}
        )
        .drop("values")
    )


def filter_binary_scores(scored_df: DataFrame) -> DataFrame:
    """Keep rows with a finite score and a label of 0 or 1."""
    return scored_df.filter(is_finite("score") & col("label").isin(0, 1))


def _cumulative_class_counts(scored_df: DataFrame, key: str) -> DataFrame:
    """Count each class per key and score, with running (by descending score) and per-key totals."""
    label = col("label")
    counts_df = (
        filter_binary_scores(scored_df)
        .groupBy(key, "score")
        .agg(
            count_if(label == 1).alias("positives"),
            count_if(label == 0).alias("negatives"),
        )
    )
    return running(counts_df, key, [desc("score")], ["positives", "negatives"])
