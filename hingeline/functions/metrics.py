"""Confusion matrix counts and F1 score, with class 1 as the positive class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import count_if, try_divide

# (label, prediction) for each confusion matrix cell. Rows with other labels are not counted.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def is_outcome(name: str, label: Column, prediction: Column) -> Column:
    """Check whether a row falls in the named confusion matrix cell."""
    true_class, predicted_class = OUTCOMES[name]
    return (label == true_class) & (prediction == predicted_class)


def outcome_counts(label: Column, prediction: Column) -> dict[str, Column]:
    """Return one count aggregate per outcome, so all four can be computed in a single scan."""
    return {name: count_if(is_outcome(name, label, prediction)) for name in OUTCOMES}


def f1(tp: Column, fp: Column, fn: Column) -> Column:
    """Return the positive-class F1 score, or null if there are no actual or predicted positives."""
    return try_divide(2 * tp, 2 * tp + fp + fn)
