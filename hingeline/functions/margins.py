"""Labels, predictions and losses for binary margin classifiers. All functions propagate nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, when

from hingeline.functions.vectors import is_finite


def threshold(target: Column, cutoff: float) -> Column:
    """Binarize ``target``: 0 below ``cutoff``, 1 at or above it, and null if not finite."""
    return when(is_finite(target), (target >= cutoff).cast("int"))


def signed(label: Column) -> Column:
    """Map labels below 1 to -1 and all other labels to +1."""
    return when(label < 1, -1).when(label.isNotNull(), 1)


def predicted_class(score: Column) -> Column:
    """Return 1 for a positive score and 0 otherwise, including for exactly 0 and NaN."""
    return (nanvl(score, lit(0.0)) > 0).cast("int")


def margin(label: Column, score: Column) -> Column:
    """Return the functional margin, positive on the correct side of the decision boundary."""
    return signed(label) * score


def hinge(margin: Column) -> Column:
    """Return the hinge loss, ``max(0, 1 - margin)``."""
    return when(margin < 1, 1 - margin).when(margin.isNotNull(), 0.0)
