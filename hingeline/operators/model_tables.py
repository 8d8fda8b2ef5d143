"""Apply a table of linear models to points, joined on ``dataset_id``.

A model row has ``model_id``, ``dataset_id``, ``feature_map`` and ``weights``, with the bias last.
``origin`` is the stored source table of the points, which ``lookup_join`` may scan for hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    struct,
    when,
    zeroifnull,
)

from hingeline.functions import vectors
from hingeline.functions.feature_maps import (
    all_terms,
    from_slots,
    slot_score,
    weights_to_slots,
)
from hingeline.functions.margins import hinge, margin, predicted_class, signed
from hingeline.functions.metrics import f1, outcome_counts
from hingeline.operators.as_of import as_of_join
from hingeline.operators.evaluation import with_prediction
from hingeline.operators.ordering import top_n_per_key, row_number_per_key
from hingeline.operators.partitioning import lookup_join


def score_points(
    points: DataFrame,
    models: DataFrame,
    keep_unscored: bool = False,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join each point to every model of its dataset and add ``score`` and ``prediction``."""
    scored = _join_and_score(
        points, models, origin, "left" if keep_unscored else "inner"
    )
    return with_prediction(scored.select(*points.columns, "model_id", "score"))


def score_points_as_of(
    points: DataFrame, models: DataFrame, time_column: str, broadcast: bool = True
) -> DataFrame:
    """Score each point with the latest model published as of ``time_column``; null if none."""
    version = struct("published_at", "model_id", _slot_weights()).alias("version")
    versions = models.select("dataset_id", version)
    joined = as_of_join(
        _with_coordinates(points), versions, "dataset_id", time_column, broadcast
    )
    scored = _with_score(joined.select("*", "version.*"))
    return with_prediction(scored.select(*points.columns, "model_id", "score"))


def margin_violations(
    points: DataFrame, models: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    """Return ``(id, dataset_id, margin, loss, place)`` for points with a margin below 1.

    ``place`` ranks the points within each dataset by ascending margin.
    """
    margins = _join_and_score(points, models, origin).select(
        "id", "dataset_id", _margin().alias("margin")
    )
    ranked = row_number_per_key(
        margins.filter(col("margin") < 1), "dataset_id", ["margin", "id"]
    )
    loss = hinge(col("margin")).alias("loss")
    return ranked.select("id", "dataset_id", "margin", loss, "place")


def gradients(
    points: DataFrame,
    models: DataFrame,
    penalty: float,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Return the summed subgradient of each model with points as ``(model_id, n, gradient)``."""
    shrinkage = vectors.scale("weights", col("n") * penalty)
    gradient = vectors.subtract(shrinkage, from_slots(col("feature_map"), "pull"))
    sums = _hinge_sums(points, models, origin).join(models, "model_id")
    return sums.select("model_id", "n", gradient.alias("gradient"))


def costs(
    points: DataFrame,
    models: DataFrame,
    penalty: float,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Return ``(model_id, dataset_id, n, n_inside, cost)`` for each model.

    The cost is ``penalty * |w|`` plus the mean hinge loss.
    """
    return models.join(_hinge_sums(points, models, origin), "model_id", "left").select(
        "model_id",
        "dataset_id",
        zeroifnull("n").alias("n"),
        zeroifnull("n_inside").alias("n_inside"),
        (penalty * vectors.norm("weights") + col("hinge") / col("n")).alias("cost"),
    )


def compare_latest_models(
    points: DataFrame,
    models: DataFrame,
    version_columns: Sequence[str],
    origin: DataFrame | None = None,
) -> DataFrame:
    """Compare each dataset's two latest models by number of changed predictions and F1 score."""
    ranks = {"old": 2, "new": 1}
    latest_two = top_n_per_key(
        models, ["dataset_id"], [desc(name) for name in version_columns], 2
    )
    model = struct("model_id", _slot_weights())
    model_aggs = [
        F.max(when(col("place") == rank, model)).alias(version)
        for version, rank in ranks.items()
    ]
    model_pairs = (
        latest_two.groupBy("dataset_id").agg(*model_aggs).filter(col("old").isNotNull())
    )

    def predict(version: str) -> Column:
        score = slot_score(f"{version}.slot_weights", col("_a"), col("_b"))
        return predicted_class(score).alias(version)

    def compute_f1(version: str) -> Column:
        counts = outcome_counts(col("label"), col(version))
        return f1(counts["tp"], counts["fp"], counts["fn"]).alias(f"{version}_f1")

    model_ids = [
        col(f"{version}.model_id").alias(f"{version}_model_id") for version in ranks
    ]
    return (
        lookup_join(
            _with_coordinates(points), model_pairs, ["dataset_id"], origin=origin
        )
        .select("dataset_id", "label", *model_ids, *map(predict, ranks))
        .groupBy("dataset_id", "old_model_id", "new_model_id")
        .agg(
            count("*").alias("n"),
            count_if(col("old") != col("new")).alias("n_changed"),
            *map(compute_f1, ranks),
        )
    )


def _hinge_sums(
    points: DataFrame, models: DataFrame, origin: DataFrame | None
) -> DataFrame:
    """Aggregate each model's labelled points into ``(model_id, n, n_inside, hinge, pull)``.

    ``pull`` is the per-slot sum of signed feature terms over the points that violate the margin.
    All aggregates are partially computed before the shuffle.
    """
    margins = _join_and_score(points, models, origin).withColumn("margin", _margin())
    flagged = margins.withColumn(
        "pulling", when(col("margin") < 1, signed(col("label")))
    )
    term_sums = (
        F.sum(col("pulling") * term) for term in all_terms(col("_a"), col("_b"))
    )
    return flagged.groupBy("model_id").agg(
        count("*").alias("n"),
        count("pulling").alias("n_inside"),
        F.sum(hinge(col("margin"))).alias("hinge"),
        array(*map(zeroifnull, term_sums)).alias("pull"),
    )


def _join_and_score(
    points: DataFrame, models: DataFrame, origin: DataFrame | None, how: str = "inner"
) -> DataFrame:
    lookup = models.select("dataset_id", "model_id", _slot_weights())
    return _with_score(
        lookup_join(_with_coordinates(points), lookup, ["dataset_id"], how, origin)
    )


def _slot_weights() -> Column:
    return weights_to_slots(col("feature_map"), "weights").alias("slot_weights")


def _with_coordinates(points: DataFrame) -> DataFrame:
    """Extract the coordinates into columns before a join to keep downstream expressions small."""
    a, b = vectors.coordinates("features", range(2))
    return points.withColumns({"_a": a, "_b": b})


def _with_score(df: DataFrame) -> DataFrame:
    return df.withColumn("score", slot_score("slot_weights", col("_a"), col("_b")))


def _margin() -> Column:
    return margin(col("label"), col("score"))
