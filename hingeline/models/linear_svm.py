"""Linear soft-margin SVMs. Weight vectors hold one coefficient per feature, followed by the bias.

Each estimator takes its preprocessing stages as ``features`` and includes them in the fitted model.
This is equivalent to placing them earlier in a pipeline, but only the raw points are cached during
training, rather than the often much wider transformed features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    element_at,
    lit,
    when,
)

from hingeline.errors import NoTrainingRowsError
from hingeline.functions.vectors import dot
from hingeline.matrices import MatrixFunction, chain, with_ones
from hingeline.models.stage import FeatureStage, Stage, to_training_examples
from hingeline.operators.evaluation import with_prediction
from hingeline.training.blocks import row_blocks
from hingeline.training.descent import (
    DescentConfig,
    TrainingProblem,
    TrainingHistory,
    run_gradient_descent,
)
from hingeline.training.newton import STEP_LENGTHS, minimise_hinge

MAX_CLASSES = 1000


def linear_basis(feature_stages: Sequence[FeatureStage]) -> MatrixFunction:
    """Return a function that applies the fitted stages and appends a bias column of ones."""
    return chain([*(stage.basis() for stage in feature_stages), with_ones])


@dataclass(eq=False)
class LinearSvmModel(Model, Stage):
    """Adds ``score`` and ``prediction``. ``costs`` holds the training cost before each step."""

    weights: list[float]
    features: Sequence[FeatureStage] = ()
    costs: list[float] = field(default_factory=list)

    @classmethod
    def of(
        cls, history: TrainingHistory, feature_stages: Sequence[FeatureStage]
    ) -> LinearSvmModel:
        return cls(history.weights.tolist(), feature_stages, history.costs)

    def _transform(self, points: DataFrame) -> DataFrame:
        features_df = PipelineModel(self.features).transform(points)
        return with_prediction(features_df.withColumn("score", _score(self.weights)))


@dataclass(eq=False)
class LinearSvm(Estimator, Stage):
    """Runs a fixed number of full-batch subgradient steps, starting from zero weights."""

    descent: DescentConfig
    features: Sequence[Stage] = ()

    def _fit(self, points: DataFrame) -> LinearSvmModel:
        stages = _fit_feature_stages(self.features, points)
        with row_blocks(to_training_examples(points), _basis_width(stages)) as blocks:
            [history] = run_gradient_descent(
                blocks, [TrainingProblem(self.descent, linear_basis(stages))]
            )
        return LinearSvmModel.of(history, stages)


@dataclass(eq=False)
class ConvergedSvm(Estimator, Stage):
    """Minimises ``penalty * |w|^2 / 2`` plus the mean hinge loss. Requires no learning rate."""

    penalty: float
    features: Sequence[Stage] = ()
    max_iterations: int = 100

    def _fit(self, points: DataFrame) -> LinearSvmModel:
        stages = _fit_feature_stages(self.features, points)
        basis = linear_basis(stages)
        with row_blocks(
            to_training_examples(points), _basis_width(stages) + len(STEP_LENGTHS)
        ) as blocks:
            penalties = np.full(blocks.width_under(basis), self.penalty)
            weights, _ = minimise_hinge(blocks, basis, penalties, self.max_iterations)
        return LinearSvmModel(weights.tolist(), stages)


@dataclass(eq=False)
class OneVsRestModel(Model, Stage):
    """Predicts the highest-scoring class, breaking ties by the lowest class label."""

    classes: list[int]
    weights: list[list[float]]
    features: Sequence[FeatureStage] = ()

    def _transform(self, points: DataFrame) -> DataFrame:
        features_df = PipelineModel(self.features).transform(points)
        scored_df = features_df.withColumn("scores", array(*map(_score, self.weights)))
        max_score = array_max("scores")
        prediction = element_at(
            lit(self.classes), array_position("scores", max_score).cast("int")
        )
        return scored_df.withColumns(
            {"prediction": prediction, "score": max_score}
        ).drop("scores")


@dataclass(eq=False)
class OneVsRestSvm(Estimator, Stage):
    """Trains a one-vs-rest linear SVM per class. All classes share each pass over the data."""

    descent: DescentConfig
    features: Sequence[Stage] = ()

    def _fit(self, points: DataFrame) -> OneVsRestModel:
        label = col("label")
        points = points.filter(label.isNotNull())
        labels_df = points.select(label).distinct().orderBy(label)
        classes = [row.label for row in labels_df.take(MAX_CLASSES + 1)]
        if not classes:
            raise NoTrainingRowsError()
        if len(classes) > MAX_CLASSES:
            raise ValueError(
                f"more than {MAX_CLASSES} distinct labels; is this column a class?"
            )

        stages = _fit_feature_stages(self.features, points)
        basis = linear_basis(stages)
        targets = {
            f"class_{value}": when(label == value, 1).otherwise(-1).cast("byte")
            for value in classes
        }
        training_df = points.withColumns(targets).select("features", *targets)
        with row_blocks(training_df, _basis_width(stages) + len(classes)) as blocks:
            histories = run_gradient_descent(
                blocks, [TrainingProblem(self.descent, basis, name) for name in targets]
            )
        return OneVsRestModel(
            classes, [history.weights.tolist() for history in histories], stages
        )


def _fit_feature_stages(
    feature_stages: Sequence[Stage], points: DataFrame
) -> list[FeatureStage]:
    return Pipeline(stages=list(feature_stages)).fit(points).stages


def _basis_width(feature_stages: Sequence[FeatureStage]) -> int:
    return 1 + sum(stage.width for stage in feature_stages)


def _score(weights: list[float]) -> Column:
    *coefficients, bias = weights
    return dot("features", lit(coefficients), len(coefficients)) + bias
