"""Base classes and shared helpers for pipeline stages."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.param import Params
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from hingeline.functions.margins import signed
from hingeline.matrices import MatrixFunction
from hingeline.sources.tables import create_small_table


class Stage(Params):
    """Mixin for dataclass pipeline stages, whose fields are their params and only saved state."""

    def __post_init__(self) -> None:
        super().__init__()


class FeatureStage(Transformer, Stage):
    """A stage that transforms ``features``, either in a DataFrame or in a row block in a task."""

    @property
    @abstractmethod
    def width(self) -> int:
        """The number of output features."""

    @abstractmethod
    def basis(self) -> MatrixFunction:
        """Return the transform as a matrix function. It must not capture the stage or session."""


def to_training_examples(points: DataFrame) -> DataFrame:
    """Return the labelled points as ``(y, features)``, the schema the solvers expect."""
    label = col("label")
    y = signed(label).cast("byte")
    return points.filter(label.isNotNull()).select(y.alias("y"), "features")


def to_landmark_examples(points: DataFrame) -> DataFrame:
    """Return all points as ``(id, y, features)``; ``y`` is 0 for unlabelled, landmark-only rows."""
    y = zeroifnull(signed(col("label"))).cast("byte")
    return points.select("id", y.alias("y"), "features")


def weight_table(spark: SparkSession, weights: Sequence[float]) -> DataFrame:
    """Create a ``(pos, weight)`` DataFrame with positions starting at 0."""
    return create_small_table(
        spark, "pos int, weight double", range(len(weights)), weights
    )


def cost_table(spark: SparkSession, costs: Sequence[float]) -> DataFrame:
    """Create an ``(iteration, cost)`` DataFrame with iterations starting at 1."""
    return create_small_table(
        spark, "iteration int, cost double", range(1, len(costs) + 1), costs
    )
