"""Pipeline stages that transform ``features``: feature maps, scaling and kernel rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, transform

from hingeline.errors import NoTrainingRowsError
from hingeline.functions.feature_maps import FEATURE_MAPS, map_terms
from hingeline.functions.kernels import Kernel
from hingeline.functions.vectors import coordinates
from hingeline.matrices import MatrixFunction, to_matrix
from hingeline.models.stage import FeatureStage, Stage
from hingeline.operators.gram import MAX_LANDMARKS
from hingeline.operators.profiling import position_statistics
from hingeline.operators.vector_maps import map_features


@dataclass(eq=False)
class FeatureMap(FeatureStage):
    """Replaces each vector with a named feature map's expansion of its first two coordinates."""

    name: str

    @property
    def width(self) -> int:
        return len(FEATURE_MAPS[self.name])

    def basis(self) -> MatrixFunction:
        name = self.name
        return lambda block: np.array(map_terms(name, *block.T[:2])).T

    def _transform(self, points: DataFrame) -> DataFrame:
        terms = map_terms(self.name, *coordinates("features", range(2)))
        return points.withColumn("features", array(*terms))


@dataclass(eq=False)
class ScalerModel(FeatureStage):
    """Centres each feature and divides it by its standard deviation, or by 1 if that is 0."""

    means: list[float]
    deviations: list[float]

    @property
    def width(self) -> int:
        return len(self.means)

    @property
    def divisors(self) -> list[float]:
        return [std or 1.0 for std in self.deviations]

    def select(self, indices: Sequence[int]) -> ScalerModel:
        """Return a scaler for vectors containing only the features at ``indices``."""
        means, deviations = np.array([self.means, self.deviations])[:, indices].tolist()
        return ScalerModel(means, deviations)

    def basis(self) -> MatrixFunction:
        means = np.array(self.means)
        divisors = np.array(self.divisors)
        return lambda block: (block - means) / divisors

    def _transform(self, points: DataFrame) -> DataFrame:
        means = lit(self.means)
        divisors = lit(self.divisors)
        scaled = transform("features", lambda x, pos: (x - means[pos]) / divisors[pos])
        return points.withColumn("features", scaled)


@dataclass(eq=False)
class Scaler(Estimator, Stage):
    """Computes each feature's mean and population standard deviation in a single scan."""

    def _fit(self, points: DataFrame) -> ScalerModel:
        stats = sorted(position_statistics(points).collect())
        if not stats and points.isEmpty():
            raise NoTrainingRowsError()
        return ScalerModel(
            [row.mean for row in stats], [row.deviation for row in stats]
        )


@dataclass(eq=False)
class KernelRows(FeatureStage):
    """Maps a point to its kernel values against the landmarks (a row of a reduced Gram matrix)."""

    kernel: Kernel
    landmark_ids: list[int]
    landmarks: np.ndarray

    @classmethod
    def of(cls, landmarks: DataFrame, kernel: Kernel) -> KernelRows:
        """Build from ``(landmark_id, features)`` rows, ordering the Gram matrix columns by ID."""
        sorted_df = landmarks.select("landmark_id", "features").orderBy("landmark_id")
        table = sorted_df.limit(MAX_LANDMARKS + 1).toArrow()
        if len(table) > MAX_LANDMARKS:
            raise ValueError(
                f"kernel rows take at most {MAX_LANDMARKS} landmarks; "
                "kernel_matrices gives the same values for any number, one row per entry"
            )
        return cls(
            kernel, table["landmark_id"].to_pylist(), to_matrix(table["features"])
        )

    @property
    def width(self) -> int:
        return len(self.landmarks)

    def basis(self) -> MatrixFunction:
        return (
            self.kernel.against(self.landmarks)
            if self.width
            else lambda block: block[:, :0]
        )

    def _transform(self, points: DataFrame) -> DataFrame:
        return map_features(points, self.basis(), self.width)
