"""Gaussian-kernel SVMs trained by linear SVM gradient descent on Gram matrix rows, with no bias.

These models penalise the squared L2 norm of the landmark weights. ``GaussianSvc`` is the classical
formulation, which penalises the norm of the decision function instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_distinct, count_if

from hingeline.errors import NoTrainingRowsError
from hingeline.functions.kernels import Gaussian
from hingeline.matrices import to_lists
from hingeline.models.features import MAX_LANDMARKS, KernelRows
from hingeline.models.stage import Stage, to_training_examples, to_landmark_examples
from hingeline.operators.evaluation import with_prediction
from hingeline.operators.kernel_sums import MAX_BROADCAST_VALUES, kernel_sums
from hingeline.sources.tables import create_small_table
from hingeline.training.blocks import row_blocks
from hingeline.training.descent import (
    DescentConfig,
    TrainingProblem,
    run_gradient_descent,
)
from hingeline.training.raster_descent import MAX_CELLS, cell_of, descend_on_raster
from hingeline.training.screened_descent import descend_screened

# Up to about this size, computing the full Gram matrix each step is cheaper than screening shuffles.
MAX_UNSCREENED_POINTS = 16_384


@dataclass(eq=False)
class KernelSvmModel(Model, Stage):
    """Adds ``score`` and ``prediction`` using a table of ``(features, weight)`` landmarks."""

    kernel: Gaussian
    landmarks: DataFrame
    costs: list[float] = field(default_factory=list)

    def _transform(self, points: DataFrame) -> DataFrame:
        return with_prediction(kernel_sums(points, self.landmarks, self.kernel))


@dataclass(eq=False)
class LandmarkSvm(Estimator, Stage):
    """Learns one weight per landmark, given as ``(landmark_id, features)`` rows.

    Each pass costs O(rows * landmarks) (Lee and Mangasarian, "Reduced Support Vector Machines",
    2001). Only the raw points are cached.
    """

    kernel: Gaussian
    landmarks: DataFrame
    descent: DescentConfig

    def _fit(self, points: DataFrame) -> KernelSvmModel:
        kernel_map = KernelRows.of(self.landmarks, self.kernel)
        basis = self.kernel.against(kernel_map.landmarks, np.matmul)
        with row_blocks(to_training_examples(points), kernel_map.width) as blocks:
            [trace] = run_gradient_descent(
                blocks, [TrainingProblem(self.descent, basis)]
            )
        weights_df = create_small_table(
            points.sparkSession,
            "landmark_id bigint, features array<double>, weight double",
            kernel_map.landmark_ids,
            to_lists(kernel_map.landmarks),
            trace.weights,
        )
        return KernelSvmModel(self.kernel, weights_df, trace.costs)


@dataclass(eq=False)
class FullGramSvm(Estimator, Stage):
    """Uses every point as a landmark, including unlabelled ones, for any row and feature count.

    Both dimensions of the Gram matrix grow with the input, so ``rate`` is the learning rate for
    ``nominal_points`` points and scales with the inverse square of the actual point count.

    The Gram matrix is never stored. For 2D data it is factored over a grid in linear time, if the
    grid is small enough to broadcast. Otherwise, small inputs recompute all entries in each step
    against broadcast landmarks. Large inputs compute all entries once, then only the rows near the
    margin. All three strategies produce the same model.
    """

    kernel: Gaussian
    rate: float
    penalty: float
    iterations: int = 50
    nominal_points: int = 2000

    def _fit(self, points: DataFrame) -> KernelSvmModel:
        examples_df = to_landmark_examples(points)
        num_points, num_labelled, width, num_cells = examples_df.agg(
            count("*"),
            count_if(col("y") != 0),
            F.max(array_size("features")),
            count_distinct(*cell_of(self.kernel.sigma)),
        ).first()
        if not num_labelled:
            raise NoTrainingRowsError()
        learning_rate = self.rate * (self.nominal_points / num_points) ** 2
        config = DescentConfig(
            learning_rate, self.penalty, self.iterations, nominal_rows=None
        )

        if width == 2 and num_cells <= MAX_CELLS:
            return KernelSvmModel(
                *descend_on_raster(examples_df, self.kernel.sigma, config, num_labelled)
            )
        is_small = num_points <= min(MAX_LANDMARKS, MAX_UNSCREENED_POINTS)
        if is_small and num_points * width <= MAX_BROADCAST_VALUES:
            landmarks = points.withColumnRenamed("id", "landmark_id")
            return LandmarkSvm(self.kernel, landmarks, config).fit(points)
        fit_result = descend_screened(
            examples_df, self.kernel, config, num_labelled, num_points, width
        )
        return KernelSvmModel(self.kernel, *fit_result)
