"""The classical Gaussian-kernel support vector classifier, trained on all rows of a large table."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hypot, lit

from hingeline.functions.kernels import Gaussian
from hingeline.functions.margins import margin, signed
from hingeline.matrices import row_products, with_ones
from hingeline.models.approximations import LandmarkChoice, Nystroem
from hingeline.models.stage import Stage, to_landmark_examples
from hingeline.operators.evaluation import with_prediction
from hingeline.operators.vector_maps import with_score
from hingeline.training.blocks import row_blocks
from hingeline.training.newton import STEP_LENGTHS, minimise_hinge

# Duality gap within which support vector scores match the model's scores to about 0.005.
SUPPORT_VECTOR_GAP = 1e-5
# Rows with a dual coefficient below this fraction of C are treated as outside the margin.
_NEGLIGIBLE_SHARE = 1e-5


@dataclass(eq=False)
class GaussianSvcModel(Model, Stage):
    """Scores points as ``intercept`` plus the weighted sum of kernel values over the landmarks.

    A few landmarks approximate the support vectors, whose count grows with the training set.
    ``mean_residual`` is the kernel approximation error, from 0 to 1.
    """

    kernel: Gaussian
    landmarks: np.ndarray
    coefficients: np.ndarray
    intercept: float
    mean_residual: float
    c: float
    smoothing: float

    def support_vectors(self, training_points: DataFrame) -> DataFrame:
        """Return training points on or inside the margin, with their signed dual ``coefficient``.

        The coefficient is C times the loss slope: at most C in magnitude, and C inside the margin.
        It matches the classical solution if the fit reached ``SUPPORT_VECTOR_GAP`` with a small
        residual.
        """
        label = col("label")
        violation = 1 - margin(label, col("score"))
        loss_slope = (1 + violation / hypot(violation, lit(self.smoothing))) / 2
        support_df = self.transform(training_points).filter(
            loss_slope > _NEGLIGIBLE_SHARE
        )
        coefficient = (self.c * signed(label) * loss_slope).alias("coefficient")
        return support_df.select(*training_points.columns, coefficient)

    def _transform(self, points: DataFrame) -> DataFrame:
        kernel_fn = self.kernel.against(self.landmarks)
        coefficients = self.coefficients
        intercept = self.intercept

        def score_block(block: np.ndarray) -> np.ndarray:
            return row_products(kernel_fn(block), coefficients) + intercept

        return with_prediction(with_score(points, score_block))


@dataclass(eq=False)
class GaussianSvc(Estimator, Stage):
    """Minimises ``|f|^2 / 2 + c * (sum of hinge losses)`` with an unregularised intercept.

    An exact solver scores against a fixed fraction of all rows, which is too expensive at scale.
    Instead, the decision function is restricted to the span of at most ``rank`` landmarks, selected
    from all rows by ``Nystroem``. The resulting linear problem is solved using every row, to within
    1% of the minimum or to the duality ``gap`` if one is given.
    """

    gamma: float
    c: float = 1.0
    max_iterations: int = 50
    rank: int = 128
    landmarks: LandmarkChoice = "pivots"
    gap: float | None = None

    def _fit(self, points: DataFrame) -> GaussianSvcModel:
        kernel = Gaussian.from_gamma(self.gamma)
        training_df = to_landmark_examples(points).filter("y != 0")
        with row_blocks(training_df, self.rank + len(STEP_LENGTHS)) as blocks:
            nystroem = Nystroem(kernel, self.rank, self.landmarks).fit_blocks(blocks)
            kernel_fn = kernel.against(nystroem.landmarks, np.matmul)
            whitening = nystroem.whitening
            penalty = 1 / (self.c * blocks.rows)
            weights, smoothing = minimise_hinge(
                blocks,
                lambda block: with_ones(kernel_fn(block) @ whitening),
                np.append(np.full(nystroem.width, penalty), 0.0),
                self.max_iterations,
                self.gap and self.gap * penalty,
            )
        return GaussianSvcModel(
            kernel,
            nystroem.landmarks,
            coefficients=whitening @ weights[:-1],
            intercept=float(weights[-1]),
            mean_residual=nystroem.mean_residual,
            c=self.c,
            smoothing=smoothing,
        )
