"""Full-batch subgradient descent on the soft-margin objective.

With ``y`` the signed label and ``f`` the features of each of n rows, a step is

    neg_grad = sum of y * f over the rows with y * dot(f, w) < 1
    w        = w - rate * (n * penalty * w - neg_grad)

where ``neg_grad`` is the negative subgradient of the total hinge loss. The cost before a step is
``penalty * |w|`` plus the mean hinge loss. The cost uses the L2 norm while the update uses the
squared norm, so the cost may not decrease monotonically. The bias is treated as an ordinary feature
and is regularised like the others. There is no early stopping.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from hingeline.errors import NoTrainingRowsError
from hingeline.matrices import MatrixFunction
from hingeline.training.blocks import Block, RowBlocks


@dataclass(frozen=True)
class DescentConfig:
    """Hyperparameters for gradient descent.

    The gradient is a sum, so updates grow with the row count. ``nominal_rows`` rescales them to
    match a table of that size: 1 gives the mean gradient, and None keeps the unscaled sum.
    """

    rate: float
    penalty: float
    iterations: int = 50
    nominal_rows: int | None = 1

    def step(self, weights: np.ndarray, neg_grad: np.ndarray, n: float) -> np.ndarray:
        rate = (
            self.rate
            if self.nominal_rows is None
            else self.rate * self.nominal_rows / n
        )
        return weights - rate * (n * self.penalty * weights - neg_grad)

    def cost(self, weight_norm: float, hinge_sum: float, n: float) -> float:
        return self.penalty * weight_norm + hinge_sum / n


@dataclass(frozen=True)
class TrainingProblem:
    """The specification of one model to train on the blocks.

    ``basis`` maps the ``features`` column to one input per weight. It is recomputed in each pass,
    which is cheaper than caching and transferring its wider output. The ``target`` column holds
    -1, +1, or 0 for a row that is excluded from this model's training set.
    """

    descent: DescentConfig
    basis: MatrixFunction
    target: str = "y"


@dataclass(frozen=True)
class TrainingHistory:
    """The initial weights, the weights after each step, and the cost before each step."""

    path: list[np.ndarray]
    costs: list[float]

    @property
    def weights(self) -> np.ndarray:
        return self.path[-1]


def run_gradient_descent(
    blocks: RowBlocks,
    problems: Sequence[TrainingProblem],
    initial_weights: Sequence[np.ndarray] | None = None,
) -> list[TrainingHistory]:
    """Train all ``problems`` from zeros or ``initial_weights``, sharing one pass per iteration."""
    if initial_weights is None:
        initial_weights = [
            np.zeros(blocks.width_under(problem.basis)) for problem in problems
        ]
    histories = [TrainingHistory([weights], []) for weights in initial_weights]

    for iteration in range(max(problem.descent.iterations for problem in problems)):
        active = [
            pair
            for pair in zip(problems, histories)
            if iteration < pair[0].descent.iterations
        ]
        models = [
            (problem.basis, problem.target, history.weights)
            for problem, history in active
        ]
        for (problem, history), (n, hinge_sum, neg_grad) in zip(
            active, _compute_hinge_sums(blocks, models)
        ):
            if not n:
                raise NoTrainingRowsError(
                    f"the part of the input marked {problem.target!r}"
                )
            history.costs.append(
                problem.descent.cost(np.linalg.norm(history.weights), hinge_sum, n)
            )
            history.path.append(problem.descent.step(history.weights, neg_grad, n))
    return histories


def _compute_hinge_sums(
    blocks: RowBlocks, models: Sequence[tuple[MatrixFunction, str, np.ndarray]]
) -> list[tuple[float, float, np.ndarray]]:
    """Compute each model's row count, total hinge loss and negative subgradient in one pass."""
    max_width = max(len(weights) for *_, weights in models)

    def aggregate_block(block: Block) -> np.ndarray:
        apply_basis = lru_cache(maxsize=1)(lambda basis: basis(block["features"]))
        sums = np.zeros((len(models), 2 + max_width))
        for row, (basis, target, weights) in zip(sums, models):
            y = block[target]
            if n := np.count_nonzero(y):
                num_violations, neg_grad = _sum_margin_violations(
                    apply_basis(basis), y, weights
                )
                row[:2], row[2 : 2 + len(weights)] = (
                    n,
                    num_violations - neg_grad @ weights,
                ), neg_grad
        return sums

    return [
        (row[0], row[1], row[2 : 2 + len(weights)])
        for row, (*_, weights) in zip(blocks.sum(aggregate_block), models)
    ]


def _sum_margin_violations(
    inputs: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[int, np.ndarray]:
    """Return the number of rows that violate the margin and the sum of their signed inputs."""
    masked_y = y * (y * (inputs @ weights) < 1)
    neg_grad = masked_y.astype(float) @ inputs
    if np.isnan(neg_grad).any():
        # Zero times an overflowed term is NaN, so filter out the masked rows explicitly.
        neg_grad = masked_y[masked_y != 0] @ inputs[masked_y != 0]
    return np.count_nonzero(masked_y), neg_grad
