"""Newton solver for the primal soft-margin objective, needing few passes and no feature scaling.

The hinge loss ``max(0, u)``, where ``u = 1 - margin``, is replaced by the smooth approximation
``(u + sqrt(u**2 + s**2)) / 2`` and minimised by Newton's method while the smoothing ``s`` is reduced
(after Chapelle, "Training a Support Vector Machine in the Primal", 2007). Each iteration takes two
passes: one for the derivatives, and one for a line search over many step lengths at once.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

import numpy as np

from hingeline.matrices import MatrixFunction
from hingeline.training.blocks import Block, RowBlocks

log = logging.getLogger(__name__)

# Stop once the duality gap is below this fraction of the objective, clipped to TOLERANCE_RANGE.
RELATIVE_TOLERANCE = 1e-2
TOLERANCE_RANGE = (1e-6, 1e-3)

_INITIAL_SMOOTHING = 0.25
_SMOOTHING_REDUCTION_FACTOR = 8.0
STEP_LENGTHS = np.r_[2.0 ** np.arange(4, -4, -0.5), 4.0 ** np.arange(-2, -16, -1), 0.0]
_DAMPING = 1e-12


class _Derivatives(NamedTuple):
    hinge: float
    smoothing_error: float
    gradient: np.ndarray
    hessian: np.ndarray


def minimise_hinge(
    blocks: RowBlocks,
    basis: MatrixFunction,
    penalties: np.ndarray,
    max_iterations: int,
    max_gap: float | None = None,
) -> tuple[np.ndarray, float]:
    """Minimise ``penalties @ w**2 / 2`` plus the mean hinge loss; return ``w`` and the final ``s``.

    The blocks hold ``y`` and ``features``, which ``basis`` maps to one input per weight. A weight
    with penalty 0, such as an intercept, is not regularised. ``max_gap`` overrides the default
    convergence tolerance.
    """
    weights = np.zeros(len(penalties))
    smoothing = _INITIAL_SMOOTHING
    is_penalised = penalties > 0
    for _ in range(max_iterations):
        loss = _compute_derivatives(blocks, basis, weights, smoothing)
        gradient = loss.gradient + penalties * weights
        direction = -_solve_newton_system(loss.hessian + np.diag(penalties), gradient)
        expected_decrease = -gradient @ direction / 2

        # The loss's slopes form a dual solution, so this duality gap bounds the suboptimality.
        duality_gap = (
            loss.smoothing_error
            + (gradient[is_penalised] ** 2 / penalties[is_penalised]).sum() / 2
        )
        objective = loss.hinge + penalties @ weights**2 / 2
        tolerance = max_gap or np.clip(RELATIVE_TOLERANCE * objective, *TOLERANCE_RANGE)
        if max(duality_gap, expected_decrease) < tolerance:
            return weights, smoothing

        trial_weights = weights + np.outer(STEP_LENGTHS, direction)
        objectives = (
            _compute_smoothed_losses(blocks, basis, trial_weights, smoothing)
            + trial_weights**2 @ penalties / 2
        )
        weights = trial_weights[np.nanargmin(objectives)]
        if loss.smoothing_error > max(expected_decrease, tolerance / 2):
            smoothing /= _SMOOTHING_REDUCTION_FACTOR
    log.warning(
        "stopped at the limit of %d iterations, not yet proven optimal", max_iterations
    )
    return weights, smoothing


def _compute_derivatives(
    blocks: RowBlocks, basis: MatrixFunction, weights: np.ndarray, smoothing: float
) -> _Derivatives:
    def sum_block_derivatives(block: Block) -> np.ndarray:
        y, inputs = block["y"], basis(block["features"])
        violation = 1 - y * (inputs @ weights)
        smoothed_abs = np.sqrt(violation**2 + smoothing**2)
        slope = (1 + violation / smoothed_abs) / 2
        curvature = smoothing**2 / (2 * smoothed_abs**3)
        hinge_loss = np.maximum(violation, 0).sum()
        hessian = (inputs.T * curvature) @ inputs
        return np.r_[
            hinge_loss,
            hinge_loss - slope @ violation,
            -(slope * y) @ inputs,
            hessian.ravel(),
        ]

    dim = len(weights)
    means = blocks.sum(sum_block_derivatives) / blocks.rows
    return _Derivatives(
        *means[:2], means[2 : 2 + dim], means[2 + dim :].reshape(dim, dim)
    )


def _compute_smoothed_losses(
    blocks: RowBlocks,
    basis: MatrixFunction,
    trial_weights: np.ndarray,
    smoothing: float,
) -> np.ndarray:
    def sum_block_losses(block: Block) -> np.ndarray:
        violation = 1 - block["y"] * (trial_weights @ basis(block["features"]).T)
        return (violation + np.sqrt(violation**2 + smoothing**2)).sum(axis=1) / 2

    return blocks.sum(sum_block_losses) / blocks.rows


def _solve_newton_system(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Solve with the Hessian scaled to a unit diagonal and damped to handle collinear features."""
    scales = np.sqrt(np.diag(hessian))
    scaled_hessian = hessian / np.outer(scales, scales) + _DAMPING * np.eye(len(scales))
    return np.linalg.solve(scaled_hessian, gradient / scales) / scales
