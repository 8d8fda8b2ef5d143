"""Kernels: similarities between two vectors."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp

from hingeline.functions.vectors import dot, manhattan_distance, squared_distance
from hingeline.matrices import MatrixFunction, chain, row_products, squared_distances

ColumnKernel = Callable[[Column, Column], Column]

# Below this, exp is under 1e-307 and many times slower to compute; matrices hold 0 instead.
_UNDERFLOW_EXPONENT = -707.0
# Expanding d² as x² + z² - 2xz cancels terms; up to this size, eleven digits remain.
_MAX_CANCELLATION = 1e4
# Coordinates are capped here so that their squares stay finite.
_MAX_MAGNITUDE = 1e100


class Kernel(ABC):
    """A kernel in two forms with equal values: on two columns, and on blocks of rows in a task."""

    @abstractmethod
    def __call__(self, left: Column, right: Column) -> Column:
        """The kernel of two vector columns."""

    @abstractmethod
    def against(self, landmarks: np.ndarray) -> MatrixFunction:
        """A function from a block of points to their kernel values, one column per landmark."""

    def matrix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.against(right)(left)


@dataclass(frozen=True)
class Gaussian(Kernel):
    """``exp(-d² / (2 sigma²))`` at Euclidean distance d. A known ``width`` makes it faster."""

    sigma: float
    width: int | None = None

    def __post_init__(self) -> None:
        if not self.sigma > 0:
            raise ValueError(f"sigma must be positive, not {self.sigma}")

    @classmethod
    def from_gamma(cls, gamma: float) -> Gaussian:
        """The kernel ``exp(-gamma d²)``."""
        return cls(math.sqrt(0.5 / gamma))

    @property
    def gamma(self) -> float:
        return 0.5 / self.sigma / self.sigma

    def reach(self, floor: float) -> float:
        """The distance beyond which the kernel is below ``floor``."""
        return math.sqrt(-math.log(floor) / self.gamma)

    def of_squared_distance(self, squared: Column) -> Column:
        return exp(squared * -self.gamma)

    def __call__(self, left: Column, right: Column) -> Column:
        return self.of_squared_distance(squared_distance(left, right, self.width))

    def against(
        self, landmarks: np.ndarray, product: Callable = row_products
    ) -> MatrixFunction:
        """``np.matmul`` is a faster ``product``, whose last digit may depend on the block."""
        return chain(
            [_make_exponent_function(landmarks, self.gamma, product), _exp_in_place]
        )


@dataclass(frozen=True)
class Polynomial(Kernel):
    """``(1 + x·z) ** degree``. A known ``width`` makes it faster."""

    degree: int
    width: int | None = None

    def __call__(self, left: Column, right: Column) -> Column:
        return F.pow(1 + dot(left, right, self.width), self.degree)

    def against(self, landmarks: np.ndarray) -> MatrixFunction:
        degree = self.degree
        return lambda block: (1 + row_products(block, landmarks.T)) ** degree


@dataclass(frozen=True)
class Laplacian(Kernel):
    """``exp(-m / scale)`` at Manhattan distance m. A known ``width`` makes it faster."""

    scale: float
    width: int | None = None

    def __call__(self, left: Column, right: Column) -> Column:
        return exp(manhattan_distance(left, right, self.width) / -self.scale)

    def against(self, landmarks: np.ndarray) -> MatrixFunction:
        scale = self.scale

        def values(block: np.ndarray) -> np.ndarray:
            gaps = (
                np.abs(np.subtract.outer(x, z)) for x, z in zip(block.T, landmarks.T)
            )
            return np.exp(sum(gaps) / -scale)

        return values


def _make_exponent_function(
    landmarks: np.ndarray, gamma: float, product: Callable
) -> MatrixFunction:
    """``-gamma d²`` to each landmark, as one matrix product wherever that keeps enough digits."""
    origin = landmarks[0] if len(landmarks) else 0.0

    def rescaled(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        axes = np.clip(points - origin, -_MAX_MAGNITUDE, _MAX_MAGNITUDE).T * math.sqrt(
            gamma
        )
        return axes, sum(axes * axes, np.zeros(len(points)))

    z, z_squared = rescaled(landmarks)
    if not landmarks.size or z_squared.max() > _MAX_CANCELLATION:
        return (
            lambda block: np.minimum(
                squared_distances(block, landmarks), _MAX_MAGNITUDE
            )
            * -gamma
        )

    # Shaving off the rounding error makes equal vectors come out as exactly 1.
    z_squared *= 1 - 2 * (len(z) + 2) * np.finfo(float).eps
    factors = np.vstack([2 * z, -np.ones(len(landmarks)), -z_squared])
    return lambda block: product(
        np.vstack([*rescaled(block), np.ones(len(block))]).T, factors
    )


def _exp_in_place(exponents: np.ndarray) -> np.ndarray:
    lasting = exponents >= _UNDERFLOW_EXPONENT
    values = np.exp(
        np.clip(exponents, _UNDERFLOW_EXPONENT, 0, out=exponents), out=exponents
    )
    return values if lasting.all() else np.multiply(values, lasting, out=values)
