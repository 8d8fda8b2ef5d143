"""Checks and arithmetic on dense vectors held as ``array<double>``.

Some take an optional ``width``. A short known width turns them into plain arithmetic that
whole-stage code generation compiles; otherwise they loop over the array.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_size,
    coalesce,
    get,
    lit,
    sqrt,
    transform,
    zip_with,
)

Vector = Column | str

MAX_UNROLLED_WIDTH = 16


def is_finite(value: Column | str) -> Column:
    """Check that a value is not null, NaN or infinite."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def all_finite(vector: Vector) -> Column:
    """Check that an array is not null and has no null, NaN or infinite elements."""
    # array_contains returns null if nothing matches and an element is null, so nulls fail too.
    has_non_finite = (
        array_contains(vector, math.nan)
        | array_contains(vector, math.inf)
        | array_contains(vector, -math.inf)
    )
    return coalesce(~has_non_finite, lit(False))


def is_vector(vector: Vector, width: int) -> Column:
    """Check that an array has exactly ``width`` elements, all finite. Never returns null."""
    return (array_size(vector) == width) & all_finite(vector)


def coordinates(vector: Vector, positions: Iterable[int]) -> list[Column]:
    """Return the elements at the given zero-based positions, with null for any out of bounds."""
    return [get(vector, position) for position in positions]


def select_positions(vector: Vector, positions: Iterable[int]) -> Column:
    """Build a vector from the elements at the given positions, in the given order."""
    return array(*coordinates(vector, positions))


def drop_position(vector: Vector, position: int, width: int | None = None) -> Column:
    """Return the vector without the element at ``position``."""
    if width and width <= MAX_UNROLLED_WIDTH:
        return select_positions(
            vector, (index for index in range(width) if index != position)
        )
    return F.filter(vector, lambda _, index: index != position)


def with_bias(vector: Vector) -> Column:
    """Append a constant 1 for the model's bias term."""
    return array_append(vector, 1.0)


def add(left: Vector, right: Vector) -> Column:
    """Return the element-wise sum."""
    return zip_with(left, right, lambda x, z: x + z)


def subtract(left: Vector, right: Vector) -> Column:
    """Return the element-wise difference."""
    return zip_with(left, right, lambda x, z: x - z)


def multiply(left: Vector, right: Vector) -> Column:
    """Return the element-wise product."""
    return zip_with(left, right, lambda x, z: x * z)


def scale(vector: Vector, factor: Column | float) -> Column:
    """Multiply the vector by a scalar."""
    return transform(vector, lambda x: x * factor)


def total(terms: Iterable[Column]) -> Column:
    """Sum column expressions from left to right."""
    return reduce(lambda acc, term: acc + term, terms)


def dot(left: Vector, right: Vector, width: int | None = None) -> Column:
    """Return the dot product."""
    return _elementwise_sum(left, right, lambda x, z: x * z, width)


def norm(vector: Vector, width: int | None = None) -> Column:
    """Return the Euclidean (L2) norm."""
    return sqrt(dot(vector, vector, width))


def squared_distance(left: Vector, right: Vector, width: int | None = None) -> Column:
    """Return the squared Euclidean distance."""
    return _elementwise_sum(left, right, lambda x, z: (x - z) * (x - z), width)


def distance(left: Vector, right: Vector, width: int | None = None) -> Column:
    """Return the Euclidean distance."""
    return sqrt(squared_distance(left, right, width))


def manhattan_distance(left: Vector, right: Vector, width: int | None = None) -> Column:
    """Return the Manhattan (L1) distance."""
    return _elementwise_sum(left, right, lambda x, z: F.abs(x - z), width)


def _elementwise_sum(
    left: Vector,
    right: Vector,
    func: Callable[[Column, Column], Column],
    width: int | None,
) -> Column:
    if width and width <= MAX_UNROLLED_WIDTH:
        return total(
            map(func, coordinates(left, range(width)), coordinates(right, range(width)))
        )
    return aggregate(zip_with(left, right, func), lit(0.0), lambda acc, x: acc + x)
