"""Feature maps, which lift a point in the plane to terms that a linear model can separate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    expr,
    get,
    lit,
    map_from_arrays,
    sequence,
    transform,
    try_element_at,
    zeroifnull,
)

from hingeline.functions.vectors import Vector, total

# Every term that some map uses. They work on columns and on NumPy arrays alike.
TERMS = {
    "a": lambda a, b: a,
    "b": lambda a, b: b,
    "ab": lambda a, b: a * b,
    "a²": lambda a, b: a * a,
    "b²": lambda a, b: b * b,
    "a²b": lambda a, b: a * a * b,
    "ab²": lambda a, b: a * b * b,
    "a³": lambda a, b: a * a * a,
    "b³": lambda a, b: b * b * b,
    "a²+b²": lambda a, b: a * a + b * b,
}
# The terms of each map, in the order of a model's weights. The bias follows them.
FEATURE_MAPS = {
    "linear": ("a", "b"),
    "quadratic": ("a", "b", "ab", "a²", "b²"),
    "cubic": ("a", "b", "ab", "a²b", "ab²", "a³", "b³"),
    "radial": ("a", "b", "a²+b²"),
}
MAX_WEIGHTS = max(map(len, FEATURE_MAPS.values())) + 1

_SLOTS = [*TERMS, "bias"]


def map_terms(name: str, a, b) -> list:
    """The terms of one named map, from two columns or two arrays."""
    if name not in FEATURE_MAPS:
        raise ValueError(
            f"unknown feature map {name!r}; choose from {list(FEATURE_MAPS)}"
        )
    return [TERMS[term](a, b) for term in FEATURE_MAPS[name]]


def all_terms(a: Column, b: Column) -> list[Column]:
    """One slot per term of any map, then 1 for the bias.

    Rows whose maps differ can share one short formula over these slots, with no branch per map.
    """
    return [*(term(a, b) for term in TERMS.values()), lit(1.0)]


def weight_count(feature_map: Column) -> Column:
    """How many weights, bias included, a model of the map has; null for an unknown name."""
    return array_size(_slot_indices(feature_map))


def weights_to_slots(feature_map: Column, weights: Vector) -> Column:
    """A model's weights spread over the slots, with null for each term that its map lacks."""
    by_slot = map_from_arrays(_slot_indices(feature_map), weights)
    every_slot = sequence(lit(0), lit(len(_SLOTS) - 1))
    return transform(every_slot, lambda slot: try_element_at(by_slot, slot))


def from_slots(feature_map: Column, slots: Vector) -> Column:
    """The values of a map's own terms, in the map's order, and then that of the bias."""
    return transform(_slot_indices(feature_map), lambda slot: get(slots, slot))


def slot_score(slot_weights: Vector, a: Column, b: Column) -> Column:
    """A point's decision value under weights spread over the slots; null without weights."""
    *terms, _ = all_terms(a, b)
    weighted = (
        zeroifnull(term * get(slot_weights, slot)) for slot, term in enumerate(terms)
    )
    return total(weighted) + get(slot_weights, len(terms))


def _slot_indices(feature_map: Column) -> Column:
    entries = (
        f"'{name}', array{tuple(map(_SLOTS.index, (*terms, 'bias')))}"
        for name, terms in FEATURE_MAPS.items()
    )
    return try_element_at(expr(f"map({', '.join(entries)})"), feature_map)
