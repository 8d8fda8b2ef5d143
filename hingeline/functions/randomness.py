"""Deterministic random values derived by hashing a seed, a salt and a row key.

Unlike ``rand`` and ``randomSplit``, results are unaffected by partitioning, row order, task retries
or newly added rows. Different salts give independent values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, cos, lit, log, md5, sqrt, substring

DEFAULT_SEED = 805

# 13 hex digits are 52 bits, which a double represents exactly.
_DIGITS = 13
_RANGE = 16**_DIGITS


def digest(key: Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return the hex MD5 of ``<seed>:<salt>:<key>``. Sort by it for a reproducible random order."""
    return md5(concat(lit(f"{seed}:{salt}:"), key.cast("string")))


def random_integer(key: Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed 52-bit integer."""
    return conv(substring(digest(key, salt, seed), 1, _DIGITS), 16, 10).cast("long")


def uniform(key: Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (random_integer(key, salt, seed) + 0.5) / float(_RANGE)


def normal(key: Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(-2 * log(uniform(key, f"{salt}a", seed)))
    return radius * cos(2 * math.pi * uniform(key, f"{salt}b", seed))


def is_sampled(
    key: Column, salt: str, fraction: float, seed: int = DEFAULT_SEED
) -> Column:
    """Return true for about ``fraction`` of keys. Larger samples are supersets of smaller ones."""
    if fraction >= 1:
        return lit(True)
    return digest(key, salt, seed) < f"{int(max(fraction, 0) * _RANGE):0{_DIGITS}x}"
