"""Predefined Spark jobs over the input tables.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output
also accept ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each module has a ``<module>_sql`` counterpart with equivalent DuckDB queries, where possible.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from hingeline.plans import (
    experiments,
    exploration,
    features,
    generation,
    ingestion,
    score_reports,
    streams,
    training,
    tuning,
)

_MODULES = (
    generation,
    ingestion,
    exploration,
    features,
    training,
    tuning,
    score_reports,
    experiments,
    streams,
)


def jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }
