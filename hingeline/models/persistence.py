"""Save and load fitted stages using a self-contained model directory.

Stages are serialised as JSON in the ``stages`` table. DataFrame fields, such as a kernel model's
landmarks, are written to sibling Parquet directories. Loading never executes stored code.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import fields, is_dataclass
from typing import Any

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from hingeline.functions.kernels import Kernel
from hingeline.models.stage import FeatureStage, Stage
from hingeline.sources.stored_table import StoredTable, escape_glob
from hingeline.sources.tables import create_small_table


def save_model(spark: SparkSession, model: Transformer, path: str) -> None:
    """Save a single stage or a fitted pipeline, replacing any model already saved at ``path``."""

    def encode(value: Any) -> dict:
        if isinstance(value, np.ndarray):
            return {"kind": "array", "values": value.tolist()}
        if isinstance(value, DataFrame):
            table_name = f"table-{uuid.uuid4().hex}"
            value.write.parquet(f"{path}/{table_name}")
            return {"kind": "table", "name": table_name}
        if is_dataclass(value):
            params = {field.name: getattr(value, field.name) for field in fields(value)}
            return {"kind": type(value).__name__, **params}
        raise TypeError(f"cannot save a {type(value).__name__} as part of a model")

    stages = model.stages if isinstance(model, PipelineModel) else [model]
    stages_json = json.dumps(stages, default=encode)
    StoredTable(spark, f"{path}/stages").replace(
        create_small_table(spark, "stages string", [stages_json])
    )


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the most recent fully written model from ``path``."""
    subclasses = (
        cls for base in (Stage, FeatureStage, Kernel) for cls in base.__subclasses__()
    )
    constructors = {cls.__name__: cls for cls in subclasses}
    constructors["array"] = lambda values: np.array(values, float)
    constructors["table"] = lambda name: spark.read.parquet(
        escape_glob(f"{path}/{name}")
    )

    def decode(params: dict) -> Any:
        return constructors[params.pop("kind")](**params)

    stages_json = StoredTable(spark, f"{path}/stages").read().first().stages
    return PipelineModel(json.loads(stages_json, object_hook=decode))
