"""Classify a stream of points using the latest model as of each point's observation time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from hingeline.operators.model_tables import score_points_as_of
from hingeline.sources.inputs import clean_feed
from hingeline.sources.stored_table import StoredTable
from hingeline.streaming.job import StreamingJob


class PredictionStream(StreamingJob):
    """Appends ``(id, model_id, score, prediction)`` once for each valid point in a feed."""

    def __init__(self, feed: DataFrame, models: DataFrame, folder: str):
        event_time = coalesce("observed_at", "arrived_at").alias("time")
        super().__init__(
            clean_feed(feed.select("id", "dataset_id", "features", event_time)), folder
        )
        self.models = models
        self.predictions = StoredTable(self.spark, f"{folder}/predictions")

    def store(self, batch: DataFrame, number: int) -> None:
        # A broadcast join would collect all the models again for every micro-batch.
        scored = score_points_as_of(batch, self.models, "time", broadcast=False)
        self.predictions.append(
            scored.select("id", "model_id", "score", "prediction"), number
        )

    def result(self) -> DataFrame:
        return self.predictions.read()
