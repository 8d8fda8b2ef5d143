"""Publish running statistics from a stream: daily classifier metrics and scaler statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date

from hingeline.operators.evaluation import classify_scored_rows, confusion_counts
from hingeline.operators.profiling import position_statistics
from hingeline.operators.repeats import drop_duplicates
from hingeline.sources.stored_table import StoredTable
from hingeline.streaming.job import StreamingJob


class DailyConfusionStream(StreamingJob):
    """Maintains ``(run_id, scored_on, tp, fp, fn, tn, f1)`` from a stream of logged scores.

    There is no watermark: a late entry updates the day it was scored on, and late duplicates are
    still dropped. Each micro-batch holds only the changed days, and ``updated_in`` is its batch id.
    """

    output_mode = "update"
    key = ("run_id", "scored_on")

    def __init__(self, score_log: DataFrame, folder: str):
        classified = classify_scored_rows(score_log).filter(col("label").isin(0, 1))
        with_date = classified.withColumn("scored_on", to_date("scored_at")).drop(
            "score", "scored_at"
        )
        deduplicated = drop_duplicates(with_date, "entry_id")
        super().__init__(confusion_counts(deduplicated, self.key), folder)
        self.metrics = StoredTable(self.spark, f"{folder}/daily_metrics")

    def store(self, batch: DataFrame, number: int) -> None:
        updates = batch.withColumn("updated_in", lit(number).cast("long"))
        self.metrics.upsert(updates, self.key, ["updated_in"])

    def result(self) -> DataFrame:
        return self.metrics.read().drop("updated_in")


class ScalerStatisticsStream(StreamingJob):
    """Publishes cumulative ``(pos, n, mean, deviation)`` statistics after each micro-batch."""

    output_mode = "complete"

    def __init__(self, vectors: DataFrame, folder: str):
        super().__init__(position_statistics(vectors), folder)
        self.statistics = StoredTable(self.spark, f"{folder}/statistics")

    def store(self, batch: DataFrame, number: int) -> None:
        self.statistics.replace(batch)

    def result(self) -> DataFrame:
        return self.statistics.read()
