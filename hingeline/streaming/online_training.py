"""Train one SVM per dataset from a stream, with one gradient step per arrival day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_date, unix_date

from hingeline.operators.ordering import latest_per_key
from hingeline.sources.inputs import filter_labelled, clean_feed
from hingeline.sources.stored_table import StoredTable
from hingeline.streaming.job import StreamingJob
from hingeline.training.per_group import fit_per_group

_MIN_DAY_SENTINEL = -(2**31)


class DailyStepStream(StreamingJob):
    """Maintains ``(dataset_id, n_steps, weights)`` from a feed ordered by arrival time.

    Points are buffered in ``arrivals`` until their day is complete; its gradient step is then
    applied and stored. A day is complete once a later day has begun and all of its rows in
    ``backlog``, a snapshot of the feed at startup, have been read. Backlog files can therefore be
    read in any order. Late points that arrive after their day's step go to ``quarantine``.

    Duplicates of a point share its day and are dropped within that day, so the query is stateless.
    ``models`` holds each dataset's hyperparameters and initial weights.
    """

    def __init__(
        self, feed: DataFrame, backlog: DataFrame, models: DataFrame, folder: str
    ):
        super().__init__(_select_labelled_with_day(feed), folder)
        self.expected = _count_rows_per_day(_select_labelled_with_day(backlog))
        self.models = models.withColumns({"max_iteration": lit(1), "n_steps": lit(0)})
        self.arrivals = StoredTable(self.spark, f"{folder}/arrivals")
        self.quarantine = StoredTable(self.spark, f"{folder}/quarantine")
        self.weights = StoredTable(self.spark, f"{folder}/weights")

    def store(self, batch: DataFrame, number: int) -> None:
        day_col = col("day")
        first_open_day = self._first_open_day()
        self.quarantine.append(batch.filter(day_col < first_open_day), number)
        self.arrivals.append(batch.filter(day_col >= first_open_day), number)

        pending = self.arrivals.read().filter(day_col >= first_open_day)
        day_counts = _count_rows_per_day(pending)
        incomplete_days = (
            day for day, n in self.expected.items() if day_counts.get(day, 0) < n
        )
        incomplete_open_days = (day for day in incomplete_days if day >= first_open_day)
        cutoff_day = min(
            [max(day_counts, default=first_open_day), *incomplete_open_days]
        )
        if any(day < cutoff_day for day in day_counts):
            fitted = self._step_through(pending.filter(day_col < cutoff_day))
            updates = fitted.withColumn("first_open_day", lit(cutoff_day))
            self.weights.upsert(updates, ["dataset_id"], ["n_steps"])

    def result(self) -> DataFrame:
        """Return the stored weights with a provisional gradient step applied for each open day."""
        pending = self.arrivals.read().filter(col("day") >= self._first_open_day())
        provisional = self._step_through(pending)
        if not self.weights.exists():
            return provisional
        combined = provisional.unionByName(self.weights.read().drop("first_open_day"))
        return latest_per_key(combined, ["dataset_id"], ["n_steps"])

    def _first_open_day(self) -> int:
        """Return the earliest day that still accepts points.

        It is stored with the weights, so a replayed batch cannot apply a step twice.
        """
        if not self.weights.exists():
            return _MIN_DAY_SENTINEL
        latest = coalesce(F.max("first_open_day"), lit(_MIN_DAY_SENTINEL))
        return self.weights.read().agg(latest).first()[0]

    def _step_through(self, points: DataFrame) -> DataFrame:
        models = self._current_models()
        fitted = fit_per_group(
            clean_feed(points), models, "dataset_id", period=col("day")
        )
        return fitted.join(models.select("dataset_id", "n_steps"), "dataset_id").select(
            "dataset_id", (col("n_steps") + col("steps")).alias("n_steps"), "weights"
        )

    def _current_models(self) -> DataFrame:
        if not self.weights.exists():
            return self.models
        state_cols = ("n_steps", "weights")
        stored = self.weights.read().select(
            "dataset_id", struct(*state_cols).alias("stored")
        )
        return self.models.join(stored, "dataset_id", "left").withColumns(
            {name: coalesce(f"stored.{name}", name) for name in state_cols}
        )


def _select_labelled_with_day(feed: DataFrame) -> DataFrame:
    day = unix_date(to_date("arrived_at")).alias("day")
    return filter_labelled(feed).select("id", "dataset_id", "label", "features", day)


def _count_rows_per_day(points: DataFrame) -> dict[int, int]:
    return dict(points.groupBy("day").count().collect())
