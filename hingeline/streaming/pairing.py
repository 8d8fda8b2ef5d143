"""Join a stream of vectors to a stream of labels."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hingeline.operators.partitioning import find_hot_keys, salted_join
from hingeline.operators.repeats import drop_duplicates
from hingeline.sources.stored_table import StoredTable
from hingeline.streaming.job import StreamingJob

# Vectors with more labels than this are salted to spread the join over several tasks.
LABELS_PER_SALT = 10_000


class LabelJoinStream(StreamingJob):
    """Appends ``(label_id, vector_id, label, features)`` for each label in the join window.

    A label matches if it was assigned at most ``max_delay`` after its vector was recorded. Either
    side may arrive first and the other arbitrarily late, so the join keeps both in state without
    a watermark. Hot keys are detected in ``label_history`` at the first start and persisted,
    because the join state depends on them.
    """

    def __init__(
        self,
        vectors: DataFrame,
        label_events: DataFrame,
        label_history: DataFrame,
        folder: str,
        max_delay: timedelta = timedelta(hours=24),
    ):
        join_keys = ["vector_id"]
        hot_keys = StoredTable(vectors.sparkSession, f"{folder}/hot_vectors")
        if not hot_keys.exists():
            hot_keys.replace(find_hot_keys(label_history, join_keys, LABELS_PER_SALT))

        labels = drop_duplicates(
            label_events.filter(col("label").isNotNull()), "label_id"
        )
        in_window = col("labelled_at").between(
            col("recorded_at"), col("recorded_at") + max_delay
        )
        pairs = salted_join(labels, vectors, join_keys, hot_keys.read()).filter(
            in_window
        )
        super().__init__(
            pairs.select("label_id", "vector_id", "label", "features"), folder
        )
        self.pairs = StoredTable(self.spark, f"{folder}/pairs")

    def store(self, batch: DataFrame, number: int) -> None:
        self.pairs.append(batch, number)

    def result(self) -> DataFrame:
        return self.pairs.read()
