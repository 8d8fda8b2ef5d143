"""Base class and shared configuration for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hingeline.workspace import cached, changed_setting, default_settings

# Rows may arrive arbitrarily late, so state is never evicted and belongs on disk, not on the heap.
# Values already set on the session take precedence over these defaults.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# The state partition count is fixed at the first start, when executors may still be registering.
MIN_STATE_PARTITIONS = 8


class StreamingJob(ABC):
    """A streaming job that writes its micro-batches to stored tables under ``folder``.

    After a failure, Spark replays the last micro-batch with the same batch id. Writes are
    idempotent, which makes the output exactly-once.
    """

    output_mode = "append"

    def __init__(self, changes: DataFrame, folder: str):
        self.spark = changes.sparkSession
        self.changes = changes
        self.folder = folder

    @abstractmethod
    def store(self, batch: DataFrame, number: int) -> None:
        """Write the micro-batch of ``changes`` with batch id ``number``. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last stored micro-batch."""

    def start(self, **trigger) -> StreamingQuery:
        """Run in the background with a trigger such as ``processingTime="1 minute"``."""
        writer = self.changes.writeStream.outputMode(self.output_mode).foreachBatch(
            self._on_batch
        )
        with (
            default_settings(self.spark, STATE_SETTINGS),
            changed_setting(
                self.spark, SHUFFLE_PARTITIONS_KEY, str(self.state_partitions())
            ),
        ):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/progress"
            )

    def state_partitions(self) -> int:
        """Return the number of state partitions.

        Use one per core and at least ``MIN_STATE_PARTITIONS``, capped at the session's shuffle
        partition count. That setting is sized for full tables, but each micro-batch task reports
        a metric for every state partition, so the overhead is quadratic in the partition count.
        """
        target_partitions = max(
            self.spark.sparkContext.defaultParallelism, MIN_STATE_PARTITIONS
        )
        return min(target_partitions, int(self.spark.conf.get(SHUFFLE_PARTITIONS_KEY)))

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def _on_batch(self, batch: DataFrame, number: int) -> None:
        # Spark commits streaming state as a side effect of computing the batch, so materialise it
        # fully and only once, even if it is a replay that will not be written.
        with cached(batch):
            batch.count()
            self.store(batch, number)
