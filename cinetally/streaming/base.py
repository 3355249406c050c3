"""Base class and shared configuration for streaming jobs."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cinetally.session import bounded_tasks, task_slots

# Without a watermark, state grows unbounded, so store it on disk in RocksDB rather than on the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


class StreamJob(ABC):
    """Streaming job that stores its tables and a checkpoint named ``name`` under ``root``.

    A job restarted with the same ``root`` and source resumes from its checkpoint.
    """

    def __init__(self, spark: SparkSession, root: str, name: str) -> None:
        self.spark = spark
        self._checkpoint = f"{root}/_checkpoints/{name}"

    def transform(self, source: DataFrame) -> DataFrame:
        """Apply streaming transformations. New and updated rows are passed to :meth:`prepare_batch`."""
        return source

    def prepare_batch(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to pass to :meth:`store_batch`. May be retried with the same micro-batch."""
        return batch

    @abstractmethod
    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, since a batch may be replayed."""

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Prepare and write one micro-batch."""
        self.store_batch(self.prepare_batch(batch, batch_id), batch_id)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. ``"1 minute"``), or ``availableNow`` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(source).writeStream.outputMode("update").trigger(**trigger)
        )
        with _start_lock, _stream_defaults(source.sparkSession), bounded_tasks(source):
            return writer.foreachBatch(self.process_batch).start(
                checkpointLocation=self._checkpoint
            )

    def catch_up(self, source: DataFrame) -> None:
        """Process all available data, then stop."""
        # File splitting uses the source session's config, not the streaming query's copy of it.
        with bounded_tasks(source):
            self.start(source).awaitTermination()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, so a streaming query copies them at startup."""
    # The state partition count is fixed at first start and never coalesced, so match it to the core count.
    partition_config = {"spark.sql.shuffle.partitions": str(task_slots(spark))}
    defaults = STATE_SETTINGS | partition_config
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
