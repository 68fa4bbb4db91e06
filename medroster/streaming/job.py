"""Base class and helpers for streaming jobs: output directory, checkpointing and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from medroster.sources.tables import UpsertTable

# These defaults apply only to a job's own query and never override values set on the session.
STREAM_SETTINGS = {
    # None of these jobs emits output from an empty micro-batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # No job adds its own classes, so a restarted query can reuse previously compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
}

# For jobs whose state grows with the data: RocksDB keeps the state off-heap.
LARGE_STATE_SETTINGS = {
    **STREAM_SETTINGS,
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for jobs that update tables in `job_dir` from one or more streams.

    Spark reruns the last micro-batch after a restart. The tables track their committed batch IDs,
    which gives exactly-once semantics. The tables and the checkpoint must be kept together.
    """

    settings = STREAM_SETTINGS

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Define the streaming transformation and its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start from the checkpoint with trigger interval `every`, or `availableNow` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with _temporary_default_settings(streams[0].sparkSession, self.settings):
            return writer.trigger(**trigger).start()


def upsert_updates(aggregated_df: DataFrame, table: UpsertTable) -> DataStreamWriter:
    """Return a writer that upserts a streaming aggregation's updated rows into `table`."""

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # Force evaluation: Spark commits the state store only when the batch is evaluated.
            updates.write.format("noop").mode("append").save()
        table.upsert(batch_id, updates)

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


@contextmanager
def _temporary_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that the session has not set.

    A query copies the session config at startup, so they can be unset as soon as it has started.
    """
    defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in defaults.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in defaults:
            spark.conf.unset(key)
