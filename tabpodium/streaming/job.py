"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tabpodium.sources.versioned_table import VersionedTable

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read a folder of Parquet files as a stream."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(schema).parquet(folder)


def build_snapshot_writer(
    aggregated_df: DataFrame, table: VersionedTable
) -> DataStreamWriter:
    """Build a writer that saves the full aggregate as a new table version on each micro-batch."""

    def write_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # A replayed batch is already written, but must be consumed for Spark to commit state.
            batch_df.write.format("noop").mode("append").save()
        table.replace(batch_df, batch_id)

    return aggregated_df.writeStream.outputMode("complete").foreachBatch(write_snapshot)


@dataclass
class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and output in ``folder``.

    Restarting a job with the same folder resumes from the checkpoint. Processing is exactly-once,
    and the result is independent of arrival order and micro-batch boundaries. No watermarks are
    used, because late data must always be included.
    """

    spark: SparkSession
    folder: str

    # Whether state grows with the stream and should be stored in RocksDB rather than on the heap.
    has_large_state = False

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result over all rows processed so far."""

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer for the input streams without starting the query."""

    def start(self, *streams: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Start and return a query that runs on a processing-time trigger until stopped."""
        return self._start(self.writer(*streams).trigger(processingTime=interval))

    def catch_up(self, *streams: DataFrame) -> None:
        """Process the rows that have arrived since the last run, then stop."""
        self._start(self.writer(*streams).trigger(availableNow=True)).awaitTermination()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        with self._suitable_state_store():
            return writer.option(
                "checkpointLocation", f"{self.folder}/progress"
            ).start()

    @contextmanager
    def _suitable_state_store(self) -> Iterator[None]:
        """Temporarily select RocksDB for large state, unless a provider is already configured.

        A query copies the session configuration at startup, so it is safe to restore afterwards.
        """
        if not self.has_large_state or self.spark.conf.get(_STATE_STORE, None):
            yield
            return
        self.spark.conf.set(_STATE_STORE, _ROCKSDB)
        try:
            yield
        finally:
            self.spark.conf.unset(_STATE_STORE)
