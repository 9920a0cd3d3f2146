"""Base classes for Structured Streaming jobs."""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spokehouse import folders
from spokehouse.session import (
    LOCAL_DISK_SETTINGS,
    get_fixed_partition_count,
    overridden,
)
from spokehouse.sources.upsert_table import UpsertTable

_log = logging.getLogger(__name__)

# State is never evicted, so use RocksDB to keep it on disk rather than on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one directory.

    A new job using the same directory resumes from the existing checkpoint.
    """

    def __init__(self, source: DataFrame, job_dir: str):
        self.spark = source.sparkSession
        self.source = source
        self.folder = job_dir

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the stream writer that defines the job's query and sink."""

    def run(self) -> None:
        """Process all new input since the last run, then stop. An idle run writes nothing."""
        start_time = time.monotonic()
        self._start(availableNow=True).awaitTermination()
        elapsed_seconds = time.monotonic() - start_time
        _log.info(
            "%s in %s caught up in %.1f s",
            type(self).__name__,
            self.folder,
            elapsed_seconds,
        )

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Run in the background, polling for new input at the given trigger interval."""
        return self._start(processingTime=every)

    def _start(self, **trigger_options) -> StreamingQuery:
        checkpoint_dir = f"{self.folder}/checkpoint"
        marker_path = f"{self.folder}/_started"
        if folders.exists(self.spark, marker_path) and not folders.exists(
            self.spark, checkpoint_dir
        ):
            # Batch IDs would reset, and the tables would skip new batches as replays.
            raise FileNotFoundError(
                f"{checkpoint_dir} is gone; restore it or start in a new folder"
            )
        writer = (
            self.writer()
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger_options)
        )
        with overridden(self.spark, self._missing_settings()):
            query = writer.start()
        folders.create(self.spark, marker_path)
        return query

    def _missing_settings(self) -> dict[str, str]:
        """Return the query's default settings, excluding any already set on the session."""
        # The number of state partitions cannot change after a query's first run.
        partition_conf = {
            "spark.sql.shuffle.partitions": str(get_fixed_partition_count(self.spark))
        }
        defaults = _STATE_DEFAULTS | partition_conf
        if folders.qualify_path(self.spark, self.folder).startswith("file:"):
            defaults |= LOCAL_DISK_SETTINGS
        return {
            k: v for k, v in defaults.items() if self.spark.conf.get(k, None) is None
        }


class ForeachBatchJob(StreamJob):
    """A job that calls ``process`` on each micro-batch.

    After a failure, Spark replays the unfinished batch with the same ID, so ``process`` must only
    write to tables whose writes are idempotent per batch ID.
    """

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def writer(self) -> DataStreamWriter:
        return self.source.writeStream.foreachBatch(self.process)


class AggregatingJob(ForeachBatchJob):
    """Runs a streaming aggregation in update mode. Each batch contains the groups that changed."""

    @abstractmethod
    def is_published(self, batch_id: int) -> bool:
        """Return whether an earlier attempt has already written the batch's result."""

    def writer(self) -> DataStreamWriter:
        return self.source.writeStream.outputMode("update").foreachBatch(self._handle)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.is_published(batch_id):
            # Spark only commits state for a fully consumed batch, so write it to the noop sink.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.process(batch_df, batch_id)


class MaterializedAggregateJob(AggregatingJob):
    """Materializes a streaming aggregation as a table with one row per group.

    Running aggregates live in the state store, and each batch upserts only the affected groups.
    """

    def __init__(self, aggregated_df: DataFrame, job_dir: str, keys: Sequence[str]):
        super().__init__(aggregated_df, job_dir)
        self._table = UpsertTable(
            self.spark, f"{job_dir}/groups", aggregated_df.schema, keys
        )

    def is_published(self, batch_id: int) -> bool:
        return self._table.has(batch_id)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Read the aggregates as of the latest batch."""
        return self._table.read()


class ParquetAppendJob(StreamJob):
    """Appends a stream's rows to a Parquet directory with exactly-once semantics."""

    def __init__(self, source: DataFrame, job_dir: str):
        super().__init__(source, job_dir)
        self.path = f"{job_dir}/rows"
        folders.create(self.spark, self.path)

    def writer(self) -> DataStreamWriter:
        return self.source.writeStream.format("parquet").option("path", self.path)

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        return self.spark.read.schema(self.source.schema).parquet(self.path)
