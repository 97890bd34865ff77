"""Base class for streaming jobs: file sources, checkpointing and an idempotent micro-batch sink."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.session import session_settings, get_defaults_if_unset
from orderloom.sources.raw import read_stream
from orderloom.sources.scratch import write_table
from orderloom.sources.tables import BatchedTable, KeyedTable

# Accepting arbitrarily late data makes state grow with the input, so it is kept off-heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
# No job emits rows on a watermark advance alone, so a no-data micro-batch would only write empty files.
_NO_EMPTY_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


class StreamJob(ABC):
    """Streams the raw tables listed in ``sources`` and maintains the table ``<target>/<name>/table``.

    Progress and state are checkpointed next to the table, so a job restarted on the same target resumes
    where it stopped. Spark replays the in-flight batch; the write is skipped if it was already committed.
    """

    name: ClassVar[str]
    sources: ClassVar[tuple[str, ...]]
    keys: ClassVar[tuple[str, ...]]
    output_mode: ClassVar[str] = "update"
    table_type: ClassVar[type[BatchedTable]] = KeyedTable
    sorted_by: ClassVar[str | None] = None

    def __init__(
        self, spark: SparkSession, target: str, compact_every: int = 100
    ) -> None:
        self.spark = spark
        self.folder = f"{target}/{self.name}"
        self.compact_every = compact_every
        self.table = self.table_type(
            spark, f"{self.folder}/table", self.keys, self.sorted_by
        )

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming query from one input stream per table in ``sources``."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``changes``. The write to ``table`` must come last: it commits the batch."""
        self.table.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return the job's result over all data processed so far."""
        return self.table.read()

    def compact(self) -> None:
        """Compact the stored batches into a snapshot."""
        self.table.compact()

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Process new files every ``interval``; if it is omitted, process the available files and stop."""
        streams = [
            read_stream(self.spark, landing_dir, source, max_files)
            for source in self.sources
        ]
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.changes(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._store_once)
            .trigger(**trigger)
        )
        with session_settings(
            self.spark,
            {
                **_NO_EMPTY_BATCHES,
                **get_defaults_if_unset(self.spark, _ROCKSDB_STATE_SETTINGS),
            },
        ):
            return writer.start()

    def append(self, side_table: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` to this batch's partition of a plain Parquet table, and return the stored rows."""
        return write_table(df, f"{self.folder}/{side_table}/batch={batch_id}")

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # Spark only commits its own state if the replayed batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.compact()
