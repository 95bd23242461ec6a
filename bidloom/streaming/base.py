"""Base classes for streaming jobs: checkpointing, output tables and query lifecycle."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from bidloom.plans.records import deduplicate_within_partitions
from bidloom.sources.outputs import AppendTable
from bidloom.sources.scratch import materialize, scratch_scope

# Keep operator state on disk so it isn't limited by executor memory.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the session config at startup and keeps them."""
    defaults = dict(_STATE_STORE_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition opens its own state store, and Spark's default of 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that commits its micro-batches to tables under ``output_dir``.

    Micro-batch n writes commit n + 1 of each table and reads only earlier commits. When replayed
    after a failure, it computes the same rows and skips the tables that already have them. Commit 0
    is reserved for initial state.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, output_dir: str, checkpoint_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self.checkpoint_dir = checkpoint_dir or f"{output_dir}/checkpoint"

    def plan(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def commit(self, batch: DataFrame, commit_number: int) -> None:
        """Write one micro-batch of ``plan``'s output."""

    def deliver(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.commit(self._receive(batch), batch_id + 1)

    def start(
        self, stream: DataFrame, interval: str | None = "10 seconds"
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``. If None, process the available input and stop."""
        writer = (
            self.plan(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.deliver)
            .option("checkpointLocation", self.checkpoint_dir)
        )
        with _use_state_store_defaults(self.spark):
            return (
                writer.trigger(processingTime=interval)
                if interval
                else writer.trigger(availableNow=True)
            ).start()

    def drain(self, stream: DataFrame) -> None:
        """Process all currently available input, then stop."""
        self.start(stream, interval=None).awaitTermination()

    def catch_up(self, streams: Iterable[DataFrame]) -> None:
        """Process a backlog by draining the streams in order, each resuming from the checkpoint."""
        for stream in streams:
            self.drain(stream)

    def _receive(self, batch: DataFrame) -> DataFrame:
        return batch


class StatefulJob(StreamJob):
    """A job whose plan keeps state in Spark's state store.

    By default, record ids are retained indefinitely to deduplicate redeliveries after any delay. Setting
    ``redelivery_ms`` adds a watermark with that delay: ids behind it are evicted and older rows are dropped.
    ``late_rows`` records how many rows each micro-batch dropped for being behind a watermark.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, redelivery_ms: int | None = None
    ) -> None:
        super().__init__(spark, output_dir)
        self.redelivery_ms = redelivery_ms
        self.late_rows = AppendTable(
            spark, f"{output_dir}/late_rows", "batch_id bigint, dropped bigint"
        )
        self._query: StreamingQuery | None = None

    def deliver(self, batch: DataFrame, batch_id: int) -> None:
        super().deliver(batch, batch_id)
        self._report_late_rows()

    def start(
        self, stream: DataFrame, interval: str | None = "10 seconds"
    ) -> StreamingQuery:
        self._report_late_rows()
        self._query = super().start(stream, interval)
        return self._query

    def drain(self, stream: DataFrame) -> None:
        super().drain(stream)
        self._report_late_rows()

    def _report_late_rows(self) -> None:
        """Record the number of rows dropped by the watermark.

        Spark reports the count only after a batch completes, so it is written with the next batch, or on stop or start.
        """
        for progress in self._query.recentProgress if self._query else []:
            num_dropped = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if num_dropped and progress.batchId > self.late_rows.last_number():
                metrics = self.spark.sql(
                    "SELECT bigint(?) AS batch_id, bigint(?) AS dropped",
                    [progress.batchId, num_dropped],
                )
                self.late_rows.write(metrics, progress.batchId)

    def _without_copies(
        self, stream: DataFrame, dedup_keys: Sequence[str] = ("record_id",)
    ) -> DataFrame:
        stream = deduplicate_within_partitions(stream, dedup_keys)
        if self.redelivery_ms is None:
            return stream.dropDuplicates(list(dedup_keys))
        timestamped_stream = stream.withColumn(
            "arrival", timestamp_millis("arrived_ms")
        )
        watermarked_stream = timestamped_stream.withWatermark(
            "arrival", f"{self.redelivery_ms} milliseconds"
        )
        return watermarked_stream.dropDuplicates([*dedup_keys, "arrival"]).drop(
            "arrival"
        )

    def _receive(self, batch: DataFrame) -> DataFrame:
        # Stateful operators must run once per batch attempt, regardless of how many tables remain to be written.
        return materialize(batch, "batch", reader=self.spark)
