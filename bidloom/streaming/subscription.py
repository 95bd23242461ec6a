"""Stream one job's output table into a downstream job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bidloom.sources.outputs import AppendTable
from bidloom.streaming.base import StreamJob

_NOTIFICATION_SCHEMA = "number bigint"
_NOTIFICATIONS_PER_BATCH = 100


class Subscription(StreamJob):
    """Delivers complete commits from ``table`` to ``consumer``, in order.

    A file stream over the table itself could read a partial commit or an unfinished write.
    The consumer therefore reads a stream of single-row notifications, each published after its commit.
    """

    def __init__(self, table: AppendTable, consumer: StreamJob) -> None:
        super().__init__(consumer.spark, consumer.output_dir, consumer.checkpoint_dir)
        self._table = table
        self._consumer = consumer
        self._notices = AppendTable(
            self.spark, f"{consumer.output_dir}/notices", _NOTIFICATION_SCHEMA
        )

    def announce(self, batch_id: int) -> None:
        self._notices.write(
            self.spark.range(batch_id, batch_id + 1, numPartitions=1).toDF("number"),
            batch_id,
        )

    def follow(self, interval: str) -> StreamingQuery:
        reader = self.spark.readStream.schema(_NOTIFICATION_SCHEMA).option(
            "maxFilesPerTrigger", _NOTIFICATIONS_PER_BATCH
        )
        return self.start(reader.parquet(f"{self._notices.path}/*"), interval)

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        commit_numbers = sorted(
            {notification.number for notification in batch.collect()}
        )
        self._consumer.commit(
            self._consumer.plan(self._table.read_commits(commit_numbers)), batch_id
        )


def wait_for_notifications(query: StreamingQuery) -> None:
    """Block until a subscription's query has processed all notifications published so far."""
    # The first call may return after a file listing that started before the last notification was written.
    query.processAllAvailable()
    query.processAllAvailable()
