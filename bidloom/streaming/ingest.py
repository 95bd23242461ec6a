"""Ingest raw topics into validated, deduplicated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from bidloom.functions.clock import utc_date
from bidloom.operators.frames import IMPRESSION_FIELDS, decode_impressions
from bidloom.outcomes import result_status
from bidloom.plans.concurrency import run_concurrently
from bidloom.sources import schemas
from bidloom.sources.outputs import AppendTable
from bidloom.streaming.base import StatefulJob


class FrameIngest(StatefulJob):
    """Decodes frames into ``impressions``.

    Corrupt frames are written to ``quarantine`` with their raw bytes, or fail the job in ``strict`` mode. Empty
    frames and frames of other event types are recorded in ``skipped``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        strict: bool = False,
        redelivery_ms: int | None = None,
    ) -> None:
        super().__init__(spark, output_dir, redelivery_ms)
        self.strict = strict
        self.impressions = AppendTable(
            spark, f"{output_dir}/impressions", schemas.IMPRESSIONS_SCHEMA
        )
        self.quarantine = AppendTable(
            spark, f"{output_dir}/corrupt_frames", schemas.IMPRESSION_FRAMES_SCHEMA
        )
        self.skipped = AppendTable(
            spark, f"{output_dir}/skipped_frames", "record_id bigint, status string"
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        return decode_impressions(self._without_copies(stream))

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        corrupt_frames = batch.filter("status = 'corrupt'")
        if self.strict and (frame := corrupt_frames.first()):
            raise ValueError(f"frame {frame.record_id} is corrupt")
        run_concurrently(
            self.spark,
            lambda: self.impressions.write(batch.filter("status = 'ok'"), batch_id),
            lambda: self.quarantine.write(corrupt_frames, batch_id),
            lambda: self.skipped.write(
                batch.filter("status IN ('empty', 'other')"), batch_id
            ),
        )

    def summary(self) -> DataFrame:
        """Return the status and decoded fields of every processed frame."""
        corrupt_frames = self.quarantine.read().selectExpr(
            "record_id", "'corrupt' AS status"
        )
        return (
            self.impressions.read()
            .selectExpr("record_id", "'ok' AS status", *IMPRESSION_FIELDS)
            .unionByName(corrupt_frames, allowMissingColumns=True)
            .unionByName(self.skipped.read(), allowMissingColumns=True)
        )


class ResultArchive(StatefulJob):
    """Writes valid auction results to ``archive``, partitioned by date, and invalid ones to ``quarantine``."""

    def __init__(
        self, spark: SparkSession, output_dir: str, redelivery_ms: int | None = None
    ) -> None:
        super().__init__(spark, output_dir, redelivery_ms)
        archive_schema = f"{schemas.AUCTION_RESULTS_SCHEMA}, event_date date"
        self.archive = AppendTable(
            spark,
            f"{output_dir}/auction_results",
            archive_schema,
            partition_by=["event_date"],
        )
        self.quarantine = AppendTable(
            spark, f"{output_dir}/invalid_results", f"{archive_schema}, status string"
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        return self._without_copies(stream).withColumns(
            {"event_date": utc_date(col("ts_millis")), "status": result_status()}
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.archive.write(
                batch.filter("status = 'ok'").hint("rebalance", "event_date"), batch_id
            ),
            lambda: self.quarantine.write(batch.filter("status <> 'ok'"), batch_id),
        )

    def summary(self) -> DataFrame:
        """Return the count and timestamp range of written records per date and status."""
        return (
            self.archive.read()
            .withColumn("status", lit("ok"))
            .unionByName(self.quarantine.read())
            .groupBy("event_date", "status")
            .agg(
                count("*").alias("records"),
                F.min("ts_millis").alias("first_ts_millis"),
                F.max("ts_millis").alias("last_ts_millis"),
            )
        )
