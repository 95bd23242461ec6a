"""Producer and consumer jobs for the two event topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from bidloom.jobs.common import resolve_output_dir
from bidloom.operators import frames
from bidloom.plans.concurrency import run_concurrently
from bidloom.sources.inputs import read_table, stream_table
from bidloom.sources.outputs import publish
from bidloom.sources.scratch import materialize
from bidloom.streaming.ingest import FrameIngest, ResultArchive


def event_frame_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Re-encode both event logs as binary topic records, keyed and sharded by user.

    Writes ``frames`` partitioned by topic and shard for topic backfills. Records that cannot be encoded are
    listed in ``unencodable_records``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    impressions = read_table(spark, data_dir, "impressions").distinct()
    results = read_table(spark, data_dir, "auction_results").distinct()
    skipped_counts = Observation()
    sorted_frames = frames.build_sorted_frames(impressions, results).observe(
        skipped_counts,
        expr("count_if(payload IS NULL AND topic = 'impressions') AS impressions"),
        expr(
            "count_if(payload IS NULL AND topic = 'auction_results') AS auction_results"
        ),
    )
    written = publish(
        sorted_frames.filter("payload IS NOT NULL"),
        f"{output_root}/frames",
        partition_by=["topic", "shard"],
    )

    def materialize_unencodable(topic: str, unencodable: DataFrame) -> DataFrame:
        """Materialize a topic's unencodable records, rescanning its log only if the write skipped any."""
        return (
            materialize(unencodable, "unencodable")
            if skipped_counts.get.get(topic) != 0
            else unencodable.limit(0)
        )

    invalid_impressions, invalid_results = run_concurrently(
        spark,
        lambda: materialize_unencodable(
            "impressions", frames.unencodable_impressions(impressions)
        ),
        lambda: materialize_unencodable(
            "auction_results", frames.unencodable_results(results)
        ),
    )
    unencodable = invalid_impressions.unionByName(invalid_results)
    publish(
        unencodable.select("topic", "record_id"), f"{output_root}/unencodable_records"
    )
    return written.unionByName(unencodable).drop("arrived_ms")


def impression_frame_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stream raw frames into the ``impressions`` table, and return each frame's ingestion status.

    Corrupt frames are quarantined in ``corrupt_frames`` for inspection, or fail the job if ``strict`` is set.
    """
    job = FrameIngest(spark, resolve_output_dir(spark, output_dir), strict)
    job.drain(stream_table(spark, data_dir, "impression_frames"))
    return job.summary()


def auction_result_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream deduplicated auction results into a date-partitioned table, and return counts of the rows written.

    Internally inconsistent results go to ``invalid_results``, so readers of the archive don't need to
    validate it.
    """
    job = ResultArchive(spark, resolve_output_dir(spark, output_dir))
    job.drain(stream_table(spark, data_dir, "auction_results"))
    return job.summary()
