"""Bid request ingestion and profiling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bidloom.functions.clock import utc_date
from bidloom.jobs.common import resolve_output_dir, read_slots
from bidloom.operators.requests import traffic
from bidloom.operators.requests.decoding import decode_bodies, flatten_requests
from bidloom.plans.concurrency import run_concurrently
from bidloom.sources import schemas
from bidloom.sources.inputs import read_table
from bidloom.sources.outputs import AppendTable, publish
from bidloom.sources.scratch import materialize


def bid_request_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse JSON request bodies into typed requests, and return each body's status and main fields.

    Valid requests are appended, raw and decoded, to the date-partitioned ``request_mirror`` for replay.
    Invalid requests go to ``rejected_bodies``. Writes are idempotent: existing records are skipped.
    """
    output_root = resolve_output_dir(spark, output_dir)
    decoded = materialize(
        decode_bodies(read_table(spark, data_dir, "request_bodies")), "decoded"
    )
    mirror_schema = f"{schemas.BID_REQUESTS_SCHEMA}, body string, event_date date"
    mirror_table = AppendTable(
        spark,
        f"{output_root}/request_mirror",
        mirror_schema,
        partition_by=["event_date"],
    )
    valid_requests = decoded.filter("status = 'ok'").withColumn(
        "event_date", utc_date(col("ts_millis"))
    )
    rejected_table = AppendTable(
        spark,
        f"{output_root}/rejected_bodies",
        f"{schemas.REQUEST_BODIES_SCHEMA}, status string",
    )
    run_concurrently(
        spark,
        lambda: mirror_table.insert_absent(
            valid_requests.hint("rebalance", "event_date"), "record_id"
        ),
        lambda: rejected_table.insert_absent(
            decoded.filter("status <> 'ok'"), "record_id"
        ),
    )
    return flatten_requests(decoded)


def request_traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by every combination of country, device type and banner size.

    Distinct ID and user counts are not additive across cells, so each subtotal is computed separately.
    """
    return traffic.build_traffic_cube(read_slots(spark, data_dir))


def user_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of user IDs and buyer IDs linked by requests.

    Frequency caps are tracked per ID, so a person with several IDs can receive a multiple of a campaign's cap.
    """
    return traffic.resolve_identity_groups(read_table(spark, data_dir, "bid_requests"))


def skewed_request_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Assign Zipf-distributed users to the logged requests, and write them to the CSV table ``feed``.

    The feed preserves the log's timing while introducing a known, heavy skew on the user key.
    """
    feed = traffic.generate_skewed_feed(
        read_table(spark, data_dir, "bid_requests"), seed
    )
    return publish(
        feed,
        f"{resolve_output_dir(spark, output_dir)}/feed",
        file_format="csv",
        options={"header": "true"},
    )
