"""Adapters from external systems and file formats to the input table schemas.

The Kafka adapters require Spark's Kafka package on the classpath, and ``read_jdbc_inventory``
requires the database's JDBC driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftleft,
    unix_millis,
)

from bidloom.operators.inventory.snapshot import Inventory
from bidloom.plans.running import with_running_aggregates
from bidloom.sources.inputs import create_empty_df
from bidloom.sources.schemas import TABLE_SCHEMAS
from bidloom.sources.scratch import materialize

_OFFSET_BITS = 48


def read_jdbc_inventory(
    spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
) -> Inventory:
    """Read the three inventory tables over JDBC. Spark pushes down column pruning and the active filter."""
    return Inventory(
        *(
            spark.read.jdbc(url, name, properties=dict(properties or {})).to(
                create_empty_df(spark, TABLE_SCHEMAS[name]).schema
            )
            for name in Inventory._fields
        )
    )


def read_uploaded_lines(spark: SparkSession, upload_dir: str) -> DataFrame:
    """Read the ``upload_dir/UPLOAD_ID/NAME.csv`` files into the ``inventory_lines`` schema."""
    lines = spark.read.text(f"{upload_dir}/*/*.csv").select(
        expr("bigint(split_part(_metadata.file_path, '/', -2)) AS upload_id"),
        col("_metadata.file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    numbered_lines = with_running_aggregates(
        materialize(lines, "lines"),
        ["upload_id", "file_name"],
        ["position"],
        col("split"),
        before=(F.sum, lit(1)),
    )
    return numbered_lines.selectExpr(
        "upload_id", "file_name", "int(coalesce(before, 0) + 1) AS line_no", "line_text"
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the ``impression_frames`` schema, deriving the record id from partition and offset."""
    return records.select(
        (
            shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col("offset")
        ).alias("record_id"),
        unix_millis("timestamp").alias("arrived_ms"),
        col("key").cast("string").alias("msg_key"),
        col("value").alias("payload"),
    )


def to_kafka_records(frames: DataFrame) -> DataFrame:
    """Convert encoded frames to the schema expected by Spark's Kafka sink."""
    return frames.filter("payload IS NOT NULL").selectExpr(
        "topic", "msg_key AS key", "payload AS value", "shard AS partition"
    )


def read_kafka_frames(
    spark: SparkSession, bootstrap_servers: str, topic: str
) -> DataFrame:
    """Read a Kafka topic as a stream of frames, starting from the earliest offsets."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )
