"""Readers for input tables, each stored as a ``NAME.parquet`` file or directory under a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidloom.settings import MICRO_BATCH_BYTES
from bidloom.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a stream, starting from its earliest file and picking up new files as they arrive."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
            "maxBytesPerTrigger", MICRO_BATCH_BYTES.of(spark)
        )
        # The file stream source rejects a path to a single file, but accepts a glob that matches it.
        .parquet(f"{data_dir}/{{{table_name}.parquet}}")
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")
