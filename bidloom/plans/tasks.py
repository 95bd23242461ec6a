"""Partition sizing based on row counts.

Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partition count. Rows with
long, repeated keys take many times their compressed size in memory.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from bidloom.plans.sizing import estimate_input_bytes
from bidloom.settings import SMALL_INPUT_BYTES, TASK_ROWS


def count_if_large(df: DataFrame) -> int | None:
    """Return the row count, or None if the input is too small to need repartitioning."""
    return (
        df.count()
        if estimate_input_bytes(df) > SMALL_INPUT_BYTES.of(df.sparkSession)
        else None
    )


def repartition_by_row_count(
    df: DataFrame, row_count: int | None, *keys: str
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for ``row_count`` rows. Without a count, return ``df`` as is."""
    if not row_count:
        return df
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    return df.repartition(
        num_cores * math.ceil(row_count / (num_cores * TASK_ROWS.of(spark))), *keys
    )
