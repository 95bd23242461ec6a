"""Size estimates and partitioning helpers that do not trigger a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the largest input that ``df`` reads. Inputs of unknown size are treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition an input too small to give every core a file split. Use before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or estimate_input_bytes(df) > num_cores * (16 << 20):
        return df
    return df.repartition(num_cores, *keys)


def repartition_before_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str
) -> DataFrame:
    """Apply ``repartition_if_small`` while rows are still narrow, unless joining ``lookup_df`` shuffles them anyway."""
    return repartition_if_small(df, *keys) if is_broadcastable(lookup_df) else df
