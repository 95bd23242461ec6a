"""Holdout split and label sampling for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

from bidloom.sources.scratch import materialize


def is_held_out() -> Column:
    """Flag a deterministic third of the documents, whose labels are reserved for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows (doc_id, label) by id hash, so the result is small enough to broadcast.

    Labels other than 0 and 1, null ids and ids with conflicting labels are dropped; duplicates count once.
    """
    consistent_labels = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    return broadcast(
        materialize(
            consistent_labels.orderBy(xxhash64("doc_id")).limit(limit), "labels"
        )
    )
