"""SparkSession builder with defaults tuned for these jobs. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Several stages are compute-heavy on little data, so even small partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    # Per-key collected lists are short, so many keys fit in memory before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Micro-batches and iterations repeat the same plans; these settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("bidloom").config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
