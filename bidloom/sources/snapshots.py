"""Catalog of published inventory snapshots and their effective timestamps."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when

from bidloom.sources.outputs import AppendTable

SNAPSHOT_SCHEMA = """
    campaign_id string, advertiser_id string, advertiser_domain string, category string, bid_price double,
    frequency_cap int, creatives array<struct<id: string, width: int, height: int, markup: string>>,
    inventory_version int
"""
VERSIONS_SCHEMA = (
    "inventory_version int, effective_ms bigint, loaded_at_ms bigint, campaigns bigint"
)


class SnapshotCatalog:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.versions = AppendTable(spark, f"{path}/versions", VERSIONS_SCHEMA)
        self._campaigns = AppendTable(spark, f"{path}/campaigns", SNAPSHOT_SCHEMA)

    def publish(self, snapshot: DataFrame, effective_ms: int | None = None) -> int:
        """Store a snapshot as the next version, starting at 1. It is listed only once it is fully written."""
        self._refresh()
        loaded_at_ms = time.time_ns() // 1_000_000
        version = max(self._campaigns.last_number(), 0) + 1
        self._campaigns.write(
            snapshot.withColumn("inventory_version", lit(version)), version
        )
        catalog_entry = self.read([version]).agg(
            lit(version).alias("inventory_version"),
            lit(loaded_at_ms if effective_ms is None else effective_ms)
            .cast("bigint")
            .alias("effective_ms"),
            lit(loaded_at_ms).alias("loaded_at_ms"),
            count("*").alias("campaigns"),
        )
        return self.versions.write(catalog_entry, version)

    def read(self, versions: Sequence[int]) -> DataFrame:
        return self._campaigns.read_commits(versions)

    def schedule(self, start_ms: int, end_ms: int) -> list[tuple[int, int]]:
        """Return the sorted (effective_ms, version) pairs in effect during the time range.

        The earliest snapshot also covers timestamps before its effective time.
        """
        self._refresh()
        effective_ms = col("effective_ms")
        timeline = (
            self.versions.read()
            .groupBy(effective_ms)
            .agg(F.max("inventory_version").alias("version"))
        )
        lower_bound = timeline.agg(
            coalesce(
                F.max(when(effective_ms <= start_ms, effective_ms)), F.min(effective_ms)
            )
        )
        entries = timeline.filter(
            (effective_ms == lower_bound.scalar())
            | effective_ms.between(start_ms, end_ms)
        ).collect()
        if not entries:
            raise LookupError(f"no snapshot is listed in {self.versions.path}")
        return sorted(map(tuple, entries))

    def assign_versions(self, slots: DataFrame) -> tuple[DataFrame, list[int]]:
        """Return the slots with the ``inventory_version`` as of ``ts_millis``, and the versions in that time range."""
        start_ms, end_ms = slots.agg(F.min("ts_millis"), F.max("ts_millis")).first()
        schedule = self.schedule(start_ms or 0, end_ms or 0)
        cases = [
            when(col("ts_millis") >= effective_ms, version)
            for effective_ms, version in reversed(schedule[1:])
        ]
        versions = [version for _, version in schedule]
        return (
            slots.withColumn("inventory_version", coalesce(*cases, lit(versions[0]))),
            versions,
        )

    def gauges(self, now_ms: int) -> DataFrame:
        """Return the size and age of the most recently published snapshot."""
        self._refresh()
        latest_entry = self.versions.read().orderBy(desc("inventory_version")).limit(1)
        age_expr = f"greatest({now_ms} - loaded_at_ms, 0) div 1000 AS age_seconds"
        return latest_entry.selectExpr(
            "inventory_version", "campaigns AS snapshot_size", age_expr
        )

    def _refresh(self) -> None:
        """Invalidate the cached commit lists, as another publisher may have written since this one did."""
        self.versions.refresh()
        self._campaigns.refresh()
