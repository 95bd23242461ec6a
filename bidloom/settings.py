"""Size limits that can be overridden per session with ``spark.conf.set``.

They control how work is partitioned and do not affect results, except in jobs with a watermark,
where micro-batch boundaries determine whether late rows are dropped or counted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Inputs up to this size on disk skip hot key detection because they fit in a single task.
SMALL_INPUT_BYTES = ConfigLimit("spark.bidloom.smallInputBytes", 4 << 20)

# Keys with more rows than this are split across multiple tasks.
HOT_KEY_ROWS = ConfigLimit("spark.bidloom.hotKeyRows", 50_000)

# Target rows per task for steps that sort or deduplicate in memory.
TASK_ROWS = ConfigLimit("spark.bidloom.taskRows", 400_000)

# An inventory is broadcast without being measured if each of its tables is within this size on disk.
TINY_INVENTORY_BYTES = ConfigLimit("spark.bidloom.tinyInventoryBytes", 64 << 10)

# Any other inventory is broadcast only if its measured size is within this limit.
BROADCAST_INVENTORY_BYTES = ConfigLimit(
    "spark.bidloom.broadcastInventoryBytes", 32 << 20
)

# Approximate number of creatives stored per row (page) for each banner size.
OFFERS_PER_PAGE = ConfigLimit("spark.bidloom.shelfPageOffers", 1_000)

# Input bytes per micro-batch when a stored table is read as a stream.
MICRO_BATCH_BYTES = ConfigLimit("spark.bidloom.microBatchBytes", 256 << 30)
