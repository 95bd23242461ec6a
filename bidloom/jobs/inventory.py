"""Jobs that load, publish and validate the inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bidloom.jobs.common import resolve_output_dir, read_inventory
from bidloom.operators.inventory import coverage
from bidloom.operators.inventory.snapshot import Inventory
from bidloom.operators.inventory.uploads import (
    ENTITIES,
    VALUE_COLUMNS,
    UploadBatch,
    inventory_to_records,
    require_unique_domains,
)
from bidloom.sources.inputs import read_table, read_tables
from bidloom.sources.outputs import AppendTable, publish
from bidloom.sources.schemas import TABLE_SCHEMAS
from bidloom.sources.scratch import materialize
from bidloom.sources.snapshots import SnapshotCatalog


def inventory_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge uploaded CSV files into the inventory, leaving rows with existing IDs unchanged.

    A file with any invalid line is rejected, so a partially valid upload is never published. Appends to
    ``advertisers``, ``campaigns`` and ``creatives``, parent tables first, and writes ``refused_files``. Returns
    all resulting records; ``upload_id`` is null for pre-existing records.
    """
    output_path = resolve_output_dir(spark, output_dir)
    tables = [
        AppendTable(
            spark,
            f"{output_path}/{entity.table}",
            f"{TABLE_SCHEMAS[entity.table]}, upload_id bigint",
        )
        for entity in ENTITIES
    ]

    def read_target_records() -> DataFrame:
        return inventory_to_records(Inventory(*(table.read() for table in tables)))

    source_only_records = inventory_to_records(read_inventory(spark, data_dir)).join(
        read_target_records(), ["entity", "id"], "left_anti"
    )
    existing_records = read_target_records().unionByName(
        source_only_records, allowMissingColumns=True
    )
    uploads = UploadBatch(
        read_table(spark, data_dir, "inventory_lines"), existing_records
    )
    records = materialize(uploads.merged(), "inventory")
    require_unique_domains(records)
    for entity, table in zip(ENTITIES, tables):
        table.insert_absent(records.filter(col("entity") == entity.name), "id")
    publish(uploads.refused_files(), f"{output_path}/refused_files")
    return read_target_records().select("entity", "id", "upload_id", *VALUE_COLUMNS)


def inventory_upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load of each uploaded file without changing the inventory.

    Reports each file's rejection reason and line number, or its count of new rows.
    """
    return UploadBatch(
        read_table(spark, data_dir, "inventory_lines"),
        inventory_to_records(read_inventory(spark, data_dir)),
    ).audit()


def inventory_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the active inventory as a new version in ``snapshots``.

    Returns one row per active campaign, with its advertiser's domain and its creatives. Fails if an active
    campaign has no advertiser, because domain blocking could not be applied to it.
    """
    catalog = SnapshotCatalog(
        spark, f"{resolve_output_dir(spark, output_dir)}/snapshots"
    )
    return catalog.read(
        [catalog.publish(read_inventory(spark, data_dir).snapshot())]
    ).drop("inventory_version")


def size_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare requested slots with matching inventory for each banner size.

    Sizes with traffic but no creatives indicate lost revenue; sizes with creatives but no traffic indicate
    wasted effort.
    """
    tables = read_tables(spark, data_dir, "bid_requests", "campaigns", "creatives")
    return coverage.compute_demand_and_supply(*tables)


def impression_inventory_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical impressions per campaign that no longer match the current inventory.

    Prices, categories and creatives change over time, so this measures how reliable a join to the current
    tables is.
    """
    tables = read_tables(spark, data_dir, "impressions", "campaigns", "creatives")
    return coverage.detect_inventory_drift(*tables)
