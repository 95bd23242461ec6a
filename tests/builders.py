"""Builders for small test input tables. All data is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bidloom.sources.schemas import TABLE_SCHEMAS


def make_arrow_table(table_name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples in column order. Omitted fields are null."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(
    spark: SparkSession, table_name: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every input table as Parquet and return the directory. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_stream_file(data_dir: Path, table_name: str, new_rows: list) -> None:
    """Append a Parquet file to a streaming source table."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, new_rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def inventory(*campaigns: tuple[str, str, str, int]) -> dict[str, list[tuple]]:
    """Build tables for active campaigns (id, category, bid, cap), each with its own advertiser and 300x250 creative."""
    return {
        "advertisers": [
            (f"{name}-owner", name, f"{name}.example") for name, *_ in campaigns
        ],
        "campaigns": [
            (name, f"{name}-owner", category, Decimal(bid), cap, True)
            for name, category, bid, cap in campaigns
        ],
        "creatives": [
            (f"{name}-banner", name, 300, 250, "<b>") for name, *_ in campaigns
        ],
    }


def make_imp(width: int = 300, height: int = 250, **fields: object) -> dict:
    return {"id": "1", "banner": {"w": width, "h": height}, **fields}


def make_request(
    record_id: int,
    ts_millis: int = 0,
    user: str | None = "u",
    floor: float | None = None,
    **fields,
) -> dict:
    base_fields = {
        "record_id": record_id,
        "ts_millis": ts_millis,
        "id": f"r{record_id}",
    }
    return {
        **base_fields,
        "imp": [make_imp(bidfloor=floor)],
        "usr": {"id": user},
        **fields,
    }


def make_impression(
    record_id: int,
    ts_millis: int,
    user: str = "u",
    campaign: str = "c",
    category: str = "X",
) -> tuple:
    """Build an impression row. Arrival order follows the record ID."""
    return (
        record_id,
        record_id,
        user,
        campaign,
        f"{campaign}-banner",
        category,
        2.0,
        ts_millis,
    )
