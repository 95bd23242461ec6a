"""Validate uploaded CSV files and merge them into the inventory.

Every file has its own header, and fields are split on commas without quoting or trimming. A file
is accepted or rejected as a whole, but its lines are parsed independently, so a very large
file is distributed across tasks like any other input.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    lower,
    min_by,
    split,
    struct,
    when,
)

from bidloom.functions.numbers import parse_int, parse_price
from bidloom.operators.inventory.snapshot import Inventory
from bidloom.plans.sizing import repartition_if_small
from bidloom.plans.skew import lookup_join
from bidloom.sources.scratch import materialize


@dataclass(frozen=True)
class Entity:
    name: str
    columns: tuple[str, ...]
    parent_column: str | None = None

    @property
    def table(self) -> str:
        return f"{self.name}s"

    @property
    def file_name(self) -> str:
        return f"{self.table}.csv"


# In load order: each entity is the parent of the next.
ENTITIES = (
    Entity("advertiser", ("id", "name", "domain")),
    Entity(
        "campaign",
        ("id", "advertiser_id", "category", "bid_price", "frequency_cap", "active"),
        "advertiser_id",
    ),
    Entity(
        "creative", ("id", "campaign_id", "width", "height", "markup"), "campaign_id"
    ),
)
VALUE_COLUMNS = tuple(
    column for entity in ENTITIES for column in entity.columns if column != "id"
)

# Reasons for rejecting a file, in order of reporting precedence.
VALIDATION_ERRORS = ("cell_count", "missing_column", "bad_number", "orphan")

_NUMBER_PARSERS = {
    "bid_price": parse_price,
    "frequency_cap": parse_int,
    "width": parse_int,
    "height": parse_int,
}
_FILE_KEYS = ["upload_id", "file_name"]
_NON_BLANK_PATTERN = r"[^\p{javaWhitespace}\p{IsWhite_Space}]"


def _lookup_by_file_name(values_by_file: dict[str, object]) -> Column:
    return coalesce(
        *(
            when(col("file_name") == name, lit(value))
            for name, value in values_by_file.items()
        )
    )


def _parse_column(column: str) -> Column:
    if column == "active":
        return lower(column) == "true"
    return (
        _NUMBER_PARSERS[column](col(column))
        if column in _NUMBER_PARSERS
        else col(column)
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Find each file's header line and required column positions. Duplicate names resolve to the last occurrence."""
    position_sql = (
        "array_max(transform(names, (name, at) -> if(name = wanted, at, NULL)))"
    )
    return (
        lines.groupBy(*_FILE_KEYS)
        .agg(
            F.min("line_no").alias("header_line"),
            split(min_by("line_text", "line_no"), ",").alias("names"),
        )
        .withColumn(
            "needed",
            _lookup_by_file_name(
                {entity.file_name: list(entity.columns) for entity in ENTITIES}
            ),
        )
        .selectExpr(
            *_FILE_KEYS,
            "header_line",
            "size(names) AS header_cells",
            f"map_from_arrays(needed, transform(needed, wanted -> {position_sql})) AS positions",
        )
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines into typed rows. Each validation error column holds the offending line number, or null."""
    non_blank_lines = lines.filter(col("line_text").rlike(_NON_BLANK_PATTERN))
    with_headers = lookup_join(
        non_blank_lines,
        _parse_headers(non_blank_lines),
        _FILE_KEYS,
        "inner",
        spread_by="line_no",
    )
    raw_rows = (
        repartition_if_small(
            with_headers.filter("line_no > header_line"), *_FILE_KEYS, "line_no"
        )
        .withColumn("cells", split("line_text", ","))
        .selectExpr(
            "*",
            *(
                f"get(cells, positions['{column}']) AS {column}"
                for column in ("id", *VALUE_COLUMNS)
            ),
        )
    )
    parse_failures = [
        col(column).isNotNull() & _parse_column(column).isNull()
        for column in _NUMBER_PARSERS
    ]
    return raw_rows.select(
        *_FILE_KEYS,
        "line_no",
        _lookup_by_file_name(
            {entity.file_name: entity.name for entity in ENTITIES}
        ).alias("entity"),
        "id",
        *(_parse_column(column).alias(column) for column in VALUE_COLUMNS),
        expr("if(size(cells) <> header_cells, line_no, NULL) AS cell_count"),
        expr(
            "if(exists(map_values(positions), at -> at IS NULL), header_line, NULL) AS missing_column"
        ),
        when(greatest(*parse_failures), col("line_no")).alias("bad_number"),
    )


def _verdicts(rows: DataFrame) -> DataFrame:
    status = coalesce(
        *(when(F.min(error).isNotNull(), error) for error in VALIDATION_ERRORS),
        lit("ok"),
    )
    return rows.groupBy(*_FILE_KEYS).agg(
        status.alias("status"),
        count("*").alias("data_rows"),
        coalesce(*(F.min(error) for error in VALIDATION_ERRORS)).alias(
            "first_bad_line"
        ),
    )


def _filter_accepted_rows(rows: DataFrame, file_statuses: DataFrame) -> DataFrame:
    return lookup_join(
        rows,
        file_statuses.filter("status <> 'ok'").select(*_FILE_KEYS),
        _FILE_KEYS,
        "left_anti",
        spread_by="line_no",
    )


def _validate_files(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the validation status of each file with data rows. Parent IDs must be stored or in an accepted file."""
    file_statuses, parent_ids = [], None
    for entity in ENTITIES:
        entity_rows = rows.filter(col("entity") == entity.name)
        if parent_ids is None:
            checked_rows = entity_rows.withColumn("has_parent", lit(True))
        else:
            parent_lookup = parent_ids.selectExpr(
                f"id AS {entity.parent_column}", "true AS has_parent"
            )
            checked_rows = lookup_join(
                entity_rows, parent_lookup, [entity.parent_column], spread_by="id"
            )
        file_statuses.append(
            _verdicts(
                checked_rows.withColumn("orphan", expr("if(has_parent, NULL, line_no)"))
            )
        )
        stored_ids = stored.filter(col("entity") == entity.name).select("id")
        parent_ids = (
            _filter_accepted_rows(entity_rows, file_statuses[-1])
            .select("id")
            .union(stored_ids)
            .distinct()
        )
    return reduce(DataFrame.unionByName, file_statuses)


def inventory_to_records(inventory: Inventory) -> DataFrame:
    """Union the three inventory tables, with ``entity`` as the discriminator column."""
    tagged_tables = [
        table.withColumn("entity", lit(entity.name))
        for entity, table in zip(ENTITIES, inventory)
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_tables,
    )


def records_to_inventory(records: DataFrame) -> Inventory:
    return Inventory(
        *(
            records.filter(col("entity") == entity.name).select(*entity.columns)
            for entity in ENTITIES
        )
    )


def require_unique_domains(records: DataFrame) -> None:
    duplicate = (
        records.filter("entity = 'advertiser'")
        .groupBy("domain")
        .count()
        .filter("count > 1")
        .first()
    )
    if duplicate is not None:
        raise ValueError(
            f"{duplicate['count']} advertisers would share the domain {duplicate['domain']!r}"
        )


class UploadBatch:
    """A batch of uploaded lines, parsed and validated against the ``stored`` records."""

    def __init__(self, lines: DataFrame, stored: DataFrame) -> None:
        self._lines = lines.filter(
            col("file_name").isin([entity.file_name for entity in ENTITIES])
        )
        self._stored = stored
        self._rows = materialize(_parse_lines(self._lines), "uploaded-rows")
        self._verdicts = materialize(
            _validate_files(self._rows, stored), "upload-verdicts"
        )

    def refused_files(self) -> DataFrame:
        return self._verdicts.filter("status <> 'ok'")

    def merged(self) -> DataFrame:
        """Merge on entity and ID, keeping the stored record or else the first accepted row by upload and line."""
        accepted_rows = _filter_accepted_rows(self._rows, self._verdicts).withColumn(
            "position", struct("upload_id", "line_no")
        )
        first_record = min_by(
            struct("upload_id", *VALUE_COLUMNS, "file_name"), struct("position")
        )
        return (
            self._stored.unionByName(accepted_rows, allowMissingColumns=True)
            .groupBy("entity", "id")
            .agg(first_record.alias("first"))
            .select("entity", "id", "first.*")
        )

    def audit(self) -> DataFrame:
        """Return each file's validation status and the number of rows a load would insert and skip."""
        insert_counts = (
            self.merged().groupBy(*_FILE_KEYS).agg(count("*").alias("inserted"))
        )
        return (
            self._lines.select(*_FILE_KEYS)
            .distinct()
            .join(self._verdicts, _FILE_KEYS, "left")
            .join(insert_counts, _FILE_KEYS, "left")
            .fillna({"status": "empty", "data_rows": 0, "inserted": 0})
            .withColumn("skipped", expr("if(status = 'ok', data_rows - inserted, 0)"))
        )
