"""Strict JSON parsing with schema validation.

``from_json`` accepts any value for a string field, does not distinguish null from a missing key, and
ignores trailing content. The first two cases are detected by a second parse that reads those
fields as variants, and the last by appending a sentinel to the document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, from_json, get, lit, when, xxhash64

from bidloom.functions.evaluation import pushdown_barrier

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


@dataclass(frozen=True)
class Field:
    """Schema for one field of a JSON object.

    ``shape`` is "string", "int", "double", a dict of fields, or a list containing the element
    schema. ``default`` is the SQL value used for a missing key, and applies to scalars and lists of
    scalars. A field is nullable only if it is optional and has no default.
    """

    shape: str | dict | list
    required: bool = False
    default: str | None = None


def _contains_objects(schema: str | dict | list) -> bool:
    return (
        _contains_objects(schema[0])
        if isinstance(schema, list)
        else isinstance(schema, dict)
    )


def _sql_type(schema: str | dict | list, raw: bool = False) -> str:
    if raw and not _contains_objects(schema):
        return "variant"
    if isinstance(schema, dict):
        fields = ", ".join(
            f"`{name}`: {_sql_type(field.shape, raw)}" for name, field in schema.items()
        )
        return f"struct<{fields}>"
    return f"array<{_sql_type(schema[0], raw)}>" if isinstance(schema, list) else schema


def _violation_conditions(typed: str, raw: str, field: Field) -> list[str]:
    """Build SQL predicates that detect schema violations missed by the typed parse."""
    schema, conditions = field.shape, []
    if field.required:
        conditions.append(f"{typed} IS NULL")
    if field.default is not None:
        conditions.append(f"is_variant_null({raw})")

    if isinstance(schema, dict):
        nested = [
            condition
            for key in schema
            for condition in _violation_conditions(
                f"{typed}.`{key}`", f"{raw}.`{key}`", schema[key]
            )
        ]
        conditions.append(
            f"{typed} IS NOT NULL AND ({' OR '.join(nested or ['false'])})"
        )
    elif _contains_objects(schema):
        nested = _violation_conditions(
            "typed_item", "raw_item", Field(schema[0], required=True)
        )
        conditions.append(
            f"array_contains(zip_with({typed}, {raw}, (typed_item, raw_item) -> {' OR '.join(nested)}), true)"
        )
    elif isinstance(schema, list):
        conditions.append(f"exists({typed}, item -> item IS NULL)")

    if schema == "string":
        conditions.append(
            f"{typed} IS NOT NULL AND schema_of_variant({raw}) IS DISTINCT FROM 'STRING'"
        )
    elif schema == ["string"]:
        conditions.append(
            f"size({typed}) > 0 AND schema_of_variant({raw}) IS DISTINCT FROM 'ARRAY<STRING>'"
        )
    return conditions


def _with_defaults(value: str, schema: str | dict | list) -> str:
    if not _contains_objects(schema):
        return value
    if isinstance(schema, list):
        return f"transform({value}, item -> {_with_defaults('item', schema[0])})"
    fields = ", ".join(
        f"'{name}', coalesce({_with_defaults(f'{value}.`{name}`', field.shape)}, {field.default or 'NULL'})"
        for name, field in schema.items()
    )
    return f"if({value} IS NULL, NULL, named_struct({fields}))"


def with_parsed_json(
    df: DataFrame, output_col: str, json_col: str, schema: dict
) -> DataFrame:
    """Add a struct parsed from ``json_col``; null unless the input is exactly one object matching ``schema``.

    Keys are case-sensitive, and unknown keys are ignored.
    """
    # The sentinel is a hash of the input, so the input cannot embed a matching one.
    sentinel = xxhash64(json_col).cast("string")
    wrapped_json = concat(
        lit('{"items":['), json_col, lit(',{"_marker":'), sentinel, lit("}]}")
    )
    envelope_schema = {
        "items": Field([{**schema, "_marker": Field("string")}]),
        "_corrupt": Field("string"),
    }
    parsed = df.select(
        "*",
        from_json(wrapped_json, _sql_type(envelope_schema), _JSON_OPTIONS).alias(
            "_typed"
        ),
        from_json(json_col, _sql_type(schema, raw=True), _JSON_OPTIONS).alias("_raw"),
    )
    document, trailer = (get("_typed.items", index) for index in range(2))
    is_well_formed = expr("_typed._corrupt IS NULL AND size(_typed.items) = 2") & (
        trailer["_marker"] == sentinel
    )
    documents = parsed.withColumn(
        "_whole", pushdown_barrier(when(is_well_formed, document))
    )
    has_violation = " OR ".join(_violation_conditions("_whole", "_raw", Field(schema)))
    return documents.select(
        *df.columns,
        expr(f"if({has_violation}, NULL, {_with_defaults('_whole', schema)})").alias(
            output_col
        ),
    )
