"""Decode posted JSON bodies into typed bid requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, expr, get, lit, when

from bidloom.functions.strict_json import Field, with_parsed_json
from bidloom.operators.requests.slots import resolve_user_id, slot_size
from bidloom.plans.sizing import repartition_if_small

# The supported subset of the OpenRTB bid request schema, with its required fields and defaults.
_ID_FIELD = Field("string", required=True)
_STRING_FIELD = Field("string")
_INT_FIELD = Field("int")
_STRING_ARRAY_FIELD = Field(["string"], default="array()")
_BANNER_FIELDS = {
    "w": Field("int", required=True),
    "h": Field("int", required=True),
    "pos": _INT_FIELD,
}
_IMP_FIELDS = {
    "id": _ID_FIELD,
    "banner": Field(_BANNER_FIELDS, required=True),
    "bidfloor": Field("double", default="0D"),
    "bidfloorcur": Field("string", default="'USD'"),
    "tagid": _STRING_FIELD,
    "secure": Field("int", default="0"),
}
_GEO_FIELDS = {"country": _STRING_FIELD, "region": _STRING_FIELD, "city": _STRING_FIELD}
REQUEST_FIELDS = {
    "id": _ID_FIELD,
    "imp": Field([_IMP_FIELDS], required=True),
    "site": Field(
        {
            "id": _ID_FIELD,
            "domain": _STRING_FIELD,
            "cat": _STRING_ARRAY_FIELD,
            "page": _STRING_FIELD,
        }
    ),
    "device": Field(
        {
            "ua": _STRING_FIELD,
            "ip": _STRING_FIELD,
            "devicetype": _INT_FIELD,
            "os": _STRING_FIELD,
            "geo": Field(_GEO_FIELDS),
        }
    ),
    "user": Field(
        {
            "id": _STRING_FIELD,
            "buyeruid": _STRING_FIELD,
            "yob": _INT_FIELD,
            "gender": _STRING_FIELD,
        }
    ),
    "tmax": _INT_FIELD,
    "cur": Field(["string"], default="array('USD')"),
    "bcat": _STRING_ARRAY_FIELD,
    "badv": _STRING_ARRAY_FIELD,
    "bapp": _STRING_ARRAY_FIELD,
}


def decode_bodies(bodies: DataFrame) -> DataFrame:
    """Add a ``status`` (ok, no_imp or malformed) and the bid request columns, populated for ok bodies."""
    status_sql = "CASE WHEN request IS NULL THEN 'malformed' WHEN size(request.imp) = 0 THEN 'no_imp' ELSE 'ok' END"
    return (
        with_parsed_json(
            repartition_if_small(bodies, "record_id"), "request", "body", REQUEST_FIELDS
        )
        .withColumn("status", expr(status_sql))
        .withColumn("request", expr("if(status = 'ok', request, NULL)"))
        .select(*bodies.columns, "status", "request.*", lit(True).alias("enrich_ok"))
        .withColumnRenamed("user", "usr")
    )


def flatten_requests(decoded: DataFrame) -> DataFrame:
    """Flatten the decoded request fields that auctions use. These are null unless the status is ok."""
    first_imp = get("imp", 0)
    return decoded.select(
        "record_id",
        "ts_millis",
        "status",
        col("id").alias("request_id"),
        when(col("status") == "ok", resolve_user_id()).alias("user_id"),
        array_size("imp").alias("imp_count"),
        first_imp["id"].alias("imp_id"),
        slot_size(first_imp["banner"]["w"], first_imp["banner"]["h"]).alias(
            "slot_size"
        ),
        *(
            first_imp[name].alias(name)
            for name in ("bidfloor", "bidfloorcur", "secure", "tagid")
        ),
        col("site.id").alias("site_id"),
        col("device.geo.country").alias("country"),
        "cur",
        "bcat",
        "badv",
    )
