"""Flatten bid requests into auction input: the user and first ad slot of each request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, lit

# Fallback ID for unidentified visitors, who therefore share one set of frequency caps.
ANONYMOUS_USER_ID = "anonymous"


def resolve_user_id() -> Column:
    return coalesce("usr.id", "usr.buyeruid", lit(ANONYMOUS_USER_ID))


def is_identified_user(user_id: Column) -> Column:
    """Return false for the anonymous and empty IDs, which are shared by many visitors."""
    return ~user_id.isin(ANONYMOUS_USER_ID, "")


def slot_size(width: Column | str = "width", height: Column | str = "height") -> Column:
    return concat(width, lit("x"), height)


def extract_first_slots(bid_requests: DataFrame) -> DataFrame:
    """Return the first slot of each request with an imp. ``fail_open`` flags requests auctioned without user state."""
    # Select the nested field before indexing the array so that unused fields are pruned from the Parquet scan.
    return bid_requests.filter("size(imp.banner.w) > 0").select(
        "record_id",
        col("id").alias("request_id"),
        resolve_user_id().alias("user_id"),
        expr("get(imp.id, 0) AS imp_id"),
        "ts_millis",
        expr("get(imp.banner.w, 0) AS width"),
        expr("get(imp.banner.h, 0) AS height"),
        expr("coalesce(get(imp.bidfloor, 0), 0D) AS bidfloor"),
        expr("coalesce(get(imp.secure, 0), 0) AS secure"),
        expr("get(imp.tagid, 0) AS tagid"),
        expr("coalesce(bcat, array()) AS bcat"),
        expr("coalesce(badv, array()) AS badv"),
        "site",
        "device",
        "usr",
        (expr("enrich_ok <=> false") | (resolve_user_id() == "")).alias("fail_open"),
    )


def get_requests_without_slot(bid_requests: DataFrame) -> DataFrame:
    """Return the requests that cannot be auctioned because they have no imp."""
    return bid_requests.filter("coalesce(array_size(imp), 0) = 0")
