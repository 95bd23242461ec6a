"""What an auction emits: results, impressions and bid responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, to_json

from bidloom.outcomes import FUNNEL_COLUMNS, is_filled
from bidloom.plans.skew import lookup_join

# The columns of an auction result, with their types.
RESULT_COLUMNS = {
    "record_id": "bigint",
    "request_id": "string",
    "user_id": "string",
    "imp_id": "string",
    "ts_millis": "bigint",
    "outcome": "string",
    "nbr": "int",
    "winner_campaign_id": "string",
    "winner_creative_id": "string",
    "winner_price": "double",
    **dict.fromkeys(FUNNEL_COLUMNS, "int"),
}

# Stored results also keep the winner's category, so that impressions follow from them alone.
STORED_RESULTS_SCHEMA = ", ".join(
    f"{name} {kind}"
    for name, kind in {**RESULT_COLUMNS, "winner_category": "string"}.items()
)

# The OpenRTB bid response. Null fields are left out, so it holds either seatbid or nbr.
_RESPONSE_EXPR = """
    named_struct(
        'id', request_id,
        'seatbid', if(nbr IS NULL, array(named_struct(
            'seat', advertiser_id,
            'bid', array(named_struct(
                'id', concat('bid-', record_id), 'impid', imp_id, 'price', winner_price,
                'cid', winner_campaign_id, 'crid', winner_creative_id, 'adid', winner_creative_id,
                'cat', array(winner_category), 'w', width, 'h', height, 'adm', markup)))), NULL),
        'nbr', nbr)
"""


def to_results(decisions: DataFrame) -> DataFrame:
    return decisions.select(*RESULT_COLUMNS)


def to_impressions(decisions: DataFrame) -> DataFrame:
    """One impression per fill, in the layout of the impression log and with its request's ``record_id``."""
    return decisions.filter(is_filled()).selectExpr(
        "record_id",
        "ts_millis AS arrived_ms",
        "user_id",
        "winner_campaign_id AS campaign_id",
        "winner_creative_id AS creative_id",
        "winner_category AS category",
        "winner_price AS price",
        "ts_millis",
    )


def with_responses(decisions: DataFrame, offers: DataFrame) -> DataFrame:
    """Add the JSON ``response``. Markup is fetched for winners only, so the auction never carries it."""
    content = offers.selectExpr(
        "creative_id AS winner_creative_id",
        "advertiser_id",
        "width",
        "height",
        "markup",
    )
    won = lookup_join(
        decisions.drop("width", "height"), content, ["winner_creative_id"]
    )
    return won.withColumn(
        "response", to_json(expr(_RESPONSE_EXPR), {"ignoreNullFields": "true"})
    )
