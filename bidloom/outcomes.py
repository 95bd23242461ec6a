"""Auction outcomes, no-bid reason codes and result validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, when

FILLED = "FILLED"
NO_FILL_BLOCKING = "NO_FILL_BLOCKING"
NO_FILL_FREQ_COMPSEP = "NO_FILL_FREQ_COMPSEP"
NO_FILL_FLOOR = "NO_FILL_FLOOR"
NO_FILL_OTHER = "NO_FILL_OTHER"

# Auction outcomes. Their order defines the numeric codes used in binary records.
OUTCOMES = (
    FILLED,
    NO_FILL_BLOCKING,
    NO_FILL_FREQ_COMPSEP,
    NO_FILL_FLOOR,
    NO_FILL_OTHER,
)

# No-bid reason (nbr) codes used in bid responses.
NBR_UNKNOWN = 0
NBR_NO_CREATIVE = 200
NBR_BLOCKED = 201
NBR_CAPPED_OR_SEPARATED = 202
NBR_BELOW_FLOOR = 203

# Logged counts of the candidate creatives remaining at each auction stage.
FUNNEL_COLUMNS = (
    "candidates_initial",
    "candidates_after_blocking",
    "candidates_after_freq_compsep",
    "candidates_after_floor",
)


def is_filled() -> Column:
    return col("outcome") == FILLED


def result_status() -> Column:
    """Return the first consistency check that a logged result fails, or 'ok' if all pass."""
    counts = [col(name) for name in FUNNEL_COLUMNS]
    has_count_increase = greatest(
        *(later > earlier for earlier, later in zip(counts, counts[1:]))
    )
    has_winner = [
        col(name).isNotNull() for name in ("winner_campaign_id", "winner_price")
    ]
    is_winner_valid = when(
        is_filled(), least(*has_winner) & (counts[-1] > 0)
    ).otherwise(~greatest(*has_winner))
    return (
        when(~col("outcome").isin(*OUTCOMES), "bad_outcome")
        .when((least(*counts) < 0) | has_count_increase, "bad_funnel")
        .when(~is_winner_valid, "bad_winner")
        .otherwise("ok")
    )
