"""Storage-independent representation of the user state that auctions consume."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame


class UserState(NamedTuple):
    """User state as ``counters`` (user_id, campaign_id, counter) and ``history`` (user_id, category)."""

    counters: DataFrame
    history: DataFrame
