"""Key formats for the key-value store read by serving systems.

``freq:USER:CAMPAIGN`` stores a counter. ``winhistory:USER`` stores ``CAMPAIGN:CATEGORY`` members.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    left,
    length,
    lit,
    substr,
    substring_index,
)

COUNTER_PREFIX = "freq:"
HISTORY_PREFIX = "winhistory:"


def counter_key(user_id: Column | str, campaign_id: Column | str) -> Column:
    return concat(lit(COUNTER_PREFIX), user_id, lit(":"), campaign_id)


def history_key(user_id: Column | str) -> Column:
    return concat(lit(HISTORY_PREFIX), user_id)


def history_member(campaign_id: Column | str, category: Column | str) -> Column:
    return concat(campaign_id, lit(":"), category)


def strip_prefix(store_key: Column, prefix: str) -> Column:
    return substr(store_key, lit(len(prefix) + 1))


def split_at_first_colon(text: Column) -> tuple[Column, Column]:
    """Return the substrings before and after the first colon. ``text`` must contain a colon."""
    return substring_index(text, ":", 1), substr(text, instr(text, ":") + 1)


def split_at_last_colon(text: Column) -> tuple[Column, Column]:
    """Return the substrings before and after the last colon. ``text`` must contain a colon."""
    suffix = substring_index(text, ":", -1)
    return left(text, length(text) - length(suffix) - 1), suffix
