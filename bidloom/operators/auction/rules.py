"""Rule stages that filter an auction's candidates.

Rules are SQL expressions over slot and offer columns, so a custom stage runs in the same map-only
pass as the standard ones and gets its own funnel column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from bidloom import outcomes


@dataclass(frozen=True)
class Rule:
    """Drop offers that match the ``drops`` predicate, for slots that match ``applies``.

    In ``drops``, ``{name}`` refers to an offer column and a bare name to a slot column. ``fate`` is
    the drop reason reported in traces.
    """

    fate: str
    drops: str
    applies: str = "true"


@dataclass(frozen=True)
class ListRule:
    """Drop offers whose ``attribute`` is in ``listed``, an array expression over slot columns.

    Offers are looked up in an index, so this is faster than the equivalent ``Rule``. Values are
    compared as strings. ``derived_as`` optionally computes the attribute from existing offer columns.
    """

    fate: str
    attribute: str
    listed: str
    derived_as: str | None = None


@dataclass(frozen=True)
class Stage:
    """A group of rules applied together. ``outcome`` and ``nbr`` are reported if no candidates remain."""

    name: str
    rules: Sequence[Rule | ListRule]
    outcome: str = outcomes.NO_FILL_OTHER
    nbr: int = outcomes.NBR_UNKNOWN

    @property
    def survivors(self) -> str:
        """The name of the column holding the offer positions that remain after this stage."""
        return f"after_{self.name}"


# A campaign with a frequency cap of zero or less is capped before its first impression.
ZERO_CAP = ListRule(
    "capped", "zero_cap", "array(true)", derived_as="frequency_cap <= 0"
)

# A floor of zero or less is ignored, and a bid equal to the floor passes.
BELOW_FLOOR = Rule("below_floor", "{bid_price} < bidfloor", applies="bidfloor > 0")

BLOCKING = Stage(
    "blocking",
    (
        ListRule("blocked_category", "category", "bcat"),
        ListRule("blocked_domain", "advertiser_domain", "badv"),
    ),
    outcomes.NO_FILL_BLOCKING,
    outcomes.NBR_BLOCKED,
)
CAPS_AND_SEPARATION = Stage(
    "freq_compsep",
    (
        ZERO_CAP,
        ListRule("capped", "campaign_id", "capped_campaigns"),
        ListRule("separated", "category", "recent_categories"),
    ),
    outcomes.NO_FILL_FREQ_COMPSEP,
    outcomes.NBR_CAPPED_OR_SEPARATED,
)
FLOOR = Stage("floor", (BELOW_FLOOR,), outcomes.NO_FILL_FLOOR, outcomes.NBR_BELOW_FLOOR)
STANDARD_STAGES = (BLOCKING, CAPS_AND_SEPARATION, FLOOR)

# The standard rules that need no user state, and so still apply when the state lookup fails.
STATE_FREE_STAGES = (BLOCKING, Stage("zero_cap", (ZERO_CAP,)), FLOOR)

# Optional stage: browsers block plain-HTTP (mixed) content in a secure slot.
SECURE_MARKUP = Stage(
    "secure_markup",
    (
        ListRule(
            "insecure",
            "plain_http",
            "if(secure = 1, array(true), NULL)",
            derived_as="markup RLIKE '(?i)http://'",
        ),
    ),
)
