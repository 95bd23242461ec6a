"""A per-request reference implementation of the auction rules, for checks that SQL cannot express."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Collection

from bidloom.policy import DEFAULT_POLICY, StatePolicy

NO_FILL_REASONS = [
    ("NO_FILL_BLOCKING", 200),
    ("NO_FILL_BLOCKING", 201),
    ("NO_FILL_FREQ_COMPSEP", 202),
    ("NO_FILL_FLOOR", 203),
]


def decide(
    slot: dict,
    offers: list[dict],
    get_frequency: Callable[[str], int],
    recent_categories: Collection[str],
) -> dict:
    size_matched = [
        offer
        for offer in offers
        if (offer["width"], offer["height"]) == (slot["width"], slot["height"])
    ]
    unblocked = [
        offer
        for offer in size_matched
        if offer["category"] not in (slot["bcat"] or [])
        and offer["domain"] not in (slot["badv"] or [])
    ]
    if slot["fail_open"]:
        allowed = [offer for offer in unblocked if offer["frequency_cap"] > 0]
    else:
        allowed = [
            offer
            for offer in unblocked
            if get_frequency(offer["campaign_id"]) < offer["frequency_cap"]
            and offer["category"] not in recent_categories
        ]
    eligible = [
        offer
        for offer in allowed
        if slot["bidfloor"] <= 0 or offer["bid"] >= slot["bidfloor"]
    ]
    funnel = [len(stage) for stage in (size_matched, unblocked, allowed, eligible)]

    def rank_key(offer: dict) -> tuple:
        return (
            offer["bid"],
            hashlib.md5(
                f"42|{slot['request_id']}|{offer['creative_id']}".encode()
            ).hexdigest(),
        )

    outcome, nbr = (
        NO_FILL_REASONS[funnel.index(0)] if not eligible else ("FILLED", None)
    )
    winner = max(eligible, key=rank_key, default={})
    return {
        "outcome": outcome,
        "nbr": nbr,
        "funnel": funnel,
        "final": eligible,
        "winner": winner,
    }


def simulate_closed_loop(
    slots: list[dict], offers: list[dict], policy: StatePolicy = DEFAULT_POLICY
) -> list[tuple]:
    """Return auction results sorted by record ID, recomputing each user's state from all their earlier wins."""
    wins_by_user, results = defaultdict(list), []
    for slot in sorted(slots, key=lambda slot: slot["ts_millis"]):
        now = slot["ts_millis"]
        visible_wins = [
            (end_ms, win)
            for end_ms, win in wins_by_user[slot["user_id"]]
            if end_ms + policy.disorder_ms <= now
        ]

        def get_frequency(
            campaign_id: str,
            visible_wins: list = visible_wins,
            next_ms: int = now - policy.disorder_ms,
        ) -> int:
            count = 0
            for end_ms in reversed(
                [
                    end_ms
                    for end_ms, win in visible_wins
                    if win["campaign_id"] == campaign_id
                ]
            ):
                if next_ms - end_ms > policy.cap_window_ms:
                    break
                count, next_ms = count + 1, end_ms
            return count

        recent_categories = {
            win["category"]
            for end_ms, win in visible_wins
            if visible_wins[-1][0] - end_ms < policy.history_ms
        }
        decision = decide(slot, offers, get_frequency, recent_categories)
        if winner := decision["winner"]:
            wins_by_user[slot["user_id"]].append(
                ((now // policy.window_ms + 1) * policy.window_ms, winner)
            )
        results.append(
            (
                *(
                    slot[name]
                    for name in (
                        "record_id",
                        "request_id",
                        "user_id",
                        "imp_id",
                        "ts_millis",
                    )
                ),
                decision["outcome"],
                decision["nbr"],
                *map(winner.get, ("campaign_id", "creative_id", "bid")),
                *decision["funnel"],
            )
        )
    return sorted(results)
