"""Replay each user's auctions in time order, the only sequential part of a closed-loop run.

Spark has already matched, filtered and ranked each request's candidates. This module selects the best
candidate still eligible given the user's earlier wins, breaking ties between equal bids. Rows are streamed,
with only one user's counters held in memory. Offers, campaigns and categories are integer-encoded.
"""

from __future__ import annotations

import math
import sys
from collections import deque
from collections.abc import Iterable, Iterator
from hashlib import md5

import pyarrow as pa
from pyspark import Broadcast, cloudpickle

# Step kinds, in processing order within a moment. A BALLOT step is an auction with ranked candidates.
STORED_COUNTER, STORED_WIN, KNOWN_WIN, BALLOT = range(4)

# An auction step stores its candidates in three parallel arrays; other kinds have one element in each. ``at_ms`` is
# the end of the window containing a win, or a stored counter's expiry. ``added`` counts requests or wins.
# An auction step with a ``salt`` stores offer codes in ``offers`` instead, sorted by descending price. Ties go to
# the offer with the greatest MD5 of the salt plus the offer's suffix.
CHOICE_FIELDS = ("campaign", "category", "cap")
STEP_COLUMNS = ("user_id", "shard", "moment", "kind", "at_ms", "added", "salt")

WINS = "user_id string, moment bigint, at_ms bigint, added bigint, campaign bigint, category bigint, cap bigint"
RESTRICTIONS_SCHEMA = "user_id string, moment bigint, capped_campaigns array<bigint>, recent_categories array<bigint>"

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _UserExposure:
    """Tracks one user's frequency counters and recent categories as they become visible to auctions."""

    def __init__(self, disorder_ms: int, cap_window_ms: int, history_ms: int) -> None:
        self.disorder_ms = disorder_ms
        self.cap_window_ms = cap_window_ms
        self.history_ms = history_ms
        self.hidden = deque()
        self.counters = {}
        self.capped_until = {}
        self.recent = {}

    def set_counter(self, campaign: int, cap: int, count: int, expiry: float) -> None:
        self.counters[campaign] = count, expiry
        if count >= cap:
            self.capped_until[campaign] = expiry

    def remember(self, category: int, window_end: int) -> None:
        self.recent[category] = max(window_end, self.recent.get(category, window_end))

    def advance(self, now: int) -> None:
        while (
            self.hidden and (write_time := self.hidden[0][0] + self.disorder_ms) <= now
        ):
            window_end, win_count, campaign, category, cap = self.hidden.popleft()
            count, expiry = self.counters.get(campaign, (0, write_time))
            self.set_counter(
                campaign,
                cap,
                win_count + (count if write_time <= expiry else 0),
                write_time + self.cap_window_ms,
            )
            self.remember(category, window_end)
            self.recent = {
                code: end
                for code, end in self.recent.items()
                if end > window_end - self.history_ms
            }
        self.capped_until = {
            code: expiry for code, expiry in self.capped_until.items() if now <= expiry
        }

    def first_allowed(self, candidates: Iterable[tuple]) -> tuple[int, int, int] | None:
        capped, recent = self.capped_until, self.recent
        return next(
            (
                candidate
                for candidate in candidates
                if candidate[0] not in capped and candidate[1] not in recent
            ),
            None,
        )

    def best(self, offers: Iterable[tuple], salt: bytes) -> tuple[int, int, int] | None:
        """Return the winning candidate, breaking ties only among the highest-priced eligible offers."""
        capped = self.capped_until
        recent = self.recent
        top_offers = []
        for offer in offers:
            price, _, campaign, category, _ = offer
            if top_offers and price != top_offers[0][0]:
                break
            if category not in recent and campaign not in capped:
                top_offers.append(offer)
        if len(top_offers) > 1:
            return max(
                (md5(salt + offer[1], usedforsecurity=False).digest(), offer[2:])
                for offer in top_offers
            )[1]
        return top_offers[0][2:] if top_offers else None


class AuctionReplay:
    """Replays steps, which must be sorted by user, shard, moment and kind.

    ``offers`` maps each offer code to (price, suffix, campaign, category, cap).
    """

    def __init__(
        self, disorder_ms: int, cap_window_ms: int, history_ms: int, offers: Broadcast
    ) -> None:
        self._offers = offers
        self._timing = disorder_ms, cap_window_ms, history_ms
        self._walker = self._now = self._reported = self._exposure = None

    def wins(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per auction step that has a winner."""
        for batch in batches:
            rows = [
                (*auction_fields, *winner)
                for *auction_fields, winner in self._ballots(batch)
                if winner
            ]
            yield from _to_record_batch(rows, [pa.string(), *[pa.int64()] * 6])

    def restrictions(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per user and moment that has an auction step and an active restriction."""
        for batch in batches:
            rows = []
            for user, now, *_ in self._ballots(batch):
                capped = self._exposure.capped_until
                recent = self._exposure.recent
                if (capped or recent) and self._reported != (user, now):
                    self._reported = user, now
                    rows.append((user, now, list(capped), list(recent)))
            yield from _to_record_batch(
                rows, [pa.string(), pa.int64(), *[pa.list_(pa.int64())] * 2]
            )

    def _ballots(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Replay a batch, yielding (user, moment, window end, count, winner or None) for each auction step."""
        *candidate_columns, offer_codes = (
            memoryview(batch[name].values.to_numpy())
            for name in (*CHOICE_FIELDS, "offers")
        )
        steps = zip(
            *(_to_list(batch[name]) for name in STEP_COLUMNS),
            _list_slices(batch[CHOICE_FIELDS[0]]),
            _list_slices(batch["offers"]),
        )
        get_offer = self._offers.value.__getitem__
        for (
            user,
            shard,
            now,
            kind,
            at_ms,
            count,
            salt,
            candidate_slice,
            offer_slice,
        ) in steps:
            if (user, shard) != self._walker:
                self._walker, self._now, self._exposure = (
                    (user, shard),
                    now,
                    _UserExposure(*self._timing),
                )
            exposure = self._exposure
            candidates = (
                None
                if salt
                else zip(*(column[candidate_slice] for column in candidate_columns))
            )
            if now != self._now:
                self._now = now
                exposure.advance(now)
            if kind == BALLOT:
                winner = (
                    exposure.best(map(get_offer, offer_codes[offer_slice]), salt)
                    if salt
                    else exposure.first_allowed(candidates)
                )
                if winner:
                    exposure.hidden.append((at_ms, count, *winner))
                yield user, now, at_ms, count, winner
                continue
            campaign, category, cap = next(candidates)
            if kind == KNOWN_WIN:
                exposure.hidden.append((at_ms, count, campaign, category, cap))
            elif kind == STORED_WIN:
                exposure.remember(category, at_ms)
            else:
                exposure.set_counter(
                    campaign, cap, count, math.inf if at_ms is None else at_ms
                )


def _to_list(values: pa.Array) -> list:
    """Convert an Arrow array to a list, using the faster NumPy path unless it would turn null integers into NaN."""
    has_null_integers = values.null_count and pa.types.is_integer(values.type)
    return (
        values.to_pylist()
        if has_null_integers
        else values.to_numpy(zero_copy_only=False).tolist()
    )


def _list_slices(list_array: pa.ListArray) -> Iterator[slice]:
    offsets = _to_list(list_array.offsets)
    return map(slice, offsets, offsets[1:])


def _to_record_batch(
    rows: list[tuple], types: list[pa.DataType]
) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.record_batch(
            list(map(pa.array, zip(*rows), types)), [str(i) for i in range(len(types))]
        )
