"""Timing rules for frequency capping and competitive separation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import greatest

from bidloom.functions.clock import DAY_MS, HOUR_MS, floor_to


@dataclass(frozen=True)
class StatePolicy:
    """Windowing and retention rules for aggregating impressions into user state.

    Impressions are counted in epoch-aligned tumbling windows of ``window_ms``. A window's count is
    written and becomes visible to auctions ``disorder_ms`` after the window ends. Streaming jobs accept
    late updates for another ``lateness_ms``. Each write resets the counter's TTL to
    ``cap_window_ms`` and trims the user's win history to ``history_ms``.
    """

    window_ms: int = 10_000
    disorder_ms: int = 2_000
    lateness_ms: int = 2_000
    cap_window_ms: int = DAY_MS
    history_ms: int = HOUR_MS

    def __post_init__(self) -> None:
        if min(self.window_ms, self.cap_window_ms, self.history_ms) <= 0:
            raise ValueError("window_ms, cap_window_ms and history_ms must be positive")
        if min(self.disorder_ms, self.lateness_ms) < 0:
            raise ValueError("disorder_ms and lateness_ms must not be negative")

    @property
    def allowance_ms(self) -> int:
        """How far event time can advance past a window's end before the window stops accepting rows."""
        return self.disorder_ms + self.lateness_ms

    def window_end(self, ts_millis: Column) -> Column:
        return floor_to(ts_millis, self.window_ms) + self.window_ms

    def visible_from(self, window_end: Column) -> Column:
        return window_end + self.disorder_ms

    def expiry(self, window_end: Column) -> Column:
        """Return the last timestamp at which a counter written for this window is still valid."""
        return window_end + (self.disorder_ms + self.cap_window_ms)

    def moment(self, ts_millis: Column) -> Column:
        """Round ``ts_millis`` down to the latest time at which a window starts or state can change.

        A user's requests with the same moment see the same state, and their wins fall in the same window.
        Each window has only a few moments, regardless of request volume.
        """
        change_offsets = (
            0,
            self.disorder_ms,
            self.disorder_ms + self.cap_window_ms + 1,
            self.cap_window_ms,
            self.history_ms,
        )
        phases = sorted({offset % self.window_ms for offset in change_offsets})
        boundaries = [
            floor_to(ts_millis - phase, self.window_ms) + phase for phase in phases
        ]
        return greatest(*boundaries) if len(boundaries) > 1 else boundaries[0]


DEFAULT_POLICY = StatePolicy()
