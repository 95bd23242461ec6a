"""Production feedback loop: the auction and the aggregator run as two queries that share only tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from bidloom.operators.auction.closed_loop import (
    WINS_SCHEMA,
    ClosedLoopAuction,
    count_wins,
)
from bidloom.operators.auction.core import DEFAULT_SEED
from bidloom.operators.inventory.snapshot import Inventory
from bidloom.policy import DEFAULT_POLICY, StatePolicy
from bidloom.sources.outputs import SnapshotTable, materialize_once
from bidloom.streaming.aggregator import ImpressionAggregator
from bidloom.streaming.auctions import AuctionStream, materialize_slots
from bidloom.streaming.subscription import Subscription, wait_for_notifications


class FeedbackLoop(AuctionStream):
    """Runs auctions against the aggregator's state. Micro-batches must arrive in ``ts_millis`` order.

    The aggregator stores closed windows. Each request also sees the later wins visible at its event time, from the
    current batch or from ``recent_wins``, and counter expiry is evaluated at that time. Results are therefore
    independent of batch boundaries and aggregator lag.
    """

    def __init__(
        self,
        inventory: Inventory,
        state_entries: DataFrame,
        output_dir: str,
        policy: StatePolicy = DEFAULT_POLICY,
        seed: int = DEFAULT_SEED,
    ) -> None:
        super().__init__(state_entries.sparkSession, f"{output_dir}/auction")
        self.aggregator = ImpressionAggregator(
            self.spark, f"{output_dir}/state", policy, closed_only=True
        )
        self.aggregator.start_from(state_entries)
        self._subscription = Subscription(self.impressions, self.aggregator)
        self.recent_wins = SnapshotTable(
            self.spark, f"{self.output_dir}/recent_wins", WINS_SCHEMA
        )
        self._loop = ClosedLoopAuction(
            materialize_once(inventory.offers(), f"{self.output_dir}/starting_offers"),
            policy,
            seed,
        )

    def decide(self, slots: DataFrame, batch_id: int) -> DataFrame:
        state, closed_through_ms = self.aggregator.progress()
        return self._loop.run(
            materialize_slots(slots),
            self._wins_after(closed_through_ms, batch_id),
            state,
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        super().commit(batch, batch_id)
        open_window_wins = self._wins_after(
            self.aggregator.progress().closed_through_ms, batch_id
        )
        batch_wins = count_wins(
            self.impressions.read_commits([batch_id]), self._loop.policy
        )
        self.recent_wins.write(open_window_wins.unionByName(batch_wins), batch_id)
        self._subscription.announce(batch_id)

    def start_both(
        self, requests: DataFrame, interval: str = "10 seconds"
    ) -> tuple[StreamingQuery, StreamingQuery]:
        """Start the auction and the aggregator as independent streaming queries."""
        return self.start(requests, interval), self._subscription.follow(interval)

    def run_in_step(self, request_batches: Iterable[DataFrame]) -> None:
        """Run auctions for each batch of requests, waiting for the aggregator to catch up after each batch."""
        aggregator_query = self._subscription.follow("100 milliseconds")
        try:
            for requests in request_batches:
                self.drain(requests)
                wait_for_notifications(aggregator_query)
        finally:
            aggregator_query.stop()

    def _wins_after(self, window_end_ms: int, batch_id: int) -> DataFrame:
        return self.recent_wins.read(before=batch_id).filter(
            col("window_end_ms") > window_end_ms
        )
