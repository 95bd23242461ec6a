"""Streaming jobs that run auctions on bid requests."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.operators.auction.closed_loop import (
    WINS_SCHEMA,
    ClosedLoopAuction,
    compact_wins,
    count_wins,
)
from bidloom.operators.auction.core import (
    DEFAULT_SEED,
    SIZE_COLUMNS,
    Auction,
    seeded_tie_breaker,
)
from bidloom.operators.auction.enrichment import (
    restrictions,
    with_restrictions,
    with_empty_state,
)
from bidloom.operators.auction.events import STORED_RESULTS_SCHEMA, to_impressions
from bidloom.operators.auction.rules import STANDARD_STAGES, Stage
from bidloom.operators.frames import user_shard
from bidloom.operators.inventory.snapshot import Inventory, get_snapshot_offers
from bidloom.operators.requests.slots import (
    extract_first_slots,
    get_requests_without_slot,
)
from bidloom.operators.state.user_state import UserState
from bidloom.plans.concurrency import run_concurrently
from bidloom.policy import DEFAULT_POLICY, StatePolicy
from bidloom.sources import schemas
from bidloom.sources.outputs import AppendTable, SnapshotTable, materialize_once
from bidloom.sources.scratch import materialize
from bidloom.sources.snapshots import SnapshotCatalog
from bidloom.streaming.base import StreamJob


def _sort_by_user_shard(events: DataFrame) -> DataFrame:
    return events.select("*", user_shard()).sortWithinPartitions(
        "shard", "user_id", "ts_millis"
    )


def materialize_slots(slots: DataFrame) -> DataFrame:
    """Materialize slots to avoid decoding the whole micro-batch again on every closed-loop iteration."""
    return materialize(slots.drop("site", "device", "usr"), "slots")


class AuctionStream(StreamJob):
    """Appends ``results`` and ``impressions``, partitioned by user shard. Requests with no imp go to ``rejects``."""

    results_schema = STORED_RESULTS_SCHEMA

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.results, self.impressions = (
            AppendTable(
                spark,
                f"{output_dir}/{name}",
                f"{schema}, shard int",
                partition_by=["shard"],
            )
            for name, schema in (
                ("auction_results", self.results_schema),
                ("impressions", schemas.IMPRESSIONS_SCHEMA),
            )
        )
        self.rejects = AppendTable(
            spark, f"{output_dir}/rejected_requests", schemas.BID_REQUESTS_SCHEMA
        )

    @abstractmethod
    def decide(self, slots: DataFrame, commit_number: int) -> DataFrame:
        """Return the auction decisions for one micro-batch."""

    def commit(self, batch: DataFrame, commit_number: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self._write_events(
                self.decide(extract_first_slots(batch), commit_number), commit_number
            ),
            lambda: self.rejects.write(get_requests_without_slot(batch), commit_number),
        )

    def _write_events(self, decisions: DataFrame, commit_number: int) -> None:
        self.results.write(_sort_by_user_shard(decisions), commit_number)
        # Derive impressions from the committed results so they stay consistent even if a retry's decisions differ.
        self.impressions.write(
            _sort_by_user_shard(
                to_impressions(self.results.read_commits([commit_number]))
            ),
            commit_number,
        )


class FixedStateAuctions(AuctionStream):
    """Runs auctions against the inventory and user state captured at the job's first start, even after a restart."""

    def __init__(
        self,
        inventory: Inventory,
        state: UserState,
        output_dir: str,
        seed: int = DEFAULT_SEED,
        stages: Sequence[Stage] = STANDARD_STAGES,
    ) -> None:
        super().__init__(inventory.campaigns.sparkSession, output_dir)
        offers, self._restrictions = run_concurrently(
            self.spark,
            lambda: materialize_once(
                inventory.offers(), f"{output_dir}/starting_offers"
            ),
            lambda: materialize_once(
                restrictions(state, inventory.campaigns),
                f"{output_dir}/starting_restrictions",
            ),
        )
        self._auction = Auction(offers, stages, seeded_tie_breaker(seed))

    def decide(self, slots: DataFrame, commit_number: int) -> DataFrame:
        return self._auction.run_for_events(
            with_restrictions(slots, self._restrictions)
        )


class ClosedLoopAuctions(AuctionStream):
    """Runs auctions whose wins feed back into later auctions. Micro-batches must arrive in ``ts_millis`` order."""

    def __init__(
        self,
        inventory: Inventory,
        output_dir: str,
        policy: StatePolicy = DEFAULT_POLICY,
        seed: int = DEFAULT_SEED,
    ) -> None:
        super().__init__(inventory.campaigns.sparkSession, output_dir)
        self.carried_wins = SnapshotTable(
            self.spark, f"{output_dir}/carried_wins", WINS_SCHEMA
        )
        self._loop = ClosedLoopAuction(
            materialize_once(inventory.offers(), f"{output_dir}/starting_offers"),
            policy,
            seed,
        )

    def decide(self, slots: DataFrame, commit_number: int) -> DataFrame:
        return self._loop.run(
            materialize_slots(slots), self.carried_wins.read(before=commit_number)
        )

    def commit(self, batch: DataFrame, commit_number: int) -> None:
        super().commit(batch, commit_number)
        policy = self._loop.policy
        batch_wins = count_wins(self.impressions.read_commits([commit_number]), policy)
        all_wins = self.carried_wins.read(before=commit_number).unionByName(batch_wins)
        now_ms = (
            self.results.read_commits([commit_number])
            .agg(F.max("ts_millis"))
            .first()[0]
        )
        self.carried_wins.write(
            all_wins if now_ms is None else compact_wins(all_wins, now_ms, policy),
            commit_number,
        )


class ReloadingAuctions(AuctionStream):
    """Runs auctions without user state, each against the inventory snapshot in effect at its ``ts_millis``.

    The catalog is refreshed for every micro-batch, so new snapshots are picked up without a restart.
    """

    results_schema = f"{STORED_RESULTS_SCHEMA}, inventory_version int"

    def __init__(
        self, catalog: SnapshotCatalog, output_dir: str, seed: int = DEFAULT_SEED
    ) -> None:
        super().__init__(catalog.spark, output_dir)
        self._catalog = catalog
        self._draw = seeded_tie_breaker(seed)

    def decide(self, slots: DataFrame, commit_number: int) -> DataFrame:
        versioned_slots, versions = self._catalog.assign_versions(
            with_empty_state(slots)
        )
        offers = get_snapshot_offers(self._catalog.read(versions))
        return Auction(
            offers, draw=self._draw, keys=("inventory_version", *SIZE_COLUMNS)
        ).run(versioned_slots)
