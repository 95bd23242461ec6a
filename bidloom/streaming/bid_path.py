"""Streaming bid pipeline: turns HTTP request bodies into bid responses and keyed binary events."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from bidloom.operators import frames
from bidloom.operators.auction.core import DEFAULT_SEED, Auction, seeded_tie_breaker
from bidloom.operators.auction.enrichment import with_state
from bidloom.operators.auction.events import (
    STORED_RESULTS_SCHEMA,
    to_impressions,
    with_responses,
)
from bidloom.operators.auction.rules import STANDARD_STAGES, Stage
from bidloom.operators.inventory.snapshot import get_snapshot_offers
from bidloom.operators.requests.decoding import decode_bodies
from bidloom.operators.requests.slots import extract_first_slots
from bidloom.operators.state.user_state import UserState
from bidloom.plans.concurrency import run_concurrently
from bidloom.sources import schemas
from bidloom.sources.connectors import to_kafka_records
from bidloom.sources.outputs import AppendTable
from bidloom.sources.scratch import materialize
from bidloom.sources.snapshots import SnapshotCatalog
from bidloom.streaming.base import StreamJob


class BidPipeline(StreamJob):
    """Appends to ``results``, ``responses`` (JSON lines), ``frames`` (partitioned by topic and shard) and ``rejects``.

    Each micro-batch reads the catalog and calls ``read_state``, so new snapshots and user state are picked up without
    a restart. Each request uses the snapshot in effect at its event time. ``send`` receives each batch's frames in
    Spark's Kafka sink schema. Unlike the table writes, it is at-least-once: an interrupted batch is sent again.
    """

    def __init__(
        self,
        catalog: SnapshotCatalog,
        read_state: Callable[[], UserState],
        output_dir: str,
        stages: Sequence[Stage] = STANDARD_STAGES,
        seed: int = DEFAULT_SEED,
        checkpoint_dir: str | None = None,
        send: Callable[[DataFrame], object] | None = None,
    ) -> None:
        super().__init__(catalog.spark, output_dir, checkpoint_dir)
        results_schema = (
            f"{STORED_RESULTS_SCHEMA}, inventory_version int, response string"
        )
        rejects_schema = f"{schemas.REQUEST_BODIES_SCHEMA}, status string"
        self.results = AppendTable(
            self.spark, f"{output_dir}/auction_results", results_schema
        )
        self.responses = AppendTable(
            self.spark, f"{output_dir}/responses", "response string", file_format="text"
        )
        self.frames = AppendTable(
            self.spark,
            f"{output_dir}/frames",
            frames.SCHEMA,
            partition_by=["topic", "shard"],
        )
        self.rejects = AppendTable(
            self.spark, f"{output_dir}/rejected_bodies", rejects_schema
        )
        self._catalog = catalog
        self._read_state = read_state
        self._send = send
        self._stages = stages
        self._draw = seeded_tie_breaker(seed)

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        decoded = materialize(decode_bodies(batch), "decoded")
        run_concurrently(
            self.spark,
            lambda: self.results.write(
                self._answer(extract_first_slots(decoded)), batch_id
            ),
            lambda: self.rejects.write(decoded.filter("status <> 'ok'"), batch_id),
        )
        # Derive the other outputs from the committed results so they stay consistent if a retry reads different state.
        results = self.results.read_commits([batch_id])
        events = frames.result_frames(
            results.withColumn("arrived_ms", col("ts_millis"))
        )
        events = events.unionByName(frames.impression_frames(to_impressions(results)))
        run_concurrently(
            self.spark,
            lambda: self.responses.write(results, batch_id),
            lambda: self.frames.write(
                events.sortWithinPartitions(*frames.SHARD_SORT_COLUMNS), batch_id
            ),
        )
        if self._send:
            self._send(to_kafka_records(self.frames.read_commits([batch_id])))

    def summary(self) -> DataFrame:
        """Return the HTTP status, response and frames for each request body."""
        payloads = (
            self.frames.read()
            .groupBy("record_id", "msg_key")
            .agg(
                expr(
                    "max(if(topic = 'auction_results', payload, NULL)) AS result_frame"
                ),
                expr(
                    "max(if(topic = 'impressions', payload, NULL)) AS impression_frame"
                ),
            )
        )
        return (
            self.results.read()
            .selectExpr(
                "record_id",
                "200 AS http_status",
                "nbr",
                "winner_price AS price",
                "response",
            )
            .join(payloads, "record_id", "left")
            .unionByName(
                self.rejects.read().selectExpr("record_id", "400 AS http_status"),
                allowMissingColumns=True,
            )
        )

    def _answer(self, slots: DataFrame) -> DataFrame:
        state = self._read_state()
        versioned_slots, versions = self._catalog.assign_versions(slots)

        def run_auctions(version: int) -> DataFrame:
            snapshot = self._catalog.read([version]).drop("inventory_version")
            offers = get_snapshot_offers(snapshot)
            caps = snapshot.selectExpr("campaign_id AS id", "frequency_cap")
            enriched_slots = with_state(
                versioned_slots.filter(col("inventory_version") == version), state, caps
            )
            return with_responses(
                Auction(offers, self._stages, self._draw).run_for_events(
                    enriched_slots
                ),
                offers,
            )

        return reduce(DataFrame.unionByName, map(run_auctions, versions))
