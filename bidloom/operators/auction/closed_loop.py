"""Closed-loop auctions, where each win updates the counters and history used by later auctions.

Only the wins must be computed sequentially. Spark converts each request into a ballot (its candidates ranked by
price), and ``feedback`` replays each user's ballots to find the restrictions at each moment (a time bucket of
constant user state). All requests are then auctioned in parallel against those restrictions.

To limit skew, a task replays a bounded number of requests per user. Users above this hot-key threshold are
processed in passes: each uses a bounded lookahead to find the next moment at which a win is possible, then
replays a bounded segment from there. Requests in one moment see the same state, so a large moment is sharded
across tasks. Hot users soon have every category in their history, so most of their traffic is skipped.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    expr,
    greatest,
    lit,
    max_by,
    row_number,
    spark_partition_id,
)

from bidloom.operators.auction import feedback
from bidloom.operators.auction.core import (
    DEFAULT_SEED,
    SIZE_COLUMNS,
    Auction,
    seeded_tie_breaker,
)
from bidloom.operators.auction.enrichment import RESTRICTION_COLUMNS, apply_fail_open
from bidloom.operators.auction.rules import (
    BLOCKING,
    CAPS_AND_SEPARATION,
    FLOOR,
    STATE_FREE_STAGES,
    ZERO_CAP,
    ListRule,
)
from bidloom.operators.auction.shelves import collect_descending, render_offer_template
from bidloom.operators.state.counters import assign_windows, compute_running_counters
from bidloom.operators.state.history import MEMBER_KEYS
from bidloom.operators.state.user_state import UserState
from bidloom.plans.concurrency import run_concurrently
from bidloom.plans.sizing import repartition_before_join, repartition_if_small
from bidloom.plans.skew import lookup_join
from bidloom.plans.tasks import repartition_by_row_count
from bidloom.policy import DEFAULT_POLICY, StatePolicy
from bidloom.settings import HOT_KEY_ROWS
from bidloom.sources.scratch import materialize

WINS_SCHEMA = "user_id string, campaign_id string, category string, window_end_ms bigint, added bigint"

# Each pass has a fixed overhead, so the segment length doubles every pass, up to this multiple of the hot-key threshold.
_MAX_SEGMENT_LENGTH = 16

_BEFORE_ALL = f"{-1 << 62}L"
_NO_CAP = f"{1 << 62}L"

# Campaigns and categories are encoded as 64-bit hashes of their names.
_CAMPAIGN_CODE = "xxhash64(campaign_id)"
_CATEGORY_CODE = "xxhash64(category)"
_ENCODED_RESTRICTIONS = replace(
    CAPS_AND_SEPARATION,
    rules=(
        ZERO_CAP,
        ListRule(
            "capped", "campaign_code", "capped_campaigns", derived_as=_CAMPAIGN_CODE
        ),
        ListRule(
            "separated", "category_code", "recent_categories", derived_as=_CATEGORY_CODE
        ),
    ),
)
_CHOICE_EXPR = f"""
    struct({_CAMPAIGN_CODE} AS campaign, {_CATEGORY_CODE} AS category, coalesce(frequency_cap, {_NO_CAP}) AS cap)
"""
_OFFER_CODE_EXPR = (
    "xxhash64(creative_id, campaign_id, category, bid_price, frequency_cap)"
)
_EMPTY_CODES_EXPR = "CAST(array() AS array<bigint>)"

# Slot columns required by the stateless stages and the tie-breaker.
_REQUEST_COLUMNS = (
    "record_id",
    "request_id",
    *SIZE_COLUMNS,
    "bidfloor",
    "bcat",
    "badv",
)


def count_wins(
    impressions: DataFrame, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count impressions per user, campaign, category and window. The result follows ``WINS_SCHEMA``."""
    return (
        assign_windows(impressions, policy)
        .groupBy(*MEMBER_KEYS, "window_end_ms")
        .agg(count("*").alias("added"))
    )


def compact_wins(
    wins: DataFrame, now_ms: int, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compact ``wins`` to the fewest rows that produce the same state for requests at or after ``now_ms``."""
    window_end = col("window_end_ms")
    wins = wins.groupBy(*MEMBER_KEYS, window_end).agg(F.sum("added").alias("added"))
    is_visible = policy.visible_from(window_end) <= now_ms
    in_history = (
        window_end
        > F.max(window_end).over(Window.partitionBy("user_id")) - policy.history_ms
    )
    compacted = (
        compute_running_counters(wins.filter(is_visible), policy)
        .groupBy(*MEMBER_KEYS)
        .agg(
            F.max(window_end).alias("window_end_ms"),
            max_by("counter", window_end).alias("added"),
        )
        .withColumn("matters", in_history | (policy.expiry(window_end) >= now_ms))
    )
    return (
        compacted.filter("matters")
        .drop("matters")
        .unionByName(wins.filter(~is_visible))
    )


def _to_replay_steps(
    df: DataFrame, kind: int, moment: str, at_ms: str, choices: str, added: str = "1L"
) -> DataFrame:
    """Convert rows to replay steps. The string arguments are SQL expressions."""
    column_exprs = {
        "moment": moment,
        "kind": kind,
        "at_ms": at_ms,
        "added": added,
        "choices": choices,
    }
    return df.selectExpr(
        "user_id", *(f"{value} AS {name}" for name, value in column_exprs.items())
    )


def _ballots(df: DataFrame, choices: str = "choices") -> DataFrame:
    return _to_replay_steps(df, feedback.BALLOT, "moment", "window_end_ms", choices)


def _with_single_shard(df: DataFrame) -> DataFrame:
    return df.withColumn("shard", expr("0L"))


def _sort_steps(steps: DataFrame) -> DataFrame:
    return steps.sortWithinPartitions("user_id", "shard", "moment", "kind")


def _partition_and_sort_steps(
    steps: DataFrame, row_count: int | None = None
) -> DataFrame:
    partition_keys = ("user_id", "shard")
    return _sort_steps(
        repartition_by_row_count(steps, row_count, *partition_keys)
        if row_count
        else steps.repartition(*partition_keys)
    )


def _to_replay_input(
    steps: DataFrame, offers_expr: str = _EMPTY_CODES_EXPR, salt_expr: str = "NULL"
) -> DataFrame:
    """Project sorted steps to the replay input columns."""
    choice_exprs = (
        f"coalesce(choices.{name}, array()) AS {name}"
        for name in feedback.CHOICE_FIELDS
    )
    salted_steps = steps.withColumn("salt", expr(f"binary({salt_expr})"))
    return salted_steps.selectExpr(
        *feedback.STEP_COLUMNS, *choice_exprs, f"{offers_expr} AS offers"
    )


class ClosedLoopAuction:
    """Run closed-loop auctions over a prepared inventory. Tie-breaking is keyed by request id."""

    def __init__(
        self,
        offers: DataFrame,
        policy: StatePolicy = DEFAULT_POLICY,
        seed: int = DEFAULT_SEED,
    ) -> None:
        self.policy = policy
        tie_breaker = seeded_tie_breaker(seed, per="request_id")
        offers = offers.withColumns(
            {"choice": expr(_CHOICE_EXPR), "code": expr(_OFFER_CODE_EXPR)}
        )
        self._ranking = Auction(
            offers, STATE_FREE_STAGES, tie_breaker, carry=["choice", "code"]
        )
        self._auction = Auction(
            offers, (BLOCKING, _ENCODED_RESTRICTIONS, FLOOR), tie_breaker, spread=False
        )
        self._caps = offers.select("campaign_id", "frequency_cap").distinct()
        self._task_rows = HOT_KEY_ROWS.of(offers.sparkSession)

        # If the inventory is already broadcast, broadcast it to the replay too so that ballots only need offer codes.
        self._coded = (
            self._ranking.shelves.broadcast and not self._ranking.shelves.paged
        )
        # The tie-breaker hashes the request's salt concatenated with the offer's suffix.
        self._salt = f"concat_ws('|', '{seed:d}', string(request_id))"
        suffix_expr = "concat_ws('|', '', creative_id)"
        offer_rows = (
            offers.selectExpr("code", "bid_price", suffix_expr, "choice").collect()
            if self._coded
            else []
        )
        offers_by_code = {
            code: (price, suffix.encode(), *choice)
            for code, price, suffix, choice in offer_rows
        }
        broadcast_offers = offers.sparkSession.sparkContext.broadcast(offers_by_code)
        self._walk = feedback.AuctionReplay(
            policy.disorder_ms,
            policy.cap_window_ms,
            policy.history_ms,
            broadcast_offers,
        )

    def run(
        self,
        slots: DataFrame,
        earlier: DataFrame | None = None,
        stored: UserState | None = None,
    ) -> DataFrame:
        """Return the auction decision for each slot.

        State is initialized from ``stored``, whose counters have ``expires_ms`` and whose history has ``score_ms``.
        The ``earlier`` wins (``WINS_SCHEMA``) and the wins from these slots are applied as they become visible.
        """
        windowed_slots = self._with_moments(assign_windows(slots, self.policy), stored)
        wins = self._unconditional_wins(windowed_slots.filter("fail_open"))
        known_steps = self._given(
            wins if earlier is None else wins.unionByName(earlier), stored
        )

        enforced_slots = windowed_slots.filter("NOT fail_open")
        user_counts = materialize(enforced_slots.groupBy("user_id").count(), "users")
        total_rows, max_user_rows = user_counts.agg(
            F.sum("count"), F.max("count")
        ).first()
        known_steps = known_steps.join(user_counts, "user_id", "left_semi")
        hot_users = user_counts.filter(col("count") > self._task_rows).select("user_id")
        if (max_user_rows or 0) > self._task_rows:
            hot_users = materialize(hot_users, "heavy-users")
            known_steps = materialize(known_steps, "given")
            hot_slots = lookup_join(enforced_slots, hot_users, ["user_id"], "left_semi")
            known_steps = known_steps.unionByName(
                self._settle_in_passes(
                    hot_slots, known_steps.join(hot_users, "user_id", "left_semi")
                )
            )
            enforced_slots = lookup_join(
                enforced_slots, hot_users, ["user_id"], "left_anti"
            )

        steps = self._with_ballots(
            _with_single_shard(known_steps),
            _with_single_shard(enforced_slots),
            total_rows,
        )
        restrictions = materialize(
            steps.mapInArrow(self._walk.restrictions, feedback.RESTRICTIONS_SCHEMA),
            "restrictions",
        )
        enriched_slots = lookup_join(
            repartition_before_join(windowed_slots, restrictions, "record_id"),
            restrictions,
            ["user_id", "moment"],
        )
        return self._auction.run(apply_fail_open(enriched_slots, RESTRICTION_COLUMNS))

    def _with_moments(self, slots: DataFrame, stored: UserState | None) -> DataFrame:
        """Add the ``moment`` column. A stored counter can expire at any time, which starts a new moment for its user."""
        moment = self.policy.moment(col("ts_millis"))
        if stored is None:
            return slots.withColumn("moment", moment)
        expired_at = col("expires_ms") + 1
        start_ms, end_ms = slots.agg(F.min(moment), F.max("ts_millis")).first()
        unaligned_counters = stored.counters.filter(
            expired_at.between(start_ms, end_ms)
            & (self.policy.moment(expired_at) != expired_at)
        )
        expirations = materialize(
            unaligned_counters.groupBy("user_id").agg(
                collect_set(expired_at).alias("lapses")
            ),
            "lapses",
        )
        if expirations.isEmpty():
            return slots.withColumn("moment", moment)
        moment = greatest(
            moment, expr("array_max(filter(lapses, lapse -> lapse <= ts_millis))")
        )
        return materialize(
            lookup_join(slots, expirations, ["user_id"])
            .withColumn("moment", moment)
            .drop("lapses")
        )

    def _given(self, wins: DataFrame, stored: UserState | None) -> DataFrame:
        """Build the steps that don't depend on the replay: known wins and stored state."""

        def with_caps(df: DataFrame) -> DataFrame:
            return lookup_join(df, self._caps, ["campaign_id"], spread_by="user_id")

        choice = f"array({_CHOICE_EXPR})"
        steps = self._known_wins(with_caps(wins), "window_end_ms", choice)
        if stored is None:
            return steps
        counters = with_caps(stored.counters).withColumn("category", lit(""))
        history = stored.history.withColumn("frequency_cap", lit(0))
        counters = _to_replay_steps(
            counters,
            feedback.STORED_COUNTER,
            _BEFORE_ALL,
            "expires_ms",
            choice,
            "counter",
        )
        history = _to_replay_steps(
            history, feedback.STORED_WIN, _BEFORE_ALL, "score_ms", choice
        )
        return steps.unionByName(counters).unionByName(history)

    def _known_wins(self, wins: DataFrame, window_end: str, choice: str) -> DataFrame:
        return _to_replay_steps(
            wins,
            feedback.KNOWN_WIN,
            f"{window_end} - {self.policy.window_ms}",
            window_end,
            choice,
            "added",
        )

    def _with_ballots(
        self, known_steps: DataFrame, slots: DataFrame, row_count: int | None = None
    ) -> DataFrame:
        """Build the replay input from ``known_steps`` and one ballot per slot. Both inputs need a ``shard`` column."""
        ballot_exprs = (
            f"{feedback.BALLOT} AS kind",
            "window_end_ms AS at_ms",
            "1L AS added",
        )
        requests = slots.selectExpr(
            "user_id", "shard", "moment", *ballot_exprs, *_REQUEST_COLUMNS
        )
        if not self._coded:
            return _to_replay_input(
                _partition_and_sort_steps(
                    known_steps.unionByName(
                        self._with_choices(requests), allowMissingColumns=True
                    )
                )
            )
        # A ballot is larger than its slot, so populate it after the shuffle and sort.
        sorted_steps = _partition_and_sort_steps(
            known_steps.unionByName(requests, allowMissingColumns=True), row_count
        )
        # The no-op filter stops Spark from eliminating the sort below the join. The final sort is then free.
        steps = _sort_steps(
            self._ranking.screen_in_place(
                sorted_steps.filter(spark_partition_id() >= 0)
            )
        )
        offers_expr = (
            f"coalesce(transform({FLOOR.survivors}, at -> offer_code[at]), array())"
        )
        return _to_replay_input(
            steps, offers_expr, f"if(choices IS NULL, {self._salt}, NULL)"
        )

    def _with_choices(self, slots: DataFrame) -> DataFrame:
        """Add ``choices``, the campaigns that pass the stateless stages, ranked by bid price and tie-breaker."""
        ranking_expr = render_offer_template(
            f"struct({{bid_price}}, {self._ranking.draw}, {{choice}} AS choice)"
        )
        return self._ranking.summarize(
            slots,
            ranked=collect_descending(
                f"transform({FLOOR.survivors}, at -> {ranking_expr})"
            ),
        ).selectExpr(*slots.columns, "ranked.choice AS choices")

    def _unconditional_wins(self, slots: DataFrame) -> DataFrame:
        winner_cols = [
            col(f"winner_{name}").alias(name) for name in ("campaign_id", "category")
        ]
        grouped_results = self._ranking.run(slots).groupBy(
            "user_id", *winner_cols, "window_end_ms"
        )
        return grouped_results.agg(count("winner_price").alias("added")).filter(
            "added > 0"
        )

    def _settle_in_passes(
        self, slots: DataFrame, initial_steps: DataFrame
    ) -> DataFrame:
        """Iteratively reduce hot users' slots to equivalent replay steps: their wins and one empty ballot per moment."""
        slots = materialize(
            slots.select(
                "user_id", "ts_millis", "moment", "window_end_ms", *_REQUEST_COLUMNS
            ),
            "heavy-slots",
        )
        moments, initial_steps = run_concurrently(
            slots.sparkSession,
            partial(materialize, self._moments(slots), "moments"),
            partial(materialize, initial_steps, "heavy-given"),
        )
        win_steps = initial_steps.limit(0)
        max_task_rows = self._task_rows
        lookahead = moments.filter(f"place <= {max_task_rows}")
        while True:
            known_steps = initial_steps.unionByName(win_steps)
            segments = materialize(
                self._next_stretches(lookahead, known_steps, max_task_rows), "stretches"
            )
            n_users, first_moment, last_moment = segments.agg(
                count("*"), F.min("first"), F.max("last")
            ).first()
            if not n_users:
                return win_steps.unionByName(_ballots(moments, "slice(choices, 1, 0)"))
            if first_moment is not None:
                # The time filter is pushed down to the scan, so each pass reads only the log range it processes.
                slots_in_range = slots.filter(
                    col("ts_millis").between(
                        first_moment, last_moment + self.policy.window_ms
                    )
                )
                win_steps = materialize(
                    win_steps.unionByName(
                        self._wins_in_stretches(
                            slots_in_range, segments.dropna(), known_steps
                        )
                    ),
                    "wins",
                )
            max_task_rows = min(
                2 * max_task_rows, _MAX_SEGMENT_LENGTH * self._task_rows
            )
            lookahead = moments.join(segments.select("user_id", "done"), "user_id")
            lookahead = lookahead.filter(
                f"place - done BETWEEN 1 AND {max_task_rows}"
            ).drop("done")

    def _moments(self, slots: DataFrame) -> DataFrame:
        """Merge all choices into one ballot per user and moment. It wins if and only if an original ballot does."""
        group_keys = ["user_id", "moment", "window_end_ms"]
        choices_expr = f"transform({FLOOR.survivors}, at -> offer_choice[at])"
        return (
            self._ranking.screen(slots)
            .selectExpr(
                *group_keys, f"posexplode_outer({choices_expr}) AS (rank, choice)"
            )
            .groupBy(*group_keys)
            .agg(
                collect_set("choice").alias("choices"),
                expr("count_if(rank = 0) AS ballots"),
            )
            .withColumn(
                "place",
                row_number().over(Window.partitionBy("user_id").orderBy("moment")),
            )
        )

    def _next_stretches(
        self, lookahead: DataFrame, known_steps: DataFrame, max_task_rows: int
    ) -> DataFrame:
        """Return each user's next segment: the ``first`` moment with a possible win (or null), its end and shard count."""
        steps = _to_replay_input(
            _partition_and_sort_steps(
                _with_single_shard(known_steps.unionByName(_ballots(lookahead)))
            )
        )
        possible_wins = steps.mapInArrow(self._walk.wins, feedback.WINS)
        return (
            lookahead.join(
                possible_wins.groupBy("user_id").agg(F.min("moment").alias("first")),
                "user_id",
                "left",
            )
            .filter("first IS NULL OR moment >= first")
            .withColumn(
                "load",
                F.sum("ballots").over(Window.partitionBy("user_id").orderBy("moment")),
            )
            .filter(f"first IS NULL OR moment = first OR load <= {max_task_rows}")
            .groupBy("user_id", "first")
            .agg(
                F.max("moment").alias("last"),
                F.max("place").alias("done"),
                ceil(F.max("load") / max_task_rows).alias("shards"),
            )
        )

    def _wins_in_stretches(
        self, slots: DataFrame, segments: DataFrame, known_steps: DataFrame
    ) -> DataFrame:
        """Compute each segment's wins. Large moments are sharded, with the user's known steps replicated to each shard."""
        segment_slots = lookup_join(slots, segments, ["user_id"], "inner").filter(
            "moment BETWEEN first AND last"
        )
        known_steps = lookup_join(
            known_steps, segments, ["user_id"], "inner", spread_by="choices"
        )
        steps = self._with_ballots(
            known_steps.withColumn("shard", expr("explode(sequence(0L, shards - 1))")),
            segment_slots.withColumn(
                "shard", expr("pmod(xxhash64(record_id), shards)")
            ),
        )
        wins = steps.mapInArrow(self._walk.wins, feedback.WINS)
        wins_per_window = wins.groupBy("user_id", "at_ms", *feedback.CHOICE_FIELDS).agg(
            F.sum("added").alias("added")
        )
        return self._known_wins(
            wins_per_window,
            "at_ms",
            f"array(struct({', '.join(feedback.CHOICE_FIELDS)}))",
        )
