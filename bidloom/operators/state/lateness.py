"""Row-level detection of impressions that arrive after their window has closed.

A window closes on the first arrival, from any user, whose event time is at least the window end plus
the allowed lateness. That arrival is found once per window by aggregation, which avoids sorting the log
by arrival order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
)

from bidloom.functions.clock import DAY_MS, HOUR_MS, floor_to
from bidloom.operators.state.counters import USER_CAMPAIGN_KEYS, assign_windows
from bidloom.plans.records import deduplicate_records
from bidloom.plans.running import with_running_aggregates
from bidloom.plans.skew import lookup_join
from bidloom.policy import DEFAULT_POLICY, StatePolicy
from bidloom.sources.scratch import materialize

ALLOWED_LATENESS_MS = (0, 2_000, 4_000, 10_000, 60_000, 3_600_000)

_ARRIVAL_ORDER = "struct(arrived_ms, record_id)"


def _find_closing_arrivals(
    impressions: DataFrame, policy: StatePolicy, thresholds: dict[str, int]
) -> DataFrame:
    """Per window and allowance, the arrival that closes the window; null while it is open."""
    bucket_ms = math.gcd(policy.window_ms, *thresholds.values())
    first_arrivals = impressions.groupBy(
        floor_to(col("ts_millis"), bucket_ms).alias("time")
    ).agg(expr(f"min({_ARRIVAL_ORDER}) AS arrival"))
    # An arrival closes all windows before the one containing its event time minus the threshold.
    # Always include shift 0 so that every window with an impression gets a row.
    shifted = first_arrivals.withColumn(
        "shift", explode(lit(sorted({0, *thresholds.values()})))
    )
    per_window = shifted.groupBy(
        policy.window_end(expr("time - shift")).alias("window_end_ms")
    ).agg(
        *(
            expr(f"min(if(shift = {shift}, arrival, NULL)) AS first_{name}")
            for name, shift in thresholds.items()
        )
    )
    descending_key = -col("window_end_ms")
    aggregates = {name: (F.min, col(f"first_{name}")) for name in thresholds}
    closing_arrivals = with_running_aggregates(
        per_window, [], [descending_key], floor_to(descending_key, DAY_MS), **aggregates
    )
    return closing_arrivals.select("window_end_ms", *thresholds)


def _with_closing_arrivals(
    impressions: DataFrame, policy: StatePolicy, thresholds: dict[str, int]
) -> DataFrame:
    closing_arrivals = materialize(
        _find_closing_arrivals(impressions, policy, thresholds), "window-closings"
    )
    return lookup_join(
        assign_windows(impressions, policy), closing_arrivals, ["window_end_ms"]
    )


def mark_late(
    impressions: DataFrame, policy: StatePolicy = DEFAULT_POLICY, **thresholds: int
) -> DataFrame:
    """Add ``window_end_ms`` and, per ``name=threshold_ms``, a flag for rows that arrived after their window closed."""
    return _with_closing_arrivals(impressions, policy, thresholds).withColumns(
        {
            name: expr(f"coalesce({_ARRIVAL_ORDER} > {name}, false)")
            for name in thresholds
        }
    )


def compute_freshness_by_hour(
    impressions: DataFrame, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute hourly impression-to-counter latency against a target of one window plus the out-of-order tolerance.

    A window is written only when an arrival advances the watermark to its end, so low traffic delays the write.
    An impression is ``pending`` until its window fires. Accepted late impressions are counted on arrival.
    """
    with_arrivals = _with_closing_arrivals(
        impressions,
        policy,
        {"fired": policy.disorder_ms, "closed": policy.allowance_ms},
    )
    status_sql = f"CASE WHEN {_ARRIVAL_ORDER} > closed THEN 'dropped' WHEN fired IS NULL THEN 'pending' ELSE 'counted' END"
    delay = expr(
        "if(fate = 'counted', greatest(fired.arrived_ms, arrived_ms) - ts_millis, NULL) AS delay"
    )
    hour = floor_to(col("ts_millis"), HOUR_MS).alias("hour_ms")
    return (
        deduplicate_records(
            with_arrivals.withColumn("fate", expr(status_sql)), hour, "fate", delay
        )
        .groupBy("hour_ms")
        .agg(
            *(
                count_if(col("fate") == status).alias(status)
                for status in ("counted", "dropped", "pending")
            ),
            count_if(col("delay") <= policy.window_ms + policy.disorder_ms).alias(
                "within_target"
            ),
            avg("delay").alias("avg_delay_ms"),
            F.max("delay").alias("max_delay_ms"),
        )
    )


def find_late_windows(
    impressions: DataFrame, policy: StatePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the windows with late or dropped impressions.

    ``refired_total`` is what a sink would store if it added the window's full count once on time and
    again after every late impression.
    """
    flagged = mark_late(
        impressions, policy, fired=policy.disorder_ms, closed=policy.allowance_ms
    )
    return (
        deduplicate_records(
            flagged, *USER_CAMPAIGN_KEYS, "window_end_ms", "fired", "closed"
        )
        .groupBy(*USER_CAMPAIGN_KEYS, "window_end_ms")
        .agg(
            expr("count_if(NOT fired) AS on_time"),
            expr("count_if(fired AND NOT closed) AS late"),
            expr("count_if(closed) AS dropped"),
        )
        .filter("late + dropped > 0")
        .withColumn(
            "refired_total", expr("on_time * (late + 1) + late * (late + 1) div 2")
        )
    )


def count_drops_by_allowed_lateness(
    impressions: DataFrame,
    thresholds_ms: Sequence[int] = ALLOWED_LATENESS_MS,
    policy: StatePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Count the impressions that each lateness threshold would drop, and the users affected."""
    thresholds = {
        f"lost_at_{threshold_ms}": threshold_ms for threshold_ms in thresholds_ms
    }
    per_user = (
        deduplicate_records(
            mark_late(impressions, policy, **thresholds), "user_id", *thresholds
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("seen"),
            *(count_if(name).alias(name) for name in thresholds),
        )
    )
    summary_structs = [
        struct(
            lit(threshold_ms).cast("bigint").alias("allowance_ms"),
            expr("coalesce(sum(seen), 0) AS impressions"),
            expr(f"coalesce(sum({name}), 0) AS dropped"),
            expr(f"sum({name}) / sum(seen) AS dropped_share"),
            expr(f"count_if({name} > 0) AS users_affected"),
        )
        for name, threshold_ms in thresholds.items()
    ]
    return per_user.agg(array(*summary_structs).alias("lines")).select(inline("lines"))
