"""Latency statistics computed from trace span durations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    lit,
    percentile_approx,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    when,
)

from bidloom.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    floor_to,
    micros_to_millis,
    utc_date,
)
from bidloom.plans.records import deduplicate_records, deduplicate_spans
from bidloom.plans.running import with_running_aggregates
from bidloom.plans.skew import lookup_join
from bidloom.sources.scratch import materialize

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Maps a percentage of requests to the latency, in microseconds, they must finish within.
REQUEST_TARGETS_US = {50: 5_000, 95: 15_000, 99: 30_000}

HISTOGRAM_BOUNDS_MS = (1, 5, 10, 25, 50, 100, 250, 500)
LOOKUP_BUDGETS_MS = (1, 2, 4, 8, 16, 32)
DEPLOYED_BUDGET_MS = 8

_VALUES_PER_BLOCK = 1 << 16


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Compute interpolated quantiles of an integer column without holding a group's values in memory.

    Counts each distinct value, then accumulates the counts block by block. Additional ``aggregates``
    are evaluated over one row per distinct value, with its frequency in ``occurrences``.
    """
    counts = df.groupBy(struct(*keys).alias("group"), value_col).agg(
        F.count("*").alias("occurrences")
    )
    counts = materialize(counts, "value-counts")
    totals = counts.groupBy("group").agg(F.sum("occurrences").alias("total"))
    block = floor_to(col(value_col), _VALUES_PER_BLOCK)
    ranked = with_running_aggregates(
        counts, ["group"], [value_col], block, below=(F.sum, col("occurrences"))
    ).fillna({"below": 0})

    def value_at(position: Column) -> Column:
        return F.max(when(col("below") <= position, col(value_col))).cast("double")

    def interpolate_quantile(quantile: float) -> Column:
        position = (col("total") - 1) * quantile
        low = value_at(floor(position))
        high = value_at(ceil(position))
        return low + (high - low) * F.max(position - floor(position))

    return (
        lookup_join(ranked, totals, ["group"], "inner", spread_by=value_col)
        .groupBy("group")
        .agg(
            *(
                interpolate_quantile(quantile).alias(name)
                for name, quantile in quantiles.items()
            ),
            *aggregates,
        )
        .select("group.*", "*")
        .drop("group")
    )


def compute_daily_request_latency(spans: DataFrame) -> DataFrame:
    """Compute exact request latency quantiles per date and outcome, and flag whether the targets were met."""
    event_date = utc_date(micros_to_millis(col("start_us"))).alias("event_date")
    requests = deduplicate_spans(
        spans.filter("span_name = 'request'"), event_date, "outcome", "duration_us"
    )
    quantiles = {f"{name}_us": quantile for name, quantile in QUANTILES.items()}
    meets_targets_sql = " AND ".join(
        f"100 * sum(if(duration_us <= {target_us}, occurrences, 0)) >= {percent} * sum(occurrences)"
        for percent, target_us in REQUEST_TARGETS_US.items()
    )
    keys = ["event_date", "outcome"]
    aggregates = (
        F.sum("occurrences").alias("requests"),
        expr(meets_targets_sql).alias("meets_targets"),
    )
    latency_stats = compute_exact_quantiles(
        requests, keys, "duration_us", quantiles, *aggregates
    )
    return latency_stats.select(*keys, "requests", *quantiles, "meets_targets")


def _group_by_hour_and_step(spans: DataFrame) -> GroupedData:
    hour = floor_to(micros_to_millis(col("start_us")), HOUR_MS).alias("hour_ms")
    return deduplicate_spans(
        spans, hour, "span_name", "outcome", "duration_us"
    ).groupBy("hour_ms", "span_name", "outcome")


def estimate_hourly_quantiles(spans: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate quantiles per hour, step and outcome using mergeable sketches. Rank error is at most 1/accuracy."""
    estimates = percentile_approx("duration_us", list(QUANTILES.values()), accuracy)
    return _group_by_hour_and_step(spans).agg(
        F.count("*").alias("spans"),
        *(estimates[i].alias(f"{name}_us") for i, name in enumerate(QUANTILES)),
    )


def build_hourly_histograms(
    spans: DataFrame, bounds_ms: Sequence[int] = HISTOGRAM_BOUNDS_MS
) -> DataFrame:
    """Build cumulative histograms per hour, step and outcome, including empty buckets."""
    bucket_counts = {
        str(bound): count_if(col("duration_us") <= bound * 1_000) for bound in bounds_ms
    }
    bucket_counts["+Inf"] = F.count("*")
    wide_df = _group_by_hour_and_step(spans).agg(
        *(count.alias(le) for le, count in bucket_counts.items())
    )
    return wide_df.unpivot(
        ["hour_ms", "span_name", "outcome"],
        list(bucket_counts),
        "le",
        "cumulative_count",
    )


def count_timeouts_by_budget(
    spans: DataFrame,
    budgets_ms: Sequence[int] = LOOKUP_BUDGETS_MS,
    deployed_budget_ms: int = DEPLOYED_BUDGET_MS,
) -> DataFrame:
    """Count the lookups that would time out, and therefore fail open, per date and timeout budget.

    ``errors`` counts calls that fail within the budget for another reason. If a call timed out under
    ``deployed_budget_ms``, its full duration was not observed. For larger budgets, its server span's duration is used
    if it explains the timeout. Otherwise the call is ``unknown`` and contributes the full budget to the mean wait.
    """
    event_date = utc_date(micros_to_millis(col("start_us"))).alias("event_date")
    client_spans = deduplicate_spans(
        spans.filter("span_name = 'lookup.client'"),
        event_date,
        "duration_us",
        "outcome",
    )
    server_durations = (
        spans.filter("span_name = 'lookup.server'")
        .groupBy("trace_id", col("parent_span_id").alias("span_id"))
        .agg(F.max("duration_us").alias("server_us"))
    )
    classification_sql = f"""
        CASE WHEN needed_us > 1000 * budget_ms OR (timed_out AND budget_ms <= {deployed_budget_ms}) THEN 'over_budget'
             WHEN timed_out AND coalesce(server_us, 0) <= {1000 * deployed_budget_ms} THEN 'unknown'
             WHEN outcome = 'error' THEN 'errors' END
    """
    return (
        client_spans.join(server_durations, ["trace_id", "span_id"], "left")
        .withColumn("timed_out", expr("outcome <=> 'timeout'"))
        .withColumn(
            "needed_us",
            expr("if(timed_out, greatest(duration_us, server_us), duration_us)"),
        )
        .withColumn("budget_ms", explode(lit(list(budgets_ms))))
        .withColumn("fate", expr(classification_sql))
        .groupBy("event_date", "budget_ms")
        .agg(
            F.count("*").alias("lookups"),
            *(
                count_if(col("fate") == name).alias(name)
                for name in ("errors", "over_budget", "unknown")
            ),
            expr("count_if(fate = 'over_budget') / count(*) AS over_budget_share"),
            expr(
                "avg(if(fate IN ('over_budget', 'unknown'), 1000 * budget_ms, needed_us)) AS avg_wait_us"
            ),
        )
    )


def compute_latency_by_load(results: DataFrame, spans: DataFrame) -> DataFrame:
    """Aggregate traced requests by lookup state and load (auctions per minute, rounded down to a power of two)."""
    load_bands = (
        deduplicate_records(
            results, floor_to(col("ts_millis"), MINUTE_MS).alias("minute_ms")
        )
        .groupBy("minute_ms")
        .agg(expr("shiftleft(1L, length(bin(count(*))) - 1) AS load_band"))
    )
    lookup_states = (
        spans.filter("span_name = 'lookup.client'")
        .groupBy("trace_id")
        .agg(
            expr(
                "if(bool_or(outcome IN ('timeout', 'error')), 'failed', 'ok') AS lookup_state"
            )
        )
    )
    minute = floor_to(micros_to_millis(col("start_us")), MINUTE_MS).alias("minute_ms")
    requests = materialize(
        deduplicate_spans(
            spans.filter("span_name = 'request'"), minute, "outcome", "duration_us"
        )
    )
    requests = lookup_join(requests, lookup_states, ["trace_id"], spread_by="span_id")
    requests = lookup_join(requests, load_bands, ["minute_ms"], spread_by="duration_us")
    requests = materialize(
        requests.fillna({"load_band": 0, "lookup_state": "none"}).drop(
            "trace_id", "span_id"
        )
    )

    keys = ["load_band", "lookup_state"]
    counts = requests.groupBy(*keys).agg(
        F.count("*").alias("requests"),
        count_distinct("minute_ms").alias("minutes"),
        expr("count_if(outcome = 'filled') AS fills"),
        expr("count_if(outcome = 'error') AS errors"),
        *(
            expr(f"count_if(duration_us > {target_us}) AS over_{target_us // 1000}ms")
            for target_us in REQUEST_TARGETS_US.values()
        ),
    )
    return counts.join(
        compute_exact_quantiles(requests, keys, "duration_us", {"p99_us": 0.99}), keys
    )


def fit_cost_per_candidate(spans: DataFrame) -> DataFrame:
    """Fit a least-squares regression of duration on input candidate count for each step."""
    valid_spans = spans.filter(
        "candidates_in IS NOT NULL AND outcome IS DISTINCT FROM 'error'"
    )
    regression_cols = ("duration_us", "candidates_in")
    durations_vary, candidates_vary = (
        F.min(column) < F.max(column) for column in regression_cols
    )
    return (
        deduplicate_spans(valid_spans, "span_name", *regression_cols)
        .groupBy("span_name")
        .agg(
            F.count("*").alias("spans"),
            when(candidates_vary, regr_intercept(*regression_cols)).alias(
                "intercept_us"
            ),
            when(candidates_vary, regr_slope(*regression_cols)).alias(
                "us_per_candidate"
            ),
            when(candidates_vary & durations_vary, regr_r2(*regression_cols)).alias(
                "r_squared"
            ),
        )
    )
