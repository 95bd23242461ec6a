"""Trace structure analysis. Traces may be large, deeply nested or incomplete."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from bidloom.functions.clock import floor_to
from bidloom.plans.records import deduplicate_spans
from bidloom.plans.running import (
    with_running_aggregates,
    with_global_running_aggregates,
)
from bidloom.plans.skew import lookup_join
from bidloom.sources.scratch import materialize

_SPAN_KEYS = ["trace_id", "span_id"]
_ROWS_PER_BLOCK = 1 << 16


def compute_self_times(spans: DataFrame) -> DataFrame:
    """Compute total time and self time (time not covered by any child span) per service and step."""
    span_cols = [*_SPAN_KEYS, "service", "span_name"]
    duration = expr("greatest(duration_us, 0) AS length")
    spans = deduplicate_spans(
        spans, "parent_span_id", "service", "span_name", "start_us", duration
    )
    children = spans.filter("parent_span_id <> span_id").selectExpr(
        "trace_id",
        "parent_span_id AS span_id",
        "span_id AS child",
        "start_us AS opens",
        "start_us + length AS closes",
    )
    clipped = (
        lookup_join(children, spans, _SPAN_KEYS, "inner", spread_by="child")
        .groupBy(*span_cols, expr("greatest(opens, start_us) AS opens"))
        .agg(expr("max(least(closes, start_us + length)) AS closes"))
    )
    block = floor_to(col("opens"), _ROWS_PER_BLOCK)
    child_coverage = with_running_aggregates(
        clipped, _SPAN_KEYS, ["opens"], block, reached=(F.max, col("closes"))
    ).selectExpr(
        *span_cols,
        "0 AS length",
        "greatest(closes - greatest(opens, reached), 0) AS covered",
    )
    return (
        spans.selectExpr(*span_cols, "length", "0 AS covered")
        .unionByName(child_coverage)
        .groupBy(*span_cols)
        .agg(F.sum("length").alias("length"), expr("sum(length - covered) AS own"))
        .groupBy("service", "span_name")
        .agg(
            count("*").alias("spans"),
            F.sum("length").alias("total_us"),
            F.sum("own").alias("self_us"),
            F.max("own").alias("max_self_us"),
        )
    )


def _extend_ancestor_paths(unresolved: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Prefix each path with the path of its next ancestor, ``above``. A missing ancestor yields a null path."""
    ancestors = known_paths.selectExpr(
        "trace_id",
        "span_id AS above",
        "struct(above, depth, span_path, top_start_us) AS upper",
    )
    return lookup_join(
        unresolved, ancestors, ["trace_id", "above"], spread_by="span_id"
    ).selectExpr(
        *_SPAN_KEYS,
        "start_us",
        "upper.above",
        "upper.depth + 1 + depth AS depth",
        "upper.span_path || '/' || span_path AS span_path",
        "upper.top_start_us",
    )


def resolve_span_paths(spans: DataFrame) -> DataFrame:
    """Resolve each span's depth, path and time offset from its root span.

    ``rooted`` is false if the span's ancestry has a missing span or a cycle. Path lengths double on each iteration
    (pointer jumping). Once an iteration resolves no new spans to a root, none of the remaining spans has one.
    """
    initial_paths = deduplicate_spans(
        spans, "start_us", "parent_span_id", "span_name"
    ).selectExpr(
        *_SPAN_KEYS,
        "start_us",
        "parent_span_id AS above",
        "0 AS depth",
        "span_name AS span_path",
        "start_us AS top_start_us",
    )
    iterations = [materialize(initial_paths, "chains")]
    while True:
        unresolved = iterations[-1].filter("above IS NOT NULL")
        resolved = reduce(DataFrame.unionByName, iterations).filter("above IS NULL")
        progress = Observation()
        extended_paths = _extend_ancestor_paths(
            unresolved, resolved.unionByName(unresolved)
        ).observe(
            progress,
            expr(
                "count(above) > 0 AND count_if(above IS NULL AND depth IS NOT NULL) > 0 AS continues"
            ),
        )
        iterations.append(materialize(extended_paths, "chains"))
        if not progress.get.get("continues"):
            break
    return (
        resolved.unionByName(iterations[-1])
        .withColumn("rooted", expr("above IS NULL AND depth IS NOT NULL"))
        .selectExpr(
            *_SPAN_KEYS,
            "rooted",
            "if(rooted, depth, NULL) AS depth",
            "if(rooted, span_path, NULL) AS span_path",
            "if(rooted, start_us - top_start_us, NULL) AS offset_us",
        )
    )


def detect_outages(spans: DataFrame, min_failures: int = 5) -> DataFrame:
    """Find runs of consecutive failed lookup calls across all servers, numbered chronologically."""
    calls = deduplicate_spans(
        spans.filter("span_name = 'lookup.client'"), "start_us", "outcome"
    ).withColumn("failed", expr("coalesce(outcome IN ('timeout', 'error'), false)"))
    # Gaps and islands: a run's failures and the success that ends it share the same count of preceding successes.
    runs = with_global_running_aggregates(
        calls, ["start_us", *_SPAN_KEYS], successes=(F.sum, expr("int(NOT failed)"))
    )
    outages = (
        runs.fillna({"successes": 0})
        .groupBy("successes")
        .agg(
            expr("min(if(failed, start_us, NULL)) AS first_start_us"),
            expr("max(if(failed, start_us, NULL)) AS last_start_us"),
            expr("count_if(outcome = 'timeout') AS timeouts"),
            expr("count_if(outcome = 'error') AS errors"),
            expr("min(if(failed, NULL, start_us)) AS recovered_us"),
        )
        .filter(col("timeouts") + col("errors") >= min_failures)
    )
    block = floor_to(col("successes"), _ROWS_PER_BLOCK << 4)
    return (
        with_running_aggregates(
            outages, [], ["successes"], block, earlier=(F.sum, lit(1))
        )
        .selectExpr("coalesce(earlier, 0) + 1 AS episode_no", *outages.columns)
        .drop("successes")
    )
