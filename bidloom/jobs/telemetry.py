"""Dashboards and diagnostics from scraped metrics and traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidloom.operators.telemetry import latency, panels, series, traces
from bidloom.sources.inputs import read_table, read_tables


def dashboard_latency_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each timer's p50, p95 and p99 from its histogram buckets at five-second intervals.

    Each point aggregates the trailing minute across all servers.
    """
    return panels.compute_latency_series(read_table(spark, data_dir, "metric_samples"))


def dashboard_funnel_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of candidates remaining after each stage, per server at five-second intervals."""
    return panels.compute_funnel_series(read_table(spark, data_dir, "metric_samples"))


def dashboard_heap_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each service's heap usage to five-second intervals, aligning servers scraped at different times."""
    return panels.compute_heap_series(read_table(spark, data_dir, "metric_samples"))


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the increase and per-second rate over the trailing minute for each counter sample.

    A decrease is treated as a counter reset, so rates don't go negative after a server restart.
    """
    return series.compute_counter_rates(read_table(spark, data_dir, "metric_samples"))


def snapshot_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, age and reload count of each server's inventory snapshot.

    A server with a stale snapshot may still serve deactivated campaigns.
    """
    return series.compute_snapshot_health(read_table(spark, data_dir, "metric_samples"))


def request_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily p50, p95 and p99 request latency per outcome, and whether the targets were met."""
    return latency.compute_daily_request_latency(
        read_table(spark, data_dir, "trace_spans")
    )


def approx_span_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly p50, p95 and p99 latency per span type, using sketches cheap enough to cover every type."""
    return latency.estimate_hourly_quantiles(read_table(spark, data_dir, "trace_spans"))


def latency_histogram_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket span durations into cumulative histograms per hour, step and outcome.

    Unlike quantiles, histograms can be merged later over any range of hours.
    """
    return latency.build_hourly_histograms(read_table(spark, data_dir, "trace_spans"))


def stage_cost_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of each step's duration on its candidate count.

    The slope measures how much a step slows down as the inventory grows.
    """
    return latency.fit_cost_per_candidate(read_table(spark, data_dir, "trace_spans"))


def span_self_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each step's total time and self time, which excludes time spent waiting for child spans.

    The steps with the highest self time are the best optimization targets.
    """
    return traces.compute_self_times(read_table(spark, data_dir, "trace_spans"))


def trace_tree_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each span's depth, path and start offset relative to the root of its trace.

    Spans with a missing ancestor are flagged so that they don't distort aggregations by path.
    """
    return traces.resolve_span_paths(read_table(spark, data_dir, "trace_spans"))


def lookup_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List outages of five or more consecutive lookup failures, with their end times."""
    return traces.detect_outages(read_table(spark, data_dir, "trace_spans"))


def lookup_budget_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily lookup timeout counts and mean wait time under simulated budgets of 1 to 32 ms.

    A tighter budget reduces bid latency but lets more auctions run without caps. Calls that timed out
    under the deployed 8 ms budget count as unknown at larger budgets, unless their server span
    determines the outcome.
    """
    return latency.count_timeouts_by_budget(read_table(spark, data_dir, "trace_spans"))


def load_capacity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how errors, fills and slow requests change as auctions per minute double, and when lookups fail.

    The load bucket in which tail latency exceeds its targets indicates server capacity.
    """
    return latency.compute_latency_by_load(
        *read_tables(spark, data_dir, "auction_results", "trace_spans")
    )
