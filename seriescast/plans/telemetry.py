"""Queries that compute monitoring metrics from the service's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriescast.jobs import reporting
from seriescast.operators import telemetry
from seriescast.sources.readers import load
from seriescast.sources.scratch import new_scratch_path


def export_client_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the usage counter and seven gauges per replica and client."""
    return reporting.export_client_metrics(
        load(spark, data_dir, "request_log"), new_scratch_path(spark, "metrics")
    )


def fleet_usage_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each client's calls, failures and traffic share across all replicas."""
    return telemetry.fleet_usage(load(spark, data_dir, "request_log"))


def request_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each call's runtime, time per input value and network I/O metrics."""
    return telemetry.compute_call_timings(load(spark, data_dir, "request_log"))


def http_request_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request counts, body sizes and latency histograms by replica, route, method and status class."""
    return telemetry.route_stats(load(spark, data_dir, "request_log"))


def scraped_usage_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate scraping each client's usage counter and runtime gauge at ten-second intervals."""
    return telemetry.simulate_scrapes(load(spark, data_dir, "request_log"))


def network_counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly network traffic per replica, accounting for counter resets."""
    return telemetry.network_rates(load(spark, data_dir, "request_log"))


def replica_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly traffic share, CPU usage, memory usage and peak concurrency per replica."""
    return telemetry.replica_load(load(spark, data_dir, "request_log"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 latency per replica and route."""
    return telemetry.latency_quantiles(
        load(spark, data_dir, "request_log"), {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    )


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct client counts, which determine metric cardinality."""
    return telemetry.estimate_distinct_clients(load(spark, data_dir, "request_log"))


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: clients that each account for at least 1% of forecast calls."""
    return telemetry.find_heavy_clients(load(spark, data_dir, "request_log"))
