"""Monitoring metrics for the forecast service, computed from its request log.

The log may contain duplicate rows for a call. Each report selects only the columns it needs before deduplicating, to
keep the shuffle small.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriescast.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    floor_time,
    next_tick,
    seconds_between,
    total_seconds,
    utc_date,
)
from seriescast.functions.values import finite
from seriescast.operators.ordered import BlockAggregate, OrderedSeries

SCRAPE_SECONDS = 10
#: Upper bounds of the latency histogram's cumulative buckets, in seconds.
LATENCY_BUCKETS = {"le_100ms": 0.1, "le_500ms": 0.5, "le_1s": 1.0}
CLIENT_KEYS = ["instance", "client_ip"]

# The relative rank error of the quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Distinct clients are sketched in 16 disjoint buckets of 2**10 hashes, which gives a standard error below 1%.
_SKETCH_PARTS = 16
_LG_PART_SIZE = 10
_LG_SKETCH_SIZE = 14


def compute_call_timings(log: DataFrame) -> DataFrame:
    """Compute the runtime, time per input value and network metrics of each call."""
    calls = _distinct_calls(
        log, "start_ts", "end_ts", "n_values", "bytes_sent", "bytes_recv"
    )
    return calls.select(
        "call_id", *(metric.alias(name) for name, metric in _timing_columns().items())
    )


def filter_counted_calls(log: DataFrame) -> DataFrame:
    """Return the log rows that increment the usage counter, with only the columns ``client_metrics`` needs."""
    metric_cols = [
        "status",
        "start_ts",
        "end_ts",
        "n_values",
        "cpu_pct",
        "mem_pct",
        "bytes_sent",
        "bytes_recv",
    ]
    return log.where(_is_counted()).select("call_id", *CLIENT_KEYS, *metric_cols)


def client_metrics(calls: DataFrame) -> DataFrame:
    """Compute the usage counter and seven gauges per replica and client.

    Expects the deduplicated output of ``filter_counted_calls``, batch or streaming. All gauges come from the client's
    latest successful call.
    """
    timings = _timing_columns()
    gauges = {
        "api_runtime_gauge": timings["runtime_s"],
        "api_tl_time_gauge": timings["seconds_per_value"],
        "processing_time_gauge": timings["micros_per_value"],
        "cpu_utilization_gauge": F.col("cpu_pct"),
        "memory_utilization_gauge": F.col("mem_pct"),
        "network_io_bytes_gauge": timings["network_bytes"],
        "network_io_bytes_rate_gauge": timings["network_bytes_per_s"],
    }
    latest = _latest_success(*(gauge.alias(name) for name, gauge in gauges.items()))
    return calls.groupBy(*CLIENT_KEYS).agg(
        F.count("*").alias("api_usage_counter"),
        *(latest[name].alias(name) for name in gauges),
    )


def filter_completed_calls(log: DataFrame) -> DataFrame:
    """Return log rows with a client IP and an end time, with only the columns ``aggregate_metric_windows`` needs."""
    completed_df = log.where(
        F.col("client_ip").isNotNull() & F.col("end_ts").isNotNull()
    )
    return completed_df.select(
        "call_id", *CLIENT_KEYS, "status", "start_ts", "end_ts", "n_values"
    )


def aggregate_metric_windows(
    calls: DataFrame, seconds: int = SCRAPE_SECONDS
) -> DataFrame:
    """Aggregate call counts and runtimes per tumbling window, replica and client.

    Expects the deduplicated output of ``filter_completed_calls``, batch or streaming.
    """
    windows = calls.groupBy(F.window("end_ts", f"{seconds} seconds"), *CLIENT_KEYS).agg(
        *_call_counts(),
        F.avg(_runtime_seconds()).alias("mean_runtime"),
        F.max(_runtime_seconds()).alias("max_runtime"),
    )
    return windows.select(F.col("window.start").alias("window_start"), "*").drop(
        "window"
    )


def fleet_usage(log: DataFrame) -> DataFrame:
    """Summarize each client's calls, failures and share of counted calls across all replicas."""
    calls = _distinct_calls(
        log.where(F.col("client_ip").isNotNull()),
        *CLIENT_KEYS,
        "status",
        "start_ts",
        "n_values",
    )
    clients = calls.groupBy("client_ip").agg(
        *_call_counts(),
        F.count_distinct("instance").alias("n_instances"),
        F.max("start_ts").alias("last_call_at"),
    )
    share = F.try_divide("n_counted", clients.agg(F.sum("n_counted")).scalar()).alias(
        "usage_share"
    )
    return clients.select(
        "client_ip",
        "n_calls",
        "n_counted",
        "n_failed",
        "n_instances",
        share,
        "last_call_at",
    )


def find_heavy_clients(log: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the clients that account for at least ``min_percent`` of the counted calls.

    The counts are exact: after deduplication, a sketch would save very little work.
    """
    counts = (
        _distinct_calls(log.where(_is_counted()), "client_ip")
        .groupBy("client_ip")
        .agg(F.count("*").alias("est_calls"))
    )
    counts = counts.withColumn("total_calls", counts.agg(F.sum("est_calls")).scalar())
    return counts.where(F.col("est_calls") * 100 >= F.col("total_calls") * min_percent)


def route_stats(log: DataFrame) -> DataFrame:
    """Compute call counts, body sizes and a latency histogram per replica, route, method and status class."""
    responses = log.where(
        F.col("end_ts").isNotNull() & F.col("status").between(100, 599)
    )
    status_class = F.concat(
        F.substring(F.col("status").cast("string"), 1, 1), F.lit("xx")
    ).alias("status_class")
    size_cols = ["request_bytes", "response_bytes"]
    calls = _distinct_calls(
        responses,
        "instance",
        _route(),
        "method",
        status_class,
        "start_ts",
        "end_ts",
        *size_cols,
    )
    return calls.groupBy("instance", "handler", "method", "status_class").agg(
        F.count("*").alias("n_calls"),
        *(
            F.coalesce(F.sum(size_col), F.lit(0)).alias(size_col)
            for size_col in size_cols
        ),
        total_seconds("start_ts", "end_ts").alias("runtime_sum"),
        *(
            F.count_if(_runtime_seconds() <= seconds).alias(name)
            for name, seconds in LATENCY_BUCKETS.items()
        ),
    )


def latency_quantiles(log: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Estimate runtime quantiles per replica and route, using sketches that can be merged across tasks."""
    calls = _distinct_calls(
        log.where(F.col("end_ts").isNotNull()),
        "instance",
        _route(),
        _runtime_seconds().alias("runtime"),
    )
    estimates = F.percentile_approx(
        "runtime", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return calls.groupBy("instance", "handler").agg(
        F.count("*").alias("n_calls"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def estimate_distinct_clients(log: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative number of distinct clients per UTC day.

    Theta sketches retain the smallest hashes, so neither duplicates nor row order affect the estimates.
    """
    # Hash first so that an empty address is counted; the sketch ignores empty strings.
    client_hash = F.xxhash64("client_ip")
    bucket_sketches = (
        log.where(F.col("client_ip").isNotNull())
        .groupBy(
            utc_date("start_ts").alias("call_date"),
            F.pmod(client_hash, F.lit(_SKETCH_PARTS)),
        )
        .agg(F.theta_sketch_agg(client_hash, _LG_PART_SIZE).alias("sketch"))
    )
    sketch_union = F.theta_union_agg("sketch", _LG_SKETCH_SIZE)
    daily_sketches = bucket_sketches.groupBy("call_date").agg(
        sketch_union.alias("sketch")
    )
    # This unpartitioned window holds only one sketch per day, regardless of log size.
    cumulative_window = Window.orderBy("call_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily_sketches.select(
        "call_date",
        F.theta_sketch_estimate("sketch").alias("daily_clients"),
        F.theta_sketch_estimate(sketch_union.over(cumulative_window)).alias(
            "clients_so_far"
        ),
    )


def simulate_scrapes(log: DataFrame, seconds: int = SCRAPE_SECONDS) -> DataFrame:
    """Reconstruct the usage counter and runtime gauge at each scrape that follows new calls."""
    calls = _distinct_calls(
        log.where(_is_counted() & F.col("end_ts").isNotNull()),
        *CLIENT_KEYS,
        "status",
        "start_ts",
        "end_ts",
    )
    scrapes = calls.groupBy(
        *CLIENT_KEYS, next_tick("end_ts", seconds).alias("scrape_ts")
    ).agg(
        F.count("*").alias("n_new"),
        _latest_success(_runtime_seconds().alias("runtime"))["runtime"].alias(
            "runtime"
        ),
    )
    # With one row per scrape, window partition size is bounded by elapsed time, regardless of call volume.
    cumulative_window = (
        Window.partitionBy(*CLIENT_KEYS)
        .orderBy("scrape_ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return scrapes.select(
        *CLIENT_KEYS,
        "scrape_ts",
        "n_new",
        F.sum("n_new").over(cumulative_window).alias("api_usage_counter"),
        F.last("runtime", ignorenulls=True)
        .over(cumulative_window)
        .alias("api_runtime_gauge"),
    )


def network_rates(log: DataFrame) -> DataFrame:
    """Compute hourly traffic per replica from cumulative byte counters. A decrease is treated as a reset to zero."""
    valid_df = log.where(
        F.col("end_ts").isNotNull()
        & F.col("bytes_sent").isNotNull()
        & F.col("bytes_recv").isNotNull()
    )
    readings = valid_df.select(
        "instance", "end_ts", "call_id", _network_bytes().alias("total")
    )
    series = OrderedSeries.of(
        readings, ["instance"], ["end_ts", "call_id"], distinct=True, sized_like=log
    )
    total = F.col("total")
    prev_total = F.col("before")[0]
    bytes_transferred = F.sum(
        F.when(total < prev_total, total).otherwise(
            F.coalesce(total - prev_total, F.lit(0))
        )
    )
    return (
        series.with_previous("total", 1, "before")
        .rows.groupBy(
            "instance", floor_time("end_ts", SECONDS_PER_HOUR).alias("hour_start")
        )
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(total < prev_total).alias("n_resets"),
            bytes_transferred.alias("bytes_moved"),
            (bytes_transferred / SECONDS_PER_HOUR).alias("bytes_per_s"),
        )
    )


def replica_load(log: DataFrame) -> DataFrame:
    """Compute hourly traffic share, CPU and memory usage, and peak in-flight calls per replica.

    The in-flight count is a running sum of +1 for each start event and -1 for each end event. End events sort first
    within a timestamp, so the last start event at that timestamp carries the full count.
    """
    has_duration = F.col("end_ts") > F.col("start_ts")
    start_event = F.struct(
        F.col("start_ts").alias("at"),
        F.when(has_duration, 1).otherwise(0).alias("change"),
    )
    end_event = F.struct(F.col("end_ts").alias("at"), F.lit(-1).alias("change"))
    events = log.select(
        "instance",
        "call_id",
        finite("cpu_pct").alias("cpu_pct"),
        finite("mem_pct").alias("mem_pct"),
        F.inline(
            F.when(has_duration, F.array(start_event, end_event)).otherwise(
                F.array(start_event)
            )
        ),
    )
    series = OrderedSeries.of(
        events, ["instance"], ["at", "change", "call_id"], distinct=True, sized_like=log
    )
    starts_df = series.with_folds(
        {"in_flight": BlockAggregate.sum("change")}, {}
    ).rows.where(F.col("change") >= 0)
    hourly_df = starts_df.groupBy(
        "instance", floor_time("at", SECONDS_PER_HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("n_calls"),
        F.avg("cpu_pct").alias("mean_cpu_pct"),
        F.max("mem_pct").alias("max_mem_pct"),
        F.max("in_flight").alias("peak_in_flight"),
    )
    share = (
        F.col("n_calls") / F.sum("n_calls").over(Window.partitionBy("hour_start"))
    ).alias("traffic_share")
    return hourly_df.select(
        "instance",
        "hour_start",
        "n_calls",
        share,
        "mean_cpu_pct",
        "max_mem_pct",
        "peak_in_flight",
    )


def _distinct_calls(log: DataFrame, *columns: Column | str) -> DataFrame:
    return log.select("call_id", *columns).distinct()


def _is_counted() -> Column:
    """Match calls that increment the usage counter, which happens once the service has parsed the input window."""
    return F.col("client_ip").isNotNull() & F.col("n_values").isNotNull()


def _call_counts() -> list[Column]:
    failed = F.col("status").isNull() | (F.col("status") >= 400)
    return [
        F.count("*").alias("n_calls"),
        F.count("n_values").alias("n_counted"),
        F.count_if(failed).alias("n_failed"),
    ]


def _latest_success(*values: Column) -> Column:
    succeeded = (F.col("status") == 200) & F.col("end_ts").isNotNull()
    return F.max(F.when(succeeded, F.struct("end_ts", "call_id", *values)))


def _route() -> Column:
    return F.coalesce("handler", F.lit("none")).alias("handler")


def _runtime_seconds() -> Column:
    return seconds_between("start_ts", "end_ts")


def _network_bytes() -> Column:
    return F.try_add("bytes_sent", "bytes_recv")


def _timing_columns() -> dict[str, Column]:
    seconds_per_value = F.try_divide(_runtime_seconds(), F.col("n_values"))
    return {
        "runtime_s": _runtime_seconds(),
        "seconds_per_value": seconds_per_value,
        "micros_per_value": seconds_per_value * MICROS_PER_SECOND,
        "network_bytes": _network_bytes(),
        "network_bytes_per_s": F.try_divide(_network_bytes(), _runtime_seconds()),
    }
