"""Streaming jobs that maintain service metrics and training run progress."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from seriescast.functions.times import SECONDS_PER_DAY
from seriescast.operators import experiments, telemetry
from seriescast.operators.telemetry import CLIENT_KEYS
from seriescast.sources.tables import TableLayout, Table
from seriescast.streaming.runner import deduplicate_stream, upsert_aggregate_stream


def client_metrics(
    log: DataFrame, output: str, every: str | None = None, max_delay: str | None = None
) -> StreamingQuery:
    """Upsert the usage counter and gauges for each replica and client into ``client_metrics``."""
    metrics = telemetry.client_metrics(
        deduplicate_stream(
            telemetry.filter_counted_calls(log), "call_id", "start_ts", max_delay
        )
    )
    return upsert_aggregate_stream(
        metrics,
        Table(log.sparkSession, f"{output}/client_metrics", TableLayout(CLIENT_KEYS)),
        output,
        every,
    )


def metric_windows(
    log: DataFrame, output: str, every: str | None = None, max_delay: str | None = None
) -> StreamingQuery:
    """Aggregate calls into ten-second ``windows`` per replica and client, updating a window when late calls arrive."""
    windows_df = telemetry.aggregate_metric_windows(
        deduplicate_stream(
            telemetry.filter_completed_calls(log), "call_id", "end_ts", max_delay
        )
    )
    layout = TableLayout(
        keys=["window_start", *CLIENT_KEYS],
        bucket_by=f"unix_seconds(window_start) div {SECONDS_PER_DAY}",
    )
    table = Table(log.sparkSession, f"{output}/windows", layout)
    return upsert_aggregate_stream(windows_df, table, output, every)


def run_progress(
    metrics: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest and minimum value for each run and metric into ``progress``."""
    table = Table(
        metrics.sparkSession,
        f"{output}/progress",
        TableLayout(keys=["run_id", "metric"]),
    )
    return upsert_aggregate_stream(experiments.progress(metrics), table, output, every)
