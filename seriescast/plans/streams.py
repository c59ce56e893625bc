"""Queries that run a streaming job until all available input is processed, then return its output table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriescast.sources.readers import load_all, load_stream, read_table
from seriescast.sources.scratch import new_scratch_path
from seriescast.streaming import monitoring, serving, weather


def stream_file_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast message for every version of every request file."""
    results_df = _run_to_completion(
        spark,
        data_dir,
        serving.forecast_from_files,
        "results",
        "request_files",
        "saved_models",
    )
    return results_df.drop("modified_at")


def follow_request_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request file's latest version and the forecast message of its latest successful version."""
    return _run_to_completion(
        spark, data_dir, serving.follow_files, "files", "request_files", "saved_models"
    ).select(
        "file_path",
        "latest.version_id",
        "latest.error",
        F.col("answered.version_id").alias("answered_version_id"),
        "answered.predicted",
        "answered.message",
    )


def stream_request_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per request, deduplicating redelivered requests."""
    responses_df = _run_to_completion(
        spark,
        data_dir,
        serving.serve_requests,
        "answers",
        "forecast_requests",
        "saved_models",
    )
    return responses_df.select("request_id", "client_ip", "error", "predicted")


def stream_client_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage counter and seven gauges per replica and client."""
    return _run_to_completion(
        spark, data_dir, monitoring.client_metrics, "client_metrics", "request_log"
    )


def stream_metric_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, failures and runtimes by ten-second window, replica and client."""
    return _run_to_completion(
        spark, data_dir, monitoring.metric_windows, "windows", "request_log"
    )


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and minimum value of each metric per run."""
    return _run_to_completion(
        spark, data_dir, monitoring.run_progress, "progress", "run_metrics"
    )


def stream_observation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert downloads, keeping the most recently fetched temperature per station and date."""
    return _run_to_completion(
        spark, data_dir, weather.upsert_downloads, "history", "recent_observations"
    )


def stream_next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the day after each station's latest downloaded observation."""
    forecasts_df = _run_to_completion(
        spark,
        data_dir,
        weather.next_day_forecasts,
        "forecasts",
        "recent_observations",
        "saved_models",
    )
    return forecasts_df.select("station_id", "model_id", "target_date", "predicted")


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error per model and station against the most recently downloaded temperatures."""
    return _run_to_completion(
        spark,
        data_dir,
        weather.forecast_errors,
        "errors",
        "recent_observations",
        "issued_forecasts",
    )


def stream_sensor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's running min and max and its latest seven readings scaled to that range."""
    return _run_to_completion(
        spark, data_dir, weather.sensor_state, "state", "sensor_readings"
    ).drop("latest")


def _run_to_completion(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    result: str,
    streamed: str,
    *static: str,
) -> DataFrame:
    output_path = new_scratch_path(spark, "stream")
    input_dfs = [
        load_stream(spark, data_dir, streamed),
        *load_all(spark, data_dir, *static),
    ]
    job(*input_dfs, output_path, every=None).awaitTermination()
    return read_table(spark, f"{output_path}/{result}")
