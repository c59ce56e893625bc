"""Queries that serve requests and run batch forecasts with the saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriescast.functions.times import utc_date
from seriescast.jobs import serving as jobs
from seriescast.jobs.history import ingest_files
from seriescast.operators import forecasting, requests
from seriescast.operators.csv_files import to_downloads
from seriescast.operators.model_store import CurrentModels
from seriescast.operators.series import filter_valid_dates, station_series
from seriescast.sources.readers import load, load_all
from seriescast.sources.scratch import new_scratch_path


def validate_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and return its parsed input window or rejection reason."""
    validated_df = jobs.validate_requests(
        load(spark, data_dir, "forecast_requests"), new_scratch_path(spark, "requests")
    )
    return validated_df.drop("text_input")


def serve_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request as the service does, using its fixed scaling bounds and returning a JSON response."""
    requests_df, models_df = load_all(
        spark, data_dir, "forecast_requests", "saved_models"
    )
    responses_df = jobs.serve_requests(
        requests_df, models_df, new_scratch_path(spark, "answers")
    )
    return responses_df.select(
        "request_id", "error", "n_values", "predicted", "response"
    )


def forecast_with_saved_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request using the scaler that its model was trained with."""
    requests_df, models_df = load_all(
        spark, data_dir, "forecast_requests", "saved_models"
    )
    forecasts_df = requests.forecast_requests(
        requests_df.select("request_id", "model_id", "text_input"), models_df
    )
    return forecasts_df.select("request_id", "error", "predicted")


def serving_bounds_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the fixed scaling bounds of the service and the scheduled job shift each model's forecasts."""
    requests_df, models_df = load_all(
        spark, data_dir, "forecast_requests", "saved_models"
    )
    bounds_by_name = {
        "service": requests.SERVICE_BOUNDS,
        "scheduled": requests.SCHEDULED_BOUNDS,
    }
    return requests.compare_fixed_bounds(requests_df, models_df, bounds_by_name)


def scheduled_file_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast message for the latest version of each request file."""
    files_df, models_df = load_all(spark, data_dir, "request_files", "saved_models")
    results_df = jobs.forecast_from_files(
        files_df, models_df, new_scratch_path(spark, "file-forecasts")
    )
    return results_df.select("file_path", "version_id", "error", "predicted", "message")


def model_request_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize request volume per model, including unknown, broken and unused models."""
    return requests.model_usage(
        *load_all(spark, data_dir, "forecast_requests", "saved_models")
    )


def model_store_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's validation status and verify that usable models reload from a published store."""
    return jobs.publish_models(
        load(spark, data_dir, "saved_models"), new_scratch_path(spark, "store")
    )


def apply_saved_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model-ready samples from the recent downloads using each station's saved scaler."""
    downloads_df, models_df = load_all(
        spark, data_dir, "recent_observations", "saved_models"
    )
    samples_df = forecasting.build_download_samples(
        downloads_df, CurrentModels.of(models_df).catalog
    )
    return forecasting.with_saved_scaling(samples_df).select(
        "line_id", "station_id", "model_id", "x", "y"
    )


def scaler_range_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each station's new temperatures fall outside the fitted range of its model's scaler."""
    return forecasting.detect_range_drift(
        *load_all(spark, data_dir, "recent_observations", "saved_models")
    )


def score_recent_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the recent downloads with each station's saved model and scaler, without refitting."""
    downloads_df, models_df = load_all(
        spark, data_dir, "recent_observations", "saved_models"
    )
    return jobs.score_downloads(
        downloads_df, models_df, new_scratch_path(spark, "scores")
    )


def score_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw CSV downloads and score each line with its station's saved model and scaler, without refitting."""
    files_df, models_df = load_all(spark, data_dir, "weather_files", "saved_models")
    output_path = new_scratch_path(spark, "file-scores")
    scored_df = jobs.score_downloads(
        to_downloads(ingest_files(files_df, output_path)), models_df, output_path
    )
    return scored_df.select(
        "line_id.*", "station_id", "obs_date", "model_id", "actual", "predicted"
    )


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the day after each station's last observation."""
    observations_df, models_df = load_all(
        spark, data_dir, "observations", "saved_models"
    )
    return jobs.forecast_next_day(
        observations_df, models_df, new_scratch_path(spark, "next-day")
    )


def recursive_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's next seven days recursively, using each prediction as input to the next step."""
    observations_df, models_df = load_all(
        spark, data_dir, "observations", "saved_models"
    )
    return forecasting.forecast_days_ahead(
        filter_valid_dates(observations_df), models_df, horizon=7
    )


def forecast_for_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the current models for the target dates of issued forecasts, using only data available at issue time."""
    issued_df, observations_df, models_df = load_all(
        spark, data_dir, "issued_forecasts", "observations", "saved_models"
    )
    targets_df = issued_df.withColumn("as_of_date", utc_date("issued_at"))
    return forecasting.for_dates(targets_df, station_series(observations_df), models_df)


def series_with_week_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each station's seven-day forecast to its history, flagging the forecast rows for plotting."""
    observations_df, models_df = load_all(
        spark, data_dir, "observations", "saved_models"
    )
    return forecasting.extend_series(
        filter_valid_dates(observations_df), models_df, horizon=7
    )
