"""Queries that ingest, profile and upsert temperature history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriescast.jobs import history as jobs
from seriescast.operators import csv_files, series
from seriescast.sources.readers import load
from seriescast.sources.scratch import new_scratch_path


def ingest_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV downloads and return each line's validation status, plus its date and temperature if parsed."""
    lines_df = jobs.ingest_files(
        load(spark, data_dir, "weather_files"), new_scratch_path(spark, "ingest")
    )
    return lines_df.select(
        "file_id", "line_no", "station_id", "verdict", "obs_date", "temp"
    )


def weather_file_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row count and columns of each CSV download for inspection before ingestion."""
    return csv_files.summarize_files(load(spark, data_dir, "weather_files"))


def observation_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid dates, missing temperatures, duplicates, gaps and usable sample counts per station."""
    return series.quality_report(load(spark, data_dir, "observations"))


def extract_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the wide observations table to an indexed series of date and temperature per station."""
    series_df = jobs.extract_series(
        load(spark, data_dir, "observations"), new_scratch_path(spark, "series")
    )
    return series_df.select("obs_id", "station_id", "pos", "obs_date", "temp")


def series_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five daily observations for each station."""
    preview_df = series.preview_series(load(spark, data_dir, "observations"))
    return preview_df.select(
        "station_id", "pos", "obs_id", "obs_date", "temp", "humidity", "sky"
    )


def latest_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's last seven temperatures and whether they form a complete forecast input."""
    return series.latest_windows(
        series.filter_valid_dates(load(spark, data_dir, "observations")), 7
    )


def upsert_recent_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the recent downloads into the daily history and return it with each row's merge outcome."""
    observations_df = load(spark, data_dir, "observations")
    downloads_df = load(spark, data_dir, "recent_observations")
    return jobs.upsert_downloads(
        observations_df, downloads_df, new_scratch_path(spark, "history")
    )


def refresh_samples_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored samples from the recent downloads and return those inserted or updated."""
    observations_df = load(spark, data_dir, "observations")
    downloads_df = load(spark, data_dir, "recent_observations")
    return jobs.refresh_samples(
        observations_df, downloads_df, new_scratch_path(spark, "samples")
    )


def daily_series_from_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each sensor's readings into daily aggregates."""
    return jobs.roll_up_readings(
        load(spark, data_dir, "sensor_readings"), new_scratch_path(spark, "daily")
    )
