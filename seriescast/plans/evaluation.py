"""Queries that evaluate saved models, naive baselines and published forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriescast.operators import backtests, bulletins
from seriescast.operators.history import deduplicate_observations
from seriescast.operators.ordered import OrderedSeries
from seriescast.operators.series import sensor_series, station_series
from seriescast.sources.readers import load, load_all


def backtest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each station's current model on its history, predicting one step ahead from observed lags."""
    predictions = backtests.predictions(*_load_series_and_models(spark, data_dir))
    return predictions.select(
        "obs_id",
        "station_id",
        "model_id",
        "obs_date",
        "split",
        "actual",
        "predicted",
        "residual",
    )


def backtest_errors_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error, bias and scaled squared error per station model and split."""
    return backtests.errors_by_split(*_load_series_and_models(spark, data_dir))


def validation_batch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current model's test loss, averaged both over batches and over samples."""
    return backtests.validation_loss(*_load_series_and_models(spark, data_dir))


def skill_against_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each current model with the persistence and window-mean baselines on the holdout set."""
    return backtests.compute_skill_scores(*_load_series_and_models(spark, data_dir))


def recursive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current model's error by horizon over a seven-step recursive forecast."""
    return backtests.errors_by_horizon(*_load_series_and_models(spark, data_dir))


def compare_station_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank station-specific and shared models by their error on each station's recent downloads."""
    return backtests.compare_on_downloads(
        *load_all(spark, data_dir, "recent_observations", "saved_models")
    )


def long_series_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the errors of the two naive one-step baselines per sensor and split."""
    return backtests.compute_baseline_errors(
        sensor_series(load(spark, data_dir, "sensor_readings"))
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each published forecast to the observed temperature for its target date."""
    columns = [
        "forecast_id",
        *bulletins.TARGET_KEY,
        "horizon",
        "predicted",
        "actual",
        "residual",
        "abs_residual",
    ]
    return _load_paired_forecasts(spark, data_dir).select(*columns)


def forecast_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast errors per model and horizon across all stations."""
    return bulletins.errors_by_horizon(_load_paired_forecasts(spark, data_dir))


def rolling_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-day forecast error per model and station over a 30-day rolling window."""
    return bulletins.compute_rolling_errors(
        *_load_forecasts_and_actuals(spark, data_dir)
    )


def worst_forecast_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 forecasts with the largest absolute error for each model."""
    largest_errors = bulletins.get_largest_errors(
        _load_paired_forecasts(spark, data_dir)
    )
    return largest_errors.select(
        "model_name",
        "place",
        "forecast_id",
        *bulletins.TARGET_KEY,
        "predicted",
        "actual",
        "abs_residual",
    )


def approx_forecast_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median residual and a 90% interval per model and horizon."""
    return bulletins.estimate_residual_quantiles(
        _load_paired_forecasts(spark, data_dir), {"q05": 0.05, "q50": 0.5, "q95": 0.95}
    )


def append_forecasts_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend each station's observed history with the latest published forecasts."""
    forecasts, actuals = _load_forecasts_and_actuals(spark, data_dir)
    return bulletins.extend_history(actuals, forecasts)


def _load_series_and_models(
    spark: SparkSession, data_dir: str
) -> tuple[OrderedSeries, DataFrame]:
    return station_series(load(spark, data_dir, "observations")), load(
        spark, data_dir, "saved_models"
    )


def _load_forecasts_and_actuals(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "issued_forecasts"), deduplicate_observations(
        load(spark, data_dir, "observations")
    )


def _load_paired_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return bulletins.with_actuals(*_load_forecasts_and_actuals(spark, data_dir))
