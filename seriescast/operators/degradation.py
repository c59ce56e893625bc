"""Detect model degradation per station and evaluate challengers against the current champion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.functions.errors import mae, residual
from seriescast.functions.splits import VAL
from seriescast.operators import backtests
from seriescast.operators.history import STATION_DAY_KEY, to_daily_series
from seriescast.operators.model_store import get_current_models


def compute_champion_residuals(days: DataFrame, models: DataFrame) -> DataFrame:
    """Return the historical days that the current model can score, with its ``residual``."""
    return (
        backtests.predictions(to_daily_series(days), models)
        .select(*STATION_DAY_KEY, "residual")
        .join(days, STATION_DAY_KEY)
    )


def check_model_health(
    residuals: DataFrame, tolerance: float, min_days: int
) -> DataFrame:
    """Flag stations as ``degraded`` if the MAE on ``recent`` days exceeds ``tolerance`` times the MAE on other days."""
    is_recent = F.col("recent")
    error = F.col("residual")
    errors = residuals.groupBy("station_id").agg(
        F.count_if(is_recent).alias("n_recent"),
        mae(F.when(~is_recent, error)).alias("history_mae"),
        mae(F.when(is_recent, error)).alias("recent_mae"),
    )
    exceeds_tolerance = F.col("recent_mae") > tolerance * F.col("history_mae")
    return errors.withColumn(
        "degraded", exceeds_tolerance & (F.col("n_recent") >= min_days)
    )


def evaluate_challengers(
    predictions: DataFrame, residuals: DataFrame, min_days: int
) -> DataFrame:
    """Compare each challenger's MAE with the champion's on the challenger's holdout days that both can score."""
    common_days = predictions.where(F.col("split") == VAL).join(
        residuals, STATION_DAY_KEY
    )
    errors = common_days.groupBy("station_id", "run_id").agg(
        F.count("*").alias("n_compared"),
        mae().alias("incumbent_mae"),
        mae(residual()).alias("challenger_mae"),
    )
    is_better = F.col("challenger_mae") < F.col("incumbent_mae")
    return errors.withColumn("replaced", is_better & (F.col("n_compared") >= min_days))


def select_serving_models(
    models: DataFrame, health_checks: DataFrame, challenger_results: DataFrame
) -> DataFrame:
    """Return one row per current model with its health check, any challenger result, and the ``model_id`` to serve."""
    current = get_current_models(models).select(
        "station_id", F.col("model_id").alias("previous_model_id")
    )
    joined = current.join(health_checks, "station_id", "left").join(
        challenger_results, "station_id", "left"
    )
    serving_model_id = F.when(F.col("replaced"), F.col("run_id")).otherwise(
        F.col("previous_model_id")
    )
    with_defaults = joined.fillna({"n_recent": 0, "degraded": False, "replaced": False})
    return with_defaults.withColumn("model_id", serving_model_id).drop("run_id")
