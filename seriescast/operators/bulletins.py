"""Evaluate published forecasts against observed temperatures."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriescast.functions.errors import bias, mae, mse, residual
from seriescast.functions.times import utc_date
from seriescast.functions.values import finite, is_finite
from seriescast.operators.ordered import first_n_per_group, latest_n_per_group
from seriescast.operators.skew import salted_join

TARGET_KEY = ["station_id", "target_date"]

# Sample one in this many forecasts to detect skewed join keys (targets with very many forecasts).
_DEMAND_STRIDE = 64
# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def with_horizon(forecasts: DataFrame) -> DataFrame:
    """Add the lead time in days as ``horizon``, and replace non-finite ``predicted`` values with null."""
    horizon = F.datediff("target_date", utc_date("issued_at"))
    return forecasts.withColumns({"horizon": horizon, "predicted": finite("predicted")})


def with_actuals(forecasts: DataFrame, days: DataFrame) -> DataFrame:
    """Deduplicate forecasts and add their ``horizon``, the ``actual`` temperature if observed, and the ``residual``."""
    sampled = forecasts.where(
        F.pmod(F.xxhash64("forecast_id"), F.lit(_DEMAND_STRIDE)) == 0
    )
    demand = sampled.groupBy(*TARGET_KEY).agg(
        (F.count("*") * _DEMAND_STRIDE).alias("count")
    )
    paired = salted_join(
        with_horizon(forecasts).distinct(),
        _select_actuals(days),
        TARGET_KEY,
        ["forecast_id"],
        "left",
        demand,
    )
    return paired.withColumns(
        {"residual": residual(), "abs_residual": F.abs(residual())}
    )


def errors_by_horizon(paired: DataFrame) -> DataFrame:
    """Compute error metrics per model and lead time."""
    return paired.groupBy("model_name", "horizon").agg(
        F.count("*").alias("n_forecasts"),
        F.count("residual").alias("n_scored"),
        mae(),
        bias(),
        mse(),
    )


def errors_by_station(paired: DataFrame) -> DataFrame:
    """Compute error metrics per station and model, using scored forecasts only."""
    return (
        _filter_scored(paired)
        .groupBy("station_id", "model_name")
        .agg(F.count("*").alias("n_scored"), mae(), bias())
    )


def get_largest_errors(paired: DataFrame, count: int = 20) -> DataFrame:
    """Return each model's top ``count`` forecasts by absolute residual, with the rank in ``place``."""
    return first_n_per_group(
        _filter_scored(paired),
        ["model_name"],
        [F.desc("abs_residual"), "forecast_id"],
        count,
        "place",
    )


def estimate_residual_quantiles(
    paired: DataFrame, quantiles: Mapping[str, float], max_horizon: int = 7
) -> DataFrame:
    """Estimate residual quantiles per model and lead time, using sketches that merge across tasks."""
    estimates = F.percentile_approx(
        "residual", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        _filter_scored(paired)
        .where(F.col("horizon").between(1, max_horizon))
        .groupBy("model_name", "horizon")
        .agg(
            F.count("*").alias("n_scored"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def compute_rolling_errors(
    forecasts: DataFrame, days: DataFrame, span_days: int = 30
) -> DataFrame:
    """Compute trailing ``span_days`` errors per station and model, using each target's latest next-day forecast."""
    keys = ["station_id", "model_name", "target_date"]
    next_day = with_horizon(forecasts).where(
        (F.col("horizon") == 1) & F.col("predicted").isNotNull()
    )
    latest = latest_n_per_group(next_day, keys, ["issued_at", "forecast_id"]).join(
        _select_actuals(days), TARGET_KEY
    )
    # Deduplication leaves one row per day, so each window partition is bounded by the number of days.
    window = (
        Window.partitionBy("station_id", "model_name")
        .orderBy("day")
        .rangeBetween(1 - span_days, 0)
    )
    return latest.withColumn("day", F.unix_date("target_date")).select(
        *keys,
        F.count("*").over(window).alias("n_days"),
        F.avg(F.abs(residual())).over(window).alias("mae"),
        F.avg(residual()).over(window).alias("bias"),
    )


def extend_history(days: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union the observed days with the latest forecast for each later day, flagged by ``is_forecast``."""
    latest = latest_n_per_group(
        forecasts.where(is_finite("predicted")),
        TARGET_KEY,
        ["issued_at", "forecast_id"],
    )
    last_observed = days.groupBy("station_id").agg(F.max("obs_date").alias("last_date"))
    future = latest.join(last_observed, "station_id", "left").where(
        F.col("last_date").isNull() | (F.col("target_date") > F.col("last_date"))
    )
    observed = days.select(
        "station_id",
        "obs_date",
        "temp",
        F.lit(False).alias("is_forecast"),
        F.lit(None).alias("model_name"),
    )
    return observed.union(
        future.select(*TARGET_KEY, "predicted", F.lit(True), "model_name")
    )


def _select_actuals(days: DataFrame) -> DataFrame:
    return days.select(
        "station_id",
        F.col("obs_date").alias("target_date"),
        F.col("temp").alias("actual"),
    )


def _filter_scored(paired: DataFrame) -> DataFrame:
    return paired.where(F.col("predicted").isNotNull() & F.col("actual").isNotNull())
