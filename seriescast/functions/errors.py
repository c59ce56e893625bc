"""Forecast error metrics. Residuals are always computed as predicted minus actual."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriescast.functions.values import as_column


def residual(
    predicted: Column | str = "predicted", actual: Column | str = "actual"
) -> Column:
    """Return the signed error of a prediction."""
    return as_column(predicted) - as_column(actual)


def mae(residuals: Column | str = "residual") -> Column:
    """Aggregate function: return the mean absolute error."""
    return F.avg(F.abs(residuals)).alias("mae")


def bias(residuals: Column | str = "residual") -> Column:
    """Aggregate function: return the mean signed error."""
    return F.avg(residuals).alias("bias")


def mse(residuals: Column | str = "residual") -> Column:
    """Aggregate function: return the mean squared error."""
    residuals = as_column(residuals)
    return F.avg(residuals * residuals).alias("mse")
