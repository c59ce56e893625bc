"""Column expressions for min-max scaling.

A *scaler* is an array of ``(feature, data_min, data_max, lo, hi)`` entries, one for the label and one per lag. Each
entry maps ``data_min`` to ``lo`` and ``data_max`` to ``hi``. Values are never clipped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriescast.functions.values import all_finite

LABEL = "temp"
LAG_PREFIX = "lag_"
SCALER_ENTRY_FIELDS = ("data_min", "data_max", "lo", "hi")

Number = Column | float
#: The (min, max) temperatures that scale to 0 and 1.
Bounds = tuple[float, float]
#: A scaler entry, as a struct column or a mapping from field name to value.
ScalerEntry = Column | Mapping[str, Number]


def lag_names(n_lags: int) -> list[str]:
    """Return the lag feature names, from ``lag_1`` (most recent) to ``lag_n``."""
    return [f"{LAG_PREFIX}{lag}" for lag in range(1, n_lags + 1)]


def feature_names(n_lags: int) -> list[str]:
    """Return the feature names in chronological order, with the oldest lag first and the label last."""
    return [*reversed(lag_names(n_lags)), LABEL]


def scaler_entry(
    feature: Column | str, data_min: Number, data_max: Number, lo: Number, hi: Number
) -> Column:
    """Build the scaler entry struct for one feature."""
    fields = zip(SCALER_ENTRY_FIELDS, (data_min, data_max, lo, hi))
    return F.struct(
        F.lit(feature).alias("feature"),
        *(F.lit(v).cast("double").alias(name) for name, v in fields),
    )


def fixed_scaler(n_lags: str | int, data_min: float, data_max: float) -> Column:
    """Build a scaler that maps the same bounds to 0 and 1 for every feature. ``n_lags`` may be a column name."""
    return F.transform(
        F.expr(_feature_names_sql(n_lags)),
        lambda name: scaler_entry(name, data_min, data_max, 0.0, 1.0),
    )


def is_valid_scaler(scaler: str, n_lags: str) -> Column:
    """Check that the scaler column has exactly one entry per feature, each with finite bounds and ``lo < hi``."""
    has_expected_size = F.expr(f"{n_lags} > 0 AND size({scaler}) - 1 = {n_lags}")
    has_all_features = F.expr(
        f"size(array_except({_feature_names_sql(n_lags)}, {scaler}.feature)) = 0"
    )
    has_finite_bounds = all_finite(
        F.concat(*(f"{scaler}.{bound}" for bound in SCALER_ENTRY_FIELDS))
    )
    return F.when(
        has_expected_size,
        has_all_features
        & has_finite_bounds
        & F.expr(f"forall({scaler}, e -> e.lo < e.hi)"),
    ).otherwise(False)


def sort_scaler_entries(scaler: str) -> Column:
    """Sort the scaler column's entries into ``feature_names`` order. The scaler must be valid."""
    names_sql = _feature_names_sql(f"size({scaler}) - 1")
    return F.expr(
        f"transform({names_sql}, name -> {scaler}[array_position({scaler}.feature, name) - 1])"
    )


def scale(value: Column, entry: ScalerEntry) -> Column:
    """Scale a value from degrees to the entry's target range."""
    return (value - entry["data_min"]) / _data_range(entry) * (
        entry["hi"] - entry["lo"]
    ) + entry["lo"]


def scale_window(window: Column | str, scaler: Column) -> Column:
    """Scale each window value using the scaler entry at the same index. Entries must be in chronological order."""
    return F.transform(window, lambda value, index: scale(value, scaler[index]))


def unscale(value: Column, entry: ScalerEntry) -> Column:
    """Inverse-transform a scaled value back to degrees."""
    return (value - entry["lo"]) / (entry["hi"] - entry["lo"]) * _data_range(
        entry
    ) + entry["data_min"]


def _feature_names_sql(n_lags: str | int) -> str:
    """Return the SQL equivalent of ``feature_names``. ``n_lags`` is a SQL expression and must be positive."""
    return f"array_append(transform(sequence({n_lags}, 1), k -> '{LAG_PREFIX}' || k), '{LABEL}')"


def _data_range(entry: ScalerEntry) -> Column:
    """Return ``data_max - data_min``, or 1 for a constant feature so that it scales to ``lo``."""
    data_range = entry["data_max"] - entry["data_min"]
    return F.when(data_range == 0, 1.0).otherwise(data_range)
