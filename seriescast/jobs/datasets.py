"""Jobs that write training sets and scalers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seriescast.functions.splits import SHORT_HOLDOUT, Cuts
from seriescast.functions.values import integer_divide
from seriescast.operators.ordered import OrderedSeries
from seriescast.operators.samples import (
    Features,
    feature_bounds,
    scaled_samples,
    scaler_table,
)
from seriescast.operators.series import station_series, filter_invalid_dates
from seriescast.sources.tables import TableLayout, save

SHARED_SCALER_FEATURES = Features(per_column=False)


def write_training_set(
    series: OrderedSeries,
    output: str,
    features: Features = SHARED_SCALER_FEATURES,
    cuts: Cuts = SHORT_HOLDOUT,
    batch_size: int = 64,
) -> DataFrame:
    """Write scaled ``samples``, batched chronologically and partitioned by split, and per-series ``scalers``."""
    scaled_df = scaled_samples(series, features).rows.drop("temp", "x", "y")
    batched_df = scaled_df.withColumnsRenamed(
        {"x_scaled": "x", "y_scaled": "y"}
    ).withColumns(
        {
            "split": cuts.split(),
            "batch_no": integer_divide(cuts.position_in_split(), batch_size),
        }
    )
    samples_df = save(
        batched_df, output, "samples", TableLayout(partition_by=["split"])
    )
    save(scaler_table(samples_df, series.keys, features), output, "scalers")
    return samples_df


def prepare_training_set(
    observations: DataFrame,
    output: str,
    features: Features = SHARED_SCALER_FEATURES,
    cuts: Cuts = SHORT_HOLDOUT,
) -> DataFrame:
    """Run ``write_training_set`` on raw daily observations, writing rows with invalid dates to ``rejected``."""
    save(filter_invalid_dates(observations), output, "rejected")
    return write_training_set(station_series(observations), output, features, cuts)


def fit_scalers(observations: DataFrame, output: str, n_lags: int = 7) -> DataFrame:
    """Write each station's min-max ``bounds``, both per feature and across all features."""
    return save(feature_bounds(station_series(observations), n_lags), output, "bounds")
