"""Model storage: one row per model with its hyperparameters, scaler and a map of named, row-major weight tensors."""

from __future__ import annotations

import itertools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.functions.scaling import (
    Bounds,
    fixed_scaler,
    sort_scaler_entries,
    is_valid_scaler,
)
from seriescast.functions.values import all_finite
from seriescast.operators.ordered import latest_n_per_group
from seriescast.sources.scratch import materialize

# Windows up to this length are cheap enough to share a single bucket.
_NARROW_BUCKET_LAGS = 16
# The names and lengths of a model's tensors, in the order of ``Network.tensors``. The lengths are doubles so that an
# invalid hidden size fails validation instead of overflowing.
_TENSOR_NAMES_SQL = """
    flatten(transform(sequence(0, num_layers - 1), k ->
        array('lstm.weight_ih_l' || k, 'lstm.weight_hh_l' || k, 'lstm.bias_ih_l' || k, 'lstm.bias_hh_l' || k)
    )) || array('fc.weight', 'fc.bias')
"""
_TENSOR_LENGTHS_SQL = """
    flatten(transform(sequence(0, num_layers - 1), k ->
        transform(array(if(k = 0, 1, hidden_size), hidden_size, 1, 1), width -> 4D * hidden_size * width)
    )) || array(double(hidden_size), 1D)
"""


def with_validation_status(models: DataFrame) -> DataFrame:
    """Validate each model against its declared sizes and add ``verdict``: ``ok``, ``bad_weights`` or ``bad_scaler``."""
    scaler_status = F.when(is_valid_scaler("scaler", "n_lags"), "ok").otherwise(
        "bad_scaler"
    )
    return models.withColumn(
        "verdict", F.when(_weights_are_valid(), scaler_status).otherwise("bad_weights")
    )


def filter_usable_models(models: DataFrame) -> DataFrame:
    """Return the models whose scaler and weights are valid for scoring."""
    return models.where(is_valid_scaler("scaler", "n_lags") & _weights_are_valid())


def get_station_models(models: DataFrame) -> DataFrame:
    """Return the usable models that belong to a station."""
    return filter_usable_models(models.where(F.col("station_id").isNotNull()))


def get_current_models(models: DataFrame) -> DataFrame:
    """Return each station's latest usable model, without its weights and with its scaler entries in time order."""
    metadata = get_station_models(models).select(
        "station_id", "model_id", "saved_at", "n_lags", "scaler"
    )
    current = latest_n_per_group(metadata, ["station_id"], ["saved_at", "model_id"])
    return current.withColumn("scaler", sort_scaler_entries("scaler")).drop("saved_at")


class LagBucket(NamedTuple):
    """A subset of a ``catalog`` whose windows have at most ``width`` lags.

    ``stations`` lists the bucket's stations. It is None for the narrowest bucket, where computing lags for every row
    is cheaper than filtering by station.
    """

    width: int
    catalog: DataFrame
    stations: DataFrame | None


def bucket_by_lags(catalog: DataFrame, lags_col: str = "n_lags") -> list[LagBucket]:
    """Bucket station rows by ``lags_col``, so that a model with many lags does not widen other stations' rows."""
    bucket_key = F.ceil(F.log2(F.greatest(lags_col, F.lit(_NARROW_BUCKET_LAGS))))
    widths = sorted(
        row[1] for row in catalog.groupBy(bucket_key).agg(F.max(lags_col)).collect()
    ) or [1]
    buckets = []
    for prev_width, width in itertools.pairwise([0, *widths]):
        bucket_df = catalog.where(F.col(lags_col).between(prev_width + 1, width))
        buckets.append(
            LagBucket(
                width,
                bucket_df,
                bucket_df.select("station_id").distinct() if prev_width else None,
            )
        )
    return buckets


class CurrentModels(NamedTuple):
    """A model ``store`` with its ``get_current_models`` result, materialized so validation and selection run once."""

    catalog: DataFrame
    store: DataFrame

    @classmethod
    def of(cls, models: DataFrame | CurrentModels) -> CurrentModels:
        return (
            models
            if isinstance(models, cls)
            else cls(materialize(get_current_models(models), "catalog"), models)
        )

    def of_stations(self, stations: DataFrame) -> CurrentModels:
        return self._replace(
            catalog=self.catalog.join(stations, "station_id", "left_semi")
        )

    def with_weights(self) -> DataFrame:
        return self.store.join(self.catalog.select("model_id"), "model_id", "left_semi")


def with_fixed_bounds(models: DataFrame, bounds: Bounds) -> DataFrame:
    """Replace the saved scaler of usable models with one that maps ``bounds`` to 0 and 1."""
    return models.withColumn("scaler", fixed_scaler("n_lags", *bounds))


def with_identity_scaler(models: DataFrame) -> DataFrame:
    """Replace the saved scaler of usable models with the identity, so inputs and outputs are in network units."""
    return with_fixed_bounds(models, (0.0, 1.0))


def flatten_weights() -> Column:
    """Concatenate a usable model's tensors into a single array."""
    return F.flatten(_ordered_tensors())


def unflatten_weights(flat_weights: Column) -> Column:
    """Invert ``flatten_weights``. Requires the ``hidden_size`` and ``num_layers`` columns."""
    lengths = F.expr(_TENSOR_LENGTHS_SQL).cast("array<int>")

    def slice_tensor(length: Column, index: Column) -> Column:
        start = F.aggregate(
            F.slice(lengths, 1, index), F.lit(1), lambda acc, x: acc + x
        )
        return F.slice(flat_weights, start, length).cast("array<double>")

    return F.map_from_arrays(
        F.expr(_TENSOR_NAMES_SQL), F.transform(lengths, slice_tensor)
    )


def _ordered_tensors() -> Column:
    return F.expr(f"transform({_TENSOR_NAMES_SQL}, name -> weights[name])")


def _weights_are_valid() -> Column:
    # Check the tensor count first, so that a declared size is only expanded into an array once the data confirms it.
    count_matches = F.expr(
        "least(n_lags, hidden_size, num_layers) > 0 AND size(weights) = 4L * num_layers + 2"
    )
    is_valid = F.zip_with(
        _ordered_tensors(),
        F.expr(_TENSOR_LENGTHS_SQL),
        lambda t, length: all_finite(t) & (F.size(t) == length),
    )
    return F.when(count_matches, F.array_min(is_valid)).otherwise(False)
