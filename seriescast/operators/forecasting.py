"""Run inference with each station's current model, on its recent history and on new downloads."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriescast.functions.scaling import scale, scale_window
from seriescast.functions.values import has_no_missing_values, finite
from seriescast.operators.history import deduplicate_downloads
from seriescast.operators.model_store import (
    CurrentModels,
    get_current_models,
    bucket_by_lags,
)
from seriescast.operators.ordered import OrderedSeries, latest_n_per_group
from seriescast.operators.samples import is_complete, own_lags, with_lags
from seriescast.operators.scoring import (
    score,
    score_recursive,
    score_paths,
    estimate_station_demand,
)
from seriescast.operators.series import (
    STATION_KEYS,
    STATION_ORDER,
    download_series,
    latest_windows,
)
from seriescast.operators.skew import salted_join
from seriescast.sources.scratch import materialize


def next_day(
    history: DataFrame,
    models: DataFrame | CurrentModels,
    order_by: Sequence[str] = STATION_ORDER,
) -> DataFrame:
    """Forecast the day after the last observation for each station with dated rows, or report an ``error`` code."""
    current_models = CurrentModels.of(models)
    scored = score(
        _get_latest_windows(history, current_models.catalog, order_by),
        current_models.with_weights(),
        STATION_KEYS,
    )
    error = F.when(~F.col("has_model"), "no_model").when(
        F.col("predicted").isNull(), "no_window"
    )
    target_date = F.date_add("last_date", 1).alias("target_date")
    return scored.select(
        "station_id", target_date, "model_id", error.alias("error"), "predicted"
    )


def forecast_days_ahead(
    history: DataFrame, models: DataFrame, horizon: int = 7
) -> DataFrame:
    """Recursively forecast the next ``horizon`` days for each station that has a model and a complete window."""
    current_models = CurrentModels.of(models)
    windows = _get_latest_windows(history, current_models.catalog, STATION_ORDER)
    forecasts = score_recursive(
        windows, current_models.with_weights(), STATION_KEYS, horizon
    )
    target_date = F.date_add("last_date", F.col("horizon")).alias("target_date")
    return forecasts.select(
        "station_id", "horizon", target_date, "model_id", "predicted"
    )


def extend_series(history: DataFrame, models: DataFrame, horizon: int = 7) -> DataFrame:
    """Append ``forecast_days_ahead`` to each station's series. Forecast rows have a ``model_id`` but no ``obs_id``."""
    observed = history.select(
        *STATION_KEYS,
        *STATION_ORDER,
        finite("temp").alias("temp"),
        F.lit(False).alias("is_forecast"),
    )
    forecasts = forecast_days_ahead(history, models, horizon).withColumnsRenamed(
        {"target_date": "obs_date", "predicted": "temp"}
    )
    return observed.unionByName(
        forecasts.drop("horizon").withColumn("is_forecast", F.lit(True)),
        allowMissingColumns=True,
    )


def for_dates(
    requests: DataFrame, series: OrderedSeries, models: DataFrame, horizon: int = 7
) -> DataFrame:
    """Return a point-in-time forecast for each distinct ``station_id``, ``as_of_date`` and ``target_date``.

    Only history up to ``as_of_date`` is used, and the forecast runs recursively from its ``last_date``. The ``error``
    is ``no_model`` if the station has no model, ``no_window`` if the history does not end in a complete window, or
    ``out_of_range`` if the target is not 1 to ``horizon`` days after ``last_date``.
    """
    current_models = CurrentModels.of(models)
    unique_requests = requests.select(
        *STATION_KEYS, "as_of_date", "target_date"
    ).distinct()
    enriched = unique_requests.join(
        _get_last_dates_as_of(unique_requests, series.rows),
        [*STATION_KEYS, "as_of_date"],
    )
    station_models = current_models.catalog.select(*STATION_KEYS, "model_id")
    enriched = salted_join(
        materialize(enriched, "questions"),
        station_models,
        STATION_KEYS,
        unique_requests.columns,
        "left",
    )

    origin_keys = [*STATION_KEYS, "last_date"]
    lagged = reduce(
        DataFrame.unionByName,
        (bucket.rows for bucket in iter_lagged_series(series, current_models.catalog)),
    )
    latest_per_day = latest_n_per_group(
        lagged.withColumnRenamed("obs_date", "last_date"), origin_keys, ["obs_id"]
    )
    origins = latest_per_day.join(
        enriched.select(*origin_keys).distinct(), origin_keys
    ).withColumn("x", F.array_append("x", F.col("y")))
    windows = origins.select(*origin_keys, "model_id", _complete_window().alias("x"))
    paths = score_paths(
        windows, current_models.with_weights(), origin_keys, horizon
    ).where(F.size("path") > 0)

    lead_days = F.datediff("target_date", "last_date")
    error = (
        F.when(F.col("model_id").isNull(), "no_model")
        .when(F.col("path").isNull(), "no_window")
        .when(~lead_days.between(1, horizon), "out_of_range")
    )
    forecasts = enriched.join(paths.select(*origin_keys, "path"), origin_keys, "left")
    predicted = F.get("path", lead_days - 1).alias("predicted")
    return forecasts.select(
        *unique_requests.columns,
        "last_date",
        "model_id",
        error.alias("error"),
        predicted,
    )


def iter_lagged_series(
    series: OrderedSeries, catalog: DataFrame
) -> Iterator[OrderedSeries]:
    """Yield the series joined to ``catalog`` with ``n_lags`` lags, one per lag bucket. Incomplete windows are kept."""
    for max_lags, bucket_catalog, stations in bucket_by_lags(catalog):
        bucket_series = series if stations is None else series.join(stations)
        yield with_lags(bucket_series, max_lags).join(bucket_catalog).with_columns(
            x=own_lags()
        )


def build_download_samples(downloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the samples for each download, joined to its station's ``catalog`` row and using that row's ``n_lags``."""
    station_counts = downloads.groupBy(*STATION_KEYS).count()
    bucket_samples = []
    for max_lags, bucket_catalog, stations in bucket_by_lags(catalog):
        bucket_rows = (
            downloads
            if stations is None
            else salted_join(
                downloads, stations, STATION_KEYS, ["line_id"], demand=station_counts
            )
        )
        lagged = with_lags(download_series(bucket_rows), max_lags).rows
        bucket_samples.append(
            salted_join(
                lagged, bucket_catalog, STATION_KEYS, ["line_id"], demand=station_counts
            )
        )
    return (
        reduce(DataFrame.unionByName, bucket_samples)
        .withColumn("x", own_lags())
        .where(is_complete())
    )


def with_saved_scaling(samples: DataFrame) -> DataFrame:
    """Scale ``x`` and ``y`` with each row's time-ordered ``scaler`` array, without refitting or clipping."""
    scaler = F.col("scaler")
    return samples.withColumns(
        {
            "x": scale_window("x", scaler),
            "y": scale(F.col("y"), F.element_at(scaler, -1)),
        }
    )


def score_downloads(
    downloads: DataFrame, models: DataFrame | CurrentModels
) -> DataFrame:
    """Score each download's samples with the current model, returning ``actual`` and ``predicted`` temperatures."""
    columns = ["line_id", "station_id", "fetched_at", "obs_date", "model_id"]
    current_models = CurrentModels.of(models)
    windows = build_download_samples(downloads, current_models.catalog).select(
        *columns, F.col("y").alias("actual"), "x"
    )
    demand = estimate_station_demand(
        current_models.catalog, downloads.groupBy(*STATION_KEYS).count()
    )
    return score(windows, current_models.with_weights(), ["line_id"], demand).select(
        *columns, "actual", "predicted"
    )


def stations_without_model(df: DataFrame, usable_models: DataFrame) -> DataFrame:
    """Return the stations in ``df`` that have no usable model, with their row count as ``n_rows``."""
    station_counts = df.groupBy(*STATION_KEYS).agg(F.count("*").alias("n_rows"))
    return station_counts.join(
        usable_models.select(*STATION_KEYS).distinct(), "station_id", "left_anti"
    )


def detect_range_drift(downloads: DataFrame, models: DataFrame) -> DataFrame:
    """Count the downloaded days outside each current model's fitted label range, and compute the expanded range."""
    label_scaler = F.element_at("scaler", -1)
    fitted_ranges = get_current_models(models).select(
        "station_id",
        "model_id",
        label_scaler["data_min"].alias("data_min"),
        label_scaler["data_max"].alias("data_max"),
    )
    temp = F.col("temp")
    n_below = F.count_if(temp < F.col("data_min"))
    n_above = F.count_if(temp > F.col("data_max"))
    return (
        fitted_ranges.join(deduplicate_downloads(downloads), "station_id", "left")
        .groupBy("station_id", "model_id")
        .agg(
            F.count(temp).alias("n_days"),
            n_below.alias("n_below"),
            n_above.alias("n_above"),
            F.try_divide(n_below + n_above, F.count(temp)).alias("share_outside"),
            F.min(F.least(temp, "data_min")).alias("new_min"),
            F.max(F.greatest(temp, "data_max")).alias("new_max"),
        )
    )


def _get_latest_windows(
    history: DataFrame, catalog: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return each station's ``last_date``, ``model_id`` and latest window, which is null if incomplete."""
    bucket_windows = []
    for max_lags, bucket_catalog, stations in bucket_by_lags(catalog):
        if stations is None:
            windows = latest_windows(history, max_lags, order_by).join(
                catalog, "station_id", "left"
            )
            bucket_windows.append(
                windows.where(F.col("n_lags").isNull() | (F.col("n_lags") <= max_lags))
            )
        else:
            bucket_history = salted_join(history, stations, STATION_KEYS, order_by)
            bucket_windows.append(
                latest_windows(bucket_history, max_lags, order_by).join(
                    bucket_catalog, "station_id"
                )
            )
    return reduce(DataFrame.unionByName, bucket_windows).select(
        *STATION_KEYS, "last_date", "model_id", _complete_window().alias("x")
    )


def _complete_window() -> Column:
    x = own_lags()
    return F.when((F.size(x) == F.col("n_lags")) & has_no_missing_values(x), x)


def _get_last_dates_as_of(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return the latest observation date on or before each station's ``as_of_date``, as ``last_date``.

    There is one row per station and date after aggregation, which bounds the size of each window partition.
    """
    observed = history.select(
        *STATION_KEYS,
        F.col("obs_date").alias("as_of_date"),
        F.col("obs_date").alias("last_date"),
    )
    dates = observed.unionByName(
        requests.select(*STATION_KEYS, "as_of_date"), allowMissingColumns=True
    )
    dates = dates.groupBy(*STATION_KEYS, "as_of_date").agg(
        F.max("last_date").alias("last_date")
    )
    return dates.withColumn(
        "last_date",
        F.max("last_date").over(
            Window.partitionBy(*STATION_KEYS).orderBy("as_of_date")
        ),
    )
