"""Backtest saved models and naive baselines on historical data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.functions.errors import bias, mae, mse, residual
from seriescast.functions.scaling import LABEL, scale
from seriescast.functions.splits import LONG_HOLDOUT, TEST, VAL, Cuts
from seriescast.functions.values import array_mean, integer_divide
from seriescast.operators.forecasting import build_download_samples, iter_lagged_series
from seriescast.operators.model_store import (
    CurrentModels,
    get_station_models,
    filter_usable_models,
)
from seriescast.operators.ordered import OrderedSeries
from seriescast.operators.samples import (
    is_complete,
    with_sample_positions,
    own_lags,
    build_samples,
)
from seriescast.operators.scoring import score, score_recursive, estimate_station_demand
from seriescast.operators.series import STATION_KEYS
from seriescast.operators.skew import salted_join, paged_cross_join
from seriescast.sources.scratch import materialize

STATION_MODEL_KEY = ["station_id", "model_id"]


def build_current_samples(
    series: OrderedSeries, current: CurrentModels, cuts: Cuts
) -> DataFrame:
    """Build the samples for each station's current model, with their position and ``split``."""
    return _build_split_samples(
        series,
        current.catalog.select(*STATION_MODEL_KEY, "n_lags", _label_scaler_entry()),
        cuts,
    )


def predictions(
    series: OrderedSeries, models: DataFrame, cuts: Cuts = LONG_HOLDOUT
) -> DataFrame:
    """Return the one-step forecast for every sample, using the station's current model and observed lags."""
    current = CurrentModels.of(models)
    scored = _score_with_current_models(
        series, build_current_samples(series, current, cuts), current, "split", "actual"
    )
    return scored.drop("has_model", "output").withColumn("residual", residual())


def errors_by_split(
    series: OrderedSeries, models: DataFrame, cuts: Cuts = LONG_HOLDOUT
) -> DataFrame:
    """Compute per-split errors for every usable station model: MAE and bias in degrees, and MSE in scaled units.

    Samples are shared between a station's models that use the same number of lags.
    """
    join_keys = ["station_id", "n_lags"]
    catalog = materialize(
        get_station_models(models).select(
            *join_keys, "model_id", _label_scaler_entry()
        ),
        "catalog",
    )
    shared_samples = _build_split_samples(
        series, catalog.select(*join_keys).distinct(), cuts, "n_lags"
    )
    model_demand = catalog.join(
        series.rows.groupBy(*STATION_KEYS).count(), "station_id"
    )
    join_demand = model_demand.groupBy(*join_keys).agg(F.sum("count").alias("count"))
    pairs = salted_join(shared_samples, catalog, join_keys, ["pos"], demand=join_demand)
    windows = pairs.select(
        *STATION_MODEL_KEY, "pos", "split", "actual", _scaled_label(), "x"
    )
    scored = score(windows, get_station_models(models), ["pos"], model_demand)
    return scored.groupBy("model_id", "split", "station_id").agg(
        F.count("*").alias("n_samples"),
        mae(residual()),
        bias(residual()),
        mse(residual("output", "y_scaled")).alias("mse_scaled"),
    )


def validation_loss(
    series: OrderedSeries,
    models: DataFrame,
    cuts: Cuts = LONG_HOLDOUT,
    batch_size: int = 64,
) -> DataFrame:
    """Compute the test split's loss as training reports it, alongside the per-sample MSE.

    The reported loss is an unweighted mean over batches, so a partial last batch counts as much as a full one.
    """
    current = CurrentModels.of(models)
    test_samples = build_current_samples(series, current, cuts).where(
        F.col("split") == TEST
    )
    batch_no = integer_divide(cuts.position_in_split(), batch_size).alias("batch_no")
    batches = (
        _score_with_current_models(
            series, test_samples, current, batch_no, _scaled_label()
        )
        .groupBy(*STATION_MODEL_KEY, "batch_no")
        .agg(
            F.count("*").alias("size"),
            mse(residual("output", "y_scaled")).alias("loss"),
        )
    )
    return batches.groupBy(*STATION_MODEL_KEY).agg(
        F.sum("size").alias("n_samples"),
        F.count("*").alias("n_batches"),
        F.avg("loss").alias("validation_loss"),
        (F.sum(F.col("loss") * F.col("size")) / F.sum("size")).alias("mse"),
    )


def baseline_forecasts() -> dict[str, Column]:
    """Return the naive one-step forecast expressions over the lag window ``x``, keyed by baseline name."""
    return {"persistence": F.element_at("x", -1), "window_mean": array_mean("x")}


def compute_baseline_errors(
    series: OrderedSeries, n_lags: int = 7, cuts: Cuts = LONG_HOLDOUT
) -> DataFrame:
    """Compute error metrics for each naive baseline, per series and split."""
    errors = [
        F.struct(
            F.lit(name).alias("baseline"),
            *(metric(residual(forecast, "y")) for metric in (mae, bias, mse)),
        )
        for name, forecast in baseline_forecasts().items()
    ]
    per_split = with_sample_positions(build_samples(series, n_lags)).rows.groupBy(
        *series.keys, cuts.split().alias("split")
    )
    summary = per_split.agg(
        F.count("*").alias("n_samples"), F.array(*errors).alias("errors")
    )
    per_baseline = summary.select("*", F.inline("errors"))
    return per_baseline.select(
        *series.keys, "split", "baseline", "n_samples", "mae", "bias", "mse"
    )


def compute_skill_scores(
    series: OrderedSeries, models: DataFrame, cuts: Cuts = LONG_HOLDOUT
) -> DataFrame:
    """Compare each current model's holdout MAE with the baselines. Positive ``skill`` means it beats persistence."""
    current = CurrentModels.of(models)
    holdout = build_current_samples(series, current, cuts).where(F.col("split") == VAL)
    baselines = baseline_forecasts()
    scored = _score_with_current_models(
        series,
        holdout,
        current,
        "actual",
        *(forecast.alias(name) for name, forecast in baselines.items()),
    )
    errors = scored.groupBy(*STATION_MODEL_KEY).agg(
        F.count("*").alias("n_samples"),
        mae(residual()).alias("model_mae"),
        *(mae(residual(name)).alias(f"{name}_mae") for name in baselines),
    )
    return errors.withColumn("skill", 1 - F.try_divide("model_mae", "persistence_mae"))


def errors_by_horizon(
    series: OrderedSeries,
    models: DataFrame,
    horizon: int = 7,
    cuts: Cuts = LONG_HOLDOUT,
) -> DataFrame:
    """Compute errors per horizon for recursive forecasts starting from every holdout sample."""
    with_leads = series.with_following("temp", horizon, "following")
    current = CurrentModels.of(models)
    holdout = build_current_samples(with_leads, current, cuts).where(
        F.col("split") == VAL
    )
    origins = holdout.select(
        *STATION_MODEL_KEY,
        "pos",
        F.array_prepend("following", F.col("y")).alias("actuals"),
        "x",
    )
    demand = estimate_station_demand(current.catalog, series.long_series())
    forecasts = score_recursive(
        origins, current.with_weights(), ["pos"], horizon, demand
    )
    pairs = forecasts.withColumn(
        "actual", F.element_at("actuals", F.col("horizon"))
    ).where(F.col("actual").isNotNull())
    return pairs.groupBy("station_id", "horizon", "model_id").agg(
        F.count("*").alias("n_pairs"), mae(residual()), bias(residual())
    )


def compare_on_downloads(downloads: DataFrame, models: DataFrame) -> DataFrame:
    """Rank each station's own models and all shared models by MAE on a common set of samples from its downloads."""
    catalog = materialize(
        filter_usable_models(models).select(*STATION_MODEL_KEY, "saved_at", "n_lags"),
        "catalog",
    )
    line_counts = downloads.groupBy(*STATION_KEYS).count()
    candidates = materialize(_get_candidate_models(line_counts, catalog), "candidates")

    common_samples = build_download_samples(
        downloads,
        candidates.select(
            *STATION_KEYS, F.col("common_lags").alias("n_lags")
        ).distinct(),
    )
    join_demand = candidates.groupBy(*STATION_KEYS).agg(F.sum("count").alias("count"))
    pairs = salted_join(
        common_samples.drop("n_lags"),
        candidates,
        STATION_KEYS,
        ["line_id"],
        demand=join_demand,
    )
    windows = pairs.select(
        *STATION_MODEL_KEY,
        "is_current",
        "line_id",
        F.col("y").alias("actual"),
        own_lags().alias("x"),
    )
    model_demand = candidates.groupBy("model_id").agg(F.sum("count").alias("count"))
    scored = score(windows, filter_usable_models(models), ["line_id"], model_demand)
    errors = scored.groupBy(*STATION_MODEL_KEY, "is_current").agg(
        F.count("*").alias("n_samples"), mae(residual())
    )
    # Round so that identical models tie: floating-point summation order affects the last digits of the MAE.
    errors = errors.withColumn("_level", F.round("mae", 10))
    ranking = OrderedSeries.of(
        errors, STATION_KEYS, ["_level", "model_id"], sized_like=candidates, costly=True
    )
    rank = (F.col("pos") + 1).cast("int").alias("place")
    return ranking.with_position().rows.select(
        *STATION_MODEL_KEY, "n_samples", "mae", rank, "is_current"
    )


def _get_candidate_models(stations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each station's own and shared models, with ``is_current`` and their maximum lag count, ``common_lags``."""
    own_models = catalog.where(F.col("station_id").isNotNull())
    shared_models = catalog.where(F.col("station_id").isNull())
    (max_shared_lags,) = shared_models.agg(F.max("n_lags")).first()
    summary = own_models.groupBy(*STATION_KEYS).agg(
        F.max("n_lags").alias("own_lags"),
        F.max(F.struct("saved_at", "model_id"))["model_id"].alias("current_id"),
    )
    common_lags = F.greatest("own_lags", F.lit(max_shared_lags)).alias("common_lags")
    stations = stations.join(summary, "station_id", "left").select(
        *stations.columns, "current_id", common_lags
    )
    with_shared = paged_cross_join(
        stations, shared_models.select("model_id", "n_lags"), STATION_KEYS
    )
    candidates = with_shared.unionByName(
        stations.join(own_models.drop("saved_at"), "station_id")
    )
    return candidates.withColumn(
        "is_current", F.col("model_id").eqNullSafe(F.col("current_id"))
    ).drop("current_id")


def _build_split_samples(
    series: OrderedSeries, catalog: DataFrame, cuts: Cuts, *subkeys: str
) -> DataFrame:
    """Build samples for each catalog row using its ``n_lags``. ``subkeys`` distinguish rows of the same station."""
    parts = (
        with_sample_positions(part.subdivide(*subkeys).where(is_complete())).rows
        for part in iter_lagged_series(series, catalog)
    )
    return reduce(DataFrame.unionByName, parts).withColumns(
        {"split": cuts.split(), "actual": F.col("y")}
    )


def _label_scaler_entry() -> Column:
    return F.get(F.filter("scaler", lambda entry: entry["feature"] == LABEL), 0).alias(
        "label_entry"
    )


def _scaled_label() -> Column:
    return scale(F.col("y"), F.col("label_entry")).alias("y_scaled")


def _score_with_current_models(
    series: OrderedSeries,
    samples: DataFrame,
    current: CurrentModels,
    *extra_cols: Column | str,
) -> DataFrame:
    windows = samples.select(*STATION_MODEL_KEY, *series.order, *extra_cols, "x")
    return score(
        windows,
        current.with_weights(),
        series.order,
        estimate_station_demand(current.catalog, series.long_series()),
    )
