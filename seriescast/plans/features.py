"""Lag feature, scaling, split and batching queries for daily and arbitrarily long time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.functions.splits import LONG_HOLDOUT, MINIMAL_HOLDOUT, SHORT_HOLDOUT
from seriescast.jobs import datasets
from seriescast.operators import samples
from seriescast.operators.ordered import OrderedSeries
from seriescast.operators.samples import N_LAGS, Features
from seriescast.operators.series import sensor_series, station_series, table_series
from seriescast.sources.readers import load
from seriescast.sources.scratch import new_scratch_path

_DAY = ("obs_id", "station_id", "obs_date")


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a training set with one min-max range per station and a chronological split."""
    training_df = datasets.prepare_training_set(
        load(spark, data_dir, "observations"), new_scratch_path(spark, "training-set")
    )
    return training_df.select(*_DAY, "pos", "split", "x", "y", "data_min", "data_max")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's temperature with its seven lag features, dropping incomplete rows."""
    return _load_station_samples(spark, data_dir).rows.select(
        *_DAY, "temp", *samples.lag_columns(N_LAGS)
    )


def block_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample with a matrix of the seven preceding samples (labels and lags)."""
    return samples.build_block_windows(
        _load_station_samples(spark, data_dir), N_LAGS
    ).select(*_DAY, "x", "y")


def block_window_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape scaled block windows into single-precision sequences of seven values with one label each."""
    scaled = samples.scaled_samples(
        _load_station_series(spark, data_dir), datasets.SHARED_SCALER_FEATURES
    )
    windows = samples.build_block_windows(scaled, N_LAGS, "x_scaled", "y_scaled")
    return samples.build_block_sequences(windows).select(
        "obs_id", "piece", "station_id", "x", "y"
    )


def split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's train/test/validation boundaries for the three standard holdout settings."""
    holdouts = [LONG_HOLDOUT, SHORT_HOLDOUT, MINIMAL_HOLDOUT]
    return samples.compute_split_points(
        _load_station_samples(spark, data_dir), holdouts, "obs_date"
    )


def shuffled_minibatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station's training samples to mini-batches of 64, reshuffling for each of ten epochs."""
    batched_df = samples.assign_shuffled_batches(
        _load_station_samples(spark, data_dir), LONG_HOLDOUT, epochs=10, batch_size=64
    )
    return batched_df.select(
        "obs_id", "epoch", "station_id", "n_train", "slot", "batch_no"
    )


def fit_minmax_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's per-feature and global min and max, and save them for later scoring."""
    return datasets.fit_scalers(
        load(spark, data_dir, "observations"), new_scratch_path(spark, "scalers")
    )


def scale_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-lag samples and min-max scale the label and each lag independently to [-1, 1]."""
    scaled = samples.scaled_samples(
        _load_station_series(spark, data_dir), Features(n_lags=5, lo=-1.0, hi=1.0)
    )
    return scaled.rows.select(
        *_DAY, F.col("x_scaled").alias("x"), F.col("y_scaled").alias("y")
    )


def scale_on_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale samples with bounds fitted on the training split only, and flag out-of-range samples."""
    features = Features(fit_on=LONG_HOLDOUT)
    return samples.scaled_samples(
        _load_station_series(spark, data_dir), features
    ).rows.select(
        "obs_id",
        "station_id",
        LONG_HOLDOUT.split().alias("split"),
        F.col("x_scaled").alias("x"),
        F.col("y_scaled").alias("y"),
        features.out_of_range().alias("out_of_range"),
    )


def long_series_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sensor reading with its position and seven lag features, for series of any length."""
    lagged = samples.with_lags(
        sensor_series(load(spark, data_dir, "sensor_readings")), N_LAGS
    ).with_position()
    return lagged.rows.select(
        "reading_id",
        "sensor_id",
        "pos",
        "read_at",
        "temp",
        *samples.lag_columns(N_LAGS),
    )


def long_series_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a training set of each sensor's scaled, split and batched samples."""
    series = sensor_series(load(spark, data_dir, "sensor_readings"))
    training_df = datasets.write_training_set(
        series, new_scratch_path(spark, "training-set")
    )
    return training_df.select(
        "reading_id", "sensor_id", "pos", "split", "batch_no", "x", "y"
    )


def single_series_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chronologically split samples from the events table, treated as one series with no key."""
    series = table_series(
        load(spark, data_dir, "events"),
        time="ts",
        value="value",
        tie_breaks=["event_id"],
    )
    indexed = samples.with_sample_positions(samples.build_samples(series, N_LAGS))
    return indexed.rows.select(
        "pos", "event_id", LONG_HOLDOUT.split().alias("split"), "x", "y"
    )


def _load_station_series(spark: SparkSession, data_dir: str) -> OrderedSeries:
    return station_series(load(spark, data_dir, "observations"))


def _load_station_samples(spark: SparkSession, data_dir: str) -> OrderedSeries:
    return samples.build_samples(_load_station_series(spark, data_dir), N_LAGS)
