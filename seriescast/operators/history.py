"""Maintain the daily history (one temperature per station and day) and detect changes from new downloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.functions.parsing import parse_date
from seriescast.functions.values import finite, is_finite
from seriescast.operators.ordered import OrderedSeries, latest_n_per_group
from seriescast.operators.samples import build_samples
from seriescast.operators.series import STATION_KEYS, filter_valid_dates

STATION_DAY_KEY = ["station_id", "obs_date"]
#: Deduplication keeps the record that ranks highest on these columns. Loaded history has nulls, which rank lowest.
RECENCY_COLUMNS = ("fetched_at", "line_id")


def deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Return the last loaded temperature per station and day. Missing values never overwrite a measurement."""
    valid_rows = _filter_valid_measurements(observations).select(
        *STATION_DAY_KEY, "temp", "obs_id"
    )
    return latest_n_per_group(valid_rows, STATION_DAY_KEY, ["obs_id"]).drop("obs_id")


def observations_as_downloads(observations: DataFrame) -> DataFrame:
    """Deduplicate observations into the ``deduplicate_downloads`` schema, ranked below any download."""
    null_recency_columns = {
        "fetched_at": F.lit(None).cast("timestamp"),
        "line_id": F.lit(None).cast("bigint"),
    }
    return deduplicate_observations(observations).withColumns(null_recency_columns)


def deduplicate_downloads(downloads: DataFrame) -> DataFrame:
    """Return the most recently downloaded valid temperature per station and day."""
    return latest_n_per_group(
        _filter_valid_measurements(downloads).select(
            *STATION_DAY_KEY, "temp", *RECENCY_COLUMNS
        ),
        STATION_DAY_KEY,
        RECENCY_COLUMNS,
    )


def merge_days(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``history``, keeping the latest record per station and day."""
    return latest_n_per_group(
        history.unionByName(updates), STATION_DAY_KEY, RECENCY_COLUMNS
    )


def get_rejected_rows(raw_rows: DataFrame) -> DataFrame:
    """Return the raw rows with an invalid date or missing temperature, with the rejection ``reason``."""
    reason = F.when(parse_date("datetime").isNull(), "bad_date").when(
        finite("temp").isNull(), "missing_temp"
    )
    return raw_rows.withColumn("reason", reason).where(F.col("reason").isNotNull())


def build_merge_report(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Return every row of the merged history with its ``previous_temp`` and merge ``outcome``."""
    record = F.struct(*RECENCY_COLUMNS, "temp")
    old, new = F.col("old"), F.col("new")
    joined = history.select(*STATION_DAY_KEY, record.alias("old")).join(
        updates.select(*STATION_DAY_KEY, record.alias("new")), STATION_DAY_KEY, "full"
    )
    merged = joined.select(
        *STATION_DAY_KEY,
        F.greatest(old, new)["temp"].alias("temp"),
        old["temp"].alias("previous_temp"),
    )
    return merged.withColumn(
        "outcome", _classify_change(F.col("previous_temp"), F.col("temp"))
    )


def to_daily_series(history: DataFrame) -> OrderedSeries:
    """Convert a daily history to per-station series. With one row per day, the date range bounds their length."""
    return OrderedSeries.short(history, STATION_KEYS, ["obs_date"])


def build_daily_samples(history: DataFrame, n_lags: int) -> DataFrame:
    """Build lagged samples from a daily history."""
    return build_samples(to_daily_series(history), n_lags).rows.select(
        *STATION_DAY_KEY, "x", "y"
    )


def get_changed_samples(
    history: DataFrame, stored_samples: DataFrame, updates: DataFrame, n_lags: int
) -> DataFrame:
    """Return the samples inserted or updated by merging ``updates`` into ``history``, with their ``outcome``.

    Lags are recomputed only for stations with updates, and samples are compared only from each station's earliest
    updated date onward.
    """
    updated_stations = updates.groupBy(*STATION_KEYS).agg(
        F.min("obs_date").alias("_since")
    )
    is_affected = F.col("obs_date") >= F.col("_since")
    merged = merge_days(
        history.join(updated_stations, "station_id", "left_semi"), updates
    )
    new_samples = (
        build_daily_samples(merged, n_lags)
        .join(updated_stations, "station_id")
        .where(is_affected)
    )
    old_samples = stored_samples.join(updated_stations, "station_id").where(is_affected)
    joined = new_samples.join(
        old_samples.select(*STATION_DAY_KEY, F.struct("x", "y").alias("_old")),
        STATION_DAY_KEY,
        "left",
    )
    outcome = _classify_change(F.col("_old"), F.struct("x", "y"))
    return joined.select(*STATION_DAY_KEY, "x", "y", outcome.alias("outcome")).where(
        F.col("outcome") != "unchanged"
    )


def _filter_valid_measurements(df: DataFrame) -> DataFrame:
    return filter_valid_dates(df.where(is_finite("temp")))


def _classify_change(old: Column, new: Column) -> Column:
    return (
        F.when(old.isNull(), "inserted")
        .when(old != new, "updated")
        .otherwise("unchanged")
    )
