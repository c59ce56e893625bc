"""Build ordered temperature series from raw rows.

A series preserves duplicate dates and null temperatures, and date gaps are not filled: lags are measured in rows, not
days. Only rows without a valid date or timestamp are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.functions.parsing import parse_date
from seriescast.functions.times import utc_date
from seriescast.functions.values import has_no_missing_values, finite
from seriescast.operators.ordered import (
    OrderedSeries,
    first_n_per_group,
    latest_n_per_group,
    add_duplicate_index,
)
from seriescast.sources.scratch import materialize

STATION_KEYS = ("station_id",)
STATION_ORDER = ("obs_date", "obs_id")


def filter_valid_dates(df: DataFrame, strict: bool = False) -> DataFrame:
    """Return rows with a valid ``datetime``, parsed as ``obs_date``. If ``strict``, an invalid date fails the query."""
    date = parse_date("datetime")
    if strict:
        date = F.coalesce(
            date, F.raise_error(F.format_string("Invalid date: %s", "datetime"))
        )
    return df.where(date.isNotNull()).withColumn(
        "obs_date", F.col("datetime").try_cast("date")
    )


def filter_invalid_dates(df: DataFrame) -> DataFrame:
    """Return the rows that ``filter_valid_dates`` drops."""
    return df.where(parse_date("datetime").isNull())


def station_series(observations: DataFrame, strict: bool = False) -> OrderedSeries:
    """Build a daily series per station, ordered by date and then load order."""
    df = filter_valid_dates(observations, strict).select(
        "obs_id", "station_id", "obs_date", finite("temp").alias("temp")
    )
    return OrderedSeries.of(df, STATION_KEYS, STATION_ORDER, sized_like=observations)


def download_series(downloads: DataFrame) -> OrderedSeries:
    """Build a deduplicated series per download, ordered by date and then line.

    If a ``file_id`` column is present, each file is a separate download, even when files share a fetch time.
    """
    keys = [
        name
        for name in ("station_id", "fetched_at", "file_id")
        if name in downloads.columns
    ]
    df = filter_valid_dates(downloads).select(
        "line_id", *keys, "obs_date", finite("temp").alias("temp")
    )
    return OrderedSeries.of(
        df, keys, ("obs_date", "line_id"), distinct=True, sized_like=downloads
    )


def sensor_series(readings: DataFrame) -> OrderedSeries:
    """Build a deduplicated series per sensor, ordered by measurement time."""
    valid_df = readings.where(F.col("read_at").isNotNull())
    df = valid_df.select(
        "reading_id", "sensor_id", "read_at", finite("temp").alias("temp")
    )
    return OrderedSeries.of(
        df,
        ("sensor_id",),
        ("read_at", "reading_id"),
        distinct=True,
        sized_like=readings,
    )


def table_series(
    df: DataFrame,
    time: str,
    value: str,
    keys: Sequence[str] = (),
    tie_breaks: Sequence[str] = (),
) -> OrderedSeries:
    """Build series from any table, renaming ``value`` to ``temp``. Without keys, the whole table is one series.

    Rows are ordered by ``time``, ``tie_breaks`` and the value, nulls first. Duplicate rows are preserved.
    """
    valid_df = df.where(F.col(time).isNotNull())
    projected_df = valid_df.select(
        *keys, time, *tie_breaks, finite(F.col(value).cast("double")).alias("temp")
    )
    indexed_df = materialize(add_duplicate_index(projected_df, "copy_no"), "series")
    return OrderedSeries.of(indexed_df, keys, (time, *tie_breaks, "temp", "copy_no"))


def preview_series(observations: DataFrame, count: int = 5) -> DataFrame:
    """Return the first ``count`` rows of each station's series unchanged, with a zero-based index in ``pos``."""
    return first_n_per_group(
        filter_valid_dates(observations), STATION_KEYS, STATION_ORDER, count, "pos"
    ).withColumn("pos", F.col("pos") - 1)


def latest_windows(
    daily_df: DataFrame, length: int, order: Sequence[str] = STATION_ORDER
) -> DataFrame:
    """Collect each station's last ``length`` temperatures into ``x``, oldest first, with nulls for missing values."""
    latest_df = latest_n_per_group(
        daily_df.select(*STATION_KEYS, *order, finite("temp").alias("temp")),
        STATION_KEYS,
        order,
        length,
    )
    windows = latest_df.groupBy(*STATION_KEYS).agg(
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.sort_array(F.collect_list(F.struct(*order, "temp")))["temp"].alias("x"),
    )
    return windows.withColumn(
        "ready", (F.size("x") == length) & has_no_missing_values("x")
    )


def quality_report(observations: DataFrame, n_lags: int = 7) -> DataFrame:
    """Report the row count, data quality issues and number of usable samples per station."""
    # Keep rows with invalid dates so they are counted. They sort first and their temperature is set to null, so they
    # never contribute to a sample.
    date, temp = F.col("obs_date"), F.col("temp")
    df = observations.select(
        "station_id", "obs_id", parse_date("datetime").alias("obs_date"), "temp"
    )
    df = df.withColumn("temp", F.when(date.isNotNull(), finite(temp)))
    series = OrderedSeries.of(df, STATION_KEYS, STATION_ORDER).with_columns(
        day=F.struct(date, temp)
    )
    lags = F.col("before")
    gap_days = F.greatest(
        F.datediff(date, lags[n_lags - 1]["obs_date"]) - 1, F.lit(0)
    ).cast("bigint")
    return (
        series.with_previous("day", n_lags, "before")
        .rows.groupBy(*STATION_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(date.isNull()).alias("n_bad_dates"),
            F.count_if(date.isNotNull() & temp.isNull()).alias("n_missing_temps"),
            F.count_if(date == lags[n_lags - 1]["obs_date"]).alias("n_repeats"),
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
            F.sum(gap_days).alias("n_absent_days"),
            F.max(gap_days).alias("longest_gap"),
            F.count_if(temp.isNotNull() & has_no_missing_values(lags["temp"])).alias(
                "n_samples"
            ),
        )
    )


def aggregate_daily_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate sub-daily readings and aggregate them to one row per sensor and UTC day."""
    valid_df = readings.where(F.col("read_at").isNotNull())
    df = valid_df.select(
        "reading_id",
        "sensor_id",
        utc_date("read_at").alias("obs_date"),
        finite("temp").alias("temp"),
    )
    return (
        df.distinct()
        .groupBy("sensor_id", "obs_date")
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(F.col("temp").isNull()).alias("n_missing"),
            F.avg("temp").alias("temp"),
            F.min("temp").alias("temp_min"),
            F.max("temp").alias("temp_max"),
        )
    )
