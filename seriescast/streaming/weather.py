"""Streaming jobs that update history, forecasts and error metrics from incoming temperatures.

These jobs store their state in their output tables. Every merge keeps a maximum or minimum, so results are independent
of batch order and idempotent under replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriescast.jobs.history import get_history_table
from seriescast.operators import bulletins, forecasting, history, live_sensors
from seriescast.operators.history import RECENCY_COLUMNS
from seriescast.operators.model_store import CurrentModels
from seriescast.operators.samples import N_LAGS
from seriescast.operators.series import STATION_KEYS
from seriescast.operators.skew import salted_join
from seriescast.sources.scratch import cached
from seriescast.sources.tables import TableLayout, Table
from seriescast.streaming.runner import start


def upsert_downloads(
    downloads: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest temperature per station and day into ``history``, and invalid rows into ``rejected``."""
    history_table = get_history_table(downloads.sparkSession, output)
    rejected_table = Table(
        downloads.sparkSession, f"{output}/rejected", TableLayout(keys=["line_id"])
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        history_table.upsert(history.deduplicate_downloads(batch_df))
        rejected_table.upsert(history.get_rejected_rows(batch_df).distinct())

    return start(downloads, output, process_batch, every)


def next_day_forecasts(
    downloads: DataFrame, models: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each station's ``latest_days`` and upsert the resulting next-day forecast into ``forecasts``."""
    latest_days_table = Table(
        downloads.sparkSession, f"{output}/latest_days", TableLayout(keys=STATION_KEYS)
    )
    forecasts_table = Table(
        downloads.sparkSession, f"{output}/forecasts", TableLayout(keys=STATION_KEYS)
    )
    current_models = CurrentModels.of(models)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        station_keys_df = batch_df.select(*STATION_KEYS).distinct()
        daily_df = history.deduplicate_downloads(batch_df)
        if latest_days_table.exists():
            daily_df = history.merge_days(
                latest_days_table.read(station_keys_df).select(
                    *STATION_KEYS, F.inline("days")
                ),
                daily_df,
            )
        # With one row per day, each station's array is bounded by its date range even before slicing to the model window.
        newest_first = F.sort_array(
            F.collect_list(F.struct("obs_date", "temp", *RECENCY_COLUMNS)), asc=False
        )
        grouped_df = (
            daily_df.groupBy(*STATION_KEYS)
            .agg(newest_first.alias("days"))
            .join(current_models.catalog, "station_id", "left")
        )
        window = F.slice("days", 1, F.greatest("n_lags", F.lit(N_LAGS))).alias("days")
        with cached(grouped_df.select(*STATION_KEYS, window)) as latest_days_df:
            windows_df = latest_days_df.select(*STATION_KEYS, F.inline("days"))
            forecasts_df = forecasting.next_day(
                windows_df, current_models.of_stations(station_keys_df), ["obs_date"]
            )
            forecasts_table.upsert(
                forecasts_df.where(F.col("error").isNull()).drop("error")
            )
            latest_days_table.upsert(latest_days_df)

    return start(downloads, output, process_batch, every)


def forecast_errors(
    downloads: DataFrame, forecasts: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Update ``history`` and recompute the per-station, per-model ``errors`` for the stations in each batch."""
    history_table = get_history_table(downloads.sparkSession, output)
    layout = TableLayout(keys=["station_id", "model_name"], bucket_by="station_id")
    errors_table = Table(downloads.sparkSession, f"{output}/errors", layout)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        station_keys_df = batch_df.select(*STATION_KEYS).distinct()
        history_table.upsert(history.deduplicate_downloads(batch_df))
        joined_df = bulletins.with_actuals(
            salted_join(forecasts, station_keys_df, STATION_KEYS, ["forecast_id"]),
            history_table.read(station_keys_df),
        )
        errors_table.upsert(bulletins.errors_by_station(joined_df))

    return start(downloads, output, process_batch, every)


def sensor_state(
    readings: DataFrame, output: str, every: str | None = None, length: int = 7
) -> StreamingQuery:
    """Upsert each sensor's running bounds and latest scaled window into ``state``."""
    state_table = Table(
        readings.sparkSession, f"{output}/state", TableLayout(keys=["sensor_id"])
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        existing_df = (
            state_table.read(batch_df.select("sensor_id").distinct())
            if state_table.exists()
            else None
        )
        state_table.upsert(
            live_sensors.update_sensor_state(existing_df, batch_df, length)
        )

    return start(readings, output, process_batch, every)
