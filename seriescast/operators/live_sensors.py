"""Maintain the per-sensor state used for forecasting: the running min and max, and the latest readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.functions.scaling import scale
from seriescast.functions.values import is_finite
from seriescast.operators.ordered import latest_n_per_group

_READING_COLUMNS = ("read_at", "reading_id", "temp")


def update_sensor_state(
    previous_state: DataFrame | None, readings: DataFrame, window_size: int
) -> DataFrame:
    """Merge ``readings`` into each sensor's ``previous_state``. The update is idempotent for replayed readings.

    The state holds ``data_min``, ``data_max``, the ``latest`` readings, and their min-max scaled values as ``x``.
    """
    rows = readings.where(F.col("read_at").isNotNull() & is_finite("temp")).select(
        "sensor_id", *_READING_COLUMNS
    )
    ranges = rows.select(
        "sensor_id", F.col("temp").alias("data_min"), F.col("temp").alias("data_max")
    )
    if previous_state is not None:
        rows = rows.union(previous_state.select("sensor_id", F.inline("latest")))
        ranges = ranges.union(previous_state.select(*ranges.columns))
    bounds = ranges.groupBy("sensor_id").agg(
        F.min("data_min").alias("data_min"), F.max("data_max").alias("data_max")
    )
    windows = (
        latest_n_per_group(
            rows.distinct(), ["sensor_id"], _READING_COLUMNS, window_size
        )
        .groupBy("sensor_id")
        .agg(
            F.max("read_at").alias("last_read_at"),
            F.sort_array(F.collect_list(F.struct(*_READING_COLUMNS))).alias("latest"),
        )
    )
    scaler_params = {
        "data_min": F.col("data_min"),
        "data_max": F.col("data_max"),
        "lo": 0.0,
        "hi": 1.0,
    }
    scaled = F.transform("latest.temp", lambda temp: scale(temp, scaler_params))
    return bounds.join(windows, "sensor_id").withColumn("x", scaled)
