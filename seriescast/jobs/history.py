"""Jobs that ingest downloads and incrementally update the daily history and its samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.operators import csv_files, history, series
from seriescast.operators.history import RECENCY_COLUMNS, STATION_DAY_KEY
from seriescast.sources.scratch import materialize
from seriescast.sources.tables import TableLayout, Table, save


def get_history_table(spark: SparkSession, output: str) -> Table:
    """Return the history table, which keeps the latest download per station and day regardless of arrival order."""
    return Table(
        spark,
        f"{output}/history",
        TableLayout(
            keys=STATION_DAY_KEY, newest_by=RECENCY_COLUMNS, bucket_by="station_id"
        ),
    )


def ingest_files(files: DataFrame, output: str) -> DataFrame:
    """Append new CSV downloads to the ``lines`` table and return the full table.

    Parsed and quarantined lines go to the ``destination=typed`` and ``destination=quarantine`` partitions of the same
    table. Both are written in a single append, so each file is ingested atomically.
    """
    table = Table(
        files.sparkSession, f"{output}/lines", TableLayout(partition_by=["destination"])
    )
    is_loadable = F.col("verdict").isin(*csv_files.LOADABLE_STATUSES)
    destination = F.when(is_loadable, "typed").otherwise("quarantine")
    routing_columns = {
        "destination": destination,
        "line": F.when(~is_loadable, F.col("line")),
    }
    return table.append(
        csv_files.parse_lines(table.without_stored(files, "file_id")).withColumns(
            routing_columns
        )
    ).read()


def extract_series(
    observations: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Write each station's typed, indexed ``series``. Rows with invalid dates go to ``rejected``, or fail if strict."""
    series_df = save(
        series.station_series(observations, strict).with_position().rows,
        output,
        "series",
    )
    save(series.filter_invalid_dates(observations), output, "rejected")
    return series_df


def upsert_downloads(
    observations: DataFrame, downloads: DataFrame, output: str
) -> DataFrame:
    """Upsert downloads into the ``history`` table, initializing it from ``observations`` on the first run.

    Returns every station-day with its merge outcome. Rows that are not valid daily measurements go to ``rejected``.
    """
    history_table = _init_history_table(observations, output)
    deduped_df = materialize(history.deduplicate_downloads(downloads), "downloaded")
    save(history.get_rejected_rows(downloads).distinct(), output, "rejected")
    report_df = materialize(
        history.build_merge_report(history_table.read(), deduped_df), "merged"
    )
    history_table.upsert(deduped_df)
    return report_df


def refresh_samples(
    observations: DataFrame, downloads: DataFrame, output: str, n_lags: int = 7
) -> DataFrame:
    """Upsert downloads into ``history`` and the affected rows into ``samples``, and return the changed samples."""
    history_table = _init_history_table(observations, output)
    samples_table = Table(
        history_table.spark,
        f"{output}/samples",
        TableLayout(keys=STATION_DAY_KEY, bucket_by="station_id"),
    )
    if not samples_table.exists():
        samples_table.replace(history.build_daily_samples(history_table.read(), n_lags))
    deduped_df = materialize(history.deduplicate_downloads(downloads), "downloaded")
    affected_stations = deduped_df.select(*series.STATION_KEYS).distinct()
    changed_df = history.get_changed_samples(
        history_table.read(affected_stations),
        samples_table.read(affected_stations),
        deduped_df,
        n_lags,
    )
    saved_changes_df = save(changed_df, output, "changes")
    samples_table.upsert(saved_changes_df.drop("outcome"))
    history_table.upsert(deduped_df)
    return saved_changes_df


def roll_up_readings(readings: DataFrame, output: str) -> DataFrame:
    """Write per-sensor ``daily`` aggregates and a CSV ``export`` of the daily means for the training jobs."""
    daily_df = save(series.aggregate_daily_readings(readings), output, "daily")
    export_df = daily_df.select(
        "sensor_id", F.col("obs_date").cast("string"), "temp"
    ).toDF("station_id", "datetime", "temp")
    save(
        export_df,
        output,
        "export",
        TableLayout(format="csv", options={"header": "true"}),
    )
    return daily_df


def _init_history_table(observations: DataFrame, output: str) -> Table:
    table = get_history_table(observations.sparkSession, output)
    if not table.exists():
        save(history.get_rejected_rows(observations), output, "rejected_history")
        table.replace(history.observations_as_downloads(observations))
    return table
