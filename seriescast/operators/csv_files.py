"""Parse downloaded CSV files line by line, using each file's own header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.functions.parsing import (
    split_csv_fields,
    is_blank_reading,
    parse_date,
    parse_number,
    split_lines,
    unquote,
)
from seriescast.session import get_task_count

#: The ``verdict`` values of lines that can be loaded into the history.
LOADABLE_STATUSES = ("ok", "missing_temp")

_LARGE_FILE_BYTES = 1 << 20


def summarize_files(files: DataFrame) -> DataFrame:
    """Return each file's data row count, its column names, and whether these include ``datetime`` and ``temp``."""
    column_names = F.col("column_names")
    return _with_header(files).select(
        "file_id",
        "station_id",
        F.greatest(F.size("lines") - 1, F.lit(0)).cast("bigint").alias("n_rows"),
        F.size(column_names).alias("n_columns"),
        column_names,
        (
            F.array_contains(column_names, "datetime")
            & F.array_contains(column_names, "temp")
        ).alias("loadable"),
    )


def parse_lines(
    files: DataFrame, large_file_bytes: int = _LARGE_FILE_BYTES
) -> DataFrame:
    """Parse every data line into a validation status (``verdict``) and, where valid, ``obs_date`` and ``temp``.

    Small files are parsed by the task that read them. Lines from large files are repartitioned across all tasks.
    """
    is_large = F.octet_length("content") > large_file_bytes
    large_file_lines = _explode_data_lines(files.where(is_large)).repartition(
        get_task_count(files.sparkSession), "file_id", "line_no"
    )
    lines = _explode_data_lines(files.where(~is_large)).union(large_file_lines)
    raw_fields = lines.withColumn("fields", split_csv_fields("line")).withColumns(
        {"date_text": _field_at("date_at"), "temp_text": _field_at("temp_at")}
    )
    parsed = raw_fields.withColumns(
        {"obs_date": parse_date("date_text"), "temp": parse_number("temp_text")}
    )
    status = (
        F.when((F.col("date_at") < 0) | (F.col("temp_at") < 0), "bad_header")
        .when(F.size("fields") != F.col("n_columns"), "bad_shape")
        .when(F.col("obs_date").isNull(), "bad_date")
        .when(F.col("temp").isNotNull(), "ok")
        .when(is_blank_reading("temp_text"), "missing_temp")
        .otherwise("bad_temp")
    )
    return parsed.withColumn("verdict", status).select(
        "file_id",
        "line_no",
        "station_id",
        "fetched_at",
        "line",
        "verdict",
        F.when(F.col("verdict").isin(*LOADABLE_STATUSES), F.col("obs_date")).alias(
            "obs_date"
        ),
        F.when(F.col("verdict") == "ok", F.col("temp")).alias("temp"),
    )


def to_downloads(lines: DataFrame) -> DataFrame:
    """Convert loadable rows from ``parse_lines`` to the ``recent_observations`` schema.

    ``line_id`` is a composite key of ``file_id`` and ``line_no``.
    """
    return lines.where(F.col("verdict").isin(*LOADABLE_STATUSES)).select(
        F.struct("file_id", "line_no").alias("line_id"),
        "file_id",
        "station_id",
        "fetched_at",
        F.col("obs_date").cast("string").alias("datetime"),
        "temp",
    )


def _with_header(files: DataFrame) -> DataFrame:
    column_names = F.coalesce(
        F.transform(split_csv_fields(F.get("lines", 0)), unquote), F.array()
    )
    return files.withColumn("lines", split_lines("content")).withColumn(
        "column_names", column_names
    )


def _explode_data_lines(files: DataFrame) -> DataFrame:
    with_indices = _with_header(files).select(
        "file_id",
        "station_id",
        "fetched_at",
        "lines",
        F.size("column_names").alias("n_columns"),
        (F.array_position("column_names", "datetime") - 1).cast("int").alias("date_at"),
        (F.array_position("column_names", "temp") - 1).cast("int").alias("temp_at"),
    )
    lines = with_indices.select(
        "*", F.posexplode_outer("lines").alias("line_no", "line")
    ).drop("lines")
    return lines.where(F.col("line_no") > 0)


def _field_at(index_col: str) -> Column:
    return unquote(F.get("fields", F.col(index_col)))
