"""Readers that load tables, CSV exports, file directories and user input into the input schemas."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from seriescast.functions.parsing import split_csv_fields, parse_number, unquote
from seriescast.session import get_task_count
from seriescast.sources.folders import get_file_status, list_input_files
from seriescast.sources.schemas import SCHEMAS
from seriescast.sources.scratch import materialize
from seriescast.sources.tables import BATCH, BUCKET

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILES_PER_TASK = 2_000
_REQUIRED_COLUMNS = ("datetime", "temp")
# By default, Spark's file stream source ignores files more than a week older than the newest file.
_STREAM_OPTIONS = {"maxFileAge": "365000d", "recursiveFileLookup": True}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the input table ``name`` from a data directory."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def load_all(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load multiple input tables from a data directory."""
    return [load(spark, data_dir, name) for name in names]


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the input table ``name`` as a stream, whether it is a single file or a directory."""
    # The file source treats a plain path as a directory, but a glob pattern can also match a single file.
    return read_stream(spark, f"{data_dir}/{{{name}.parquet}}", name)


def read_stream(
    spark: SparkSession, path: str, name: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory, regardless of file age, using the schema of the table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(**_STREAM_OPTIONS)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)


def read_table(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Read a table and drop the internal partition columns added by the jobs."""
    return spark.read.load(path, format).drop(BATCH, BUCKET)


def read_history_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = True,
    station_per_file: bool = False,
) -> DataFrame:
    """Read CSV exports as ``observations``.

    Each file is parsed using its own header, which must include ``datetime`` and ``temp``. If ``schema`` is omitted,
    columns are inferred from the headers: ``observations`` columns get their declared types and the rest are strings.

    The station ID comes from a ``station_id`` column or partition directory. If neither exists, it defaults to 0 or,
    with ``station_per_file``, to a hash of the file name. If ``obs_id`` is missing, line order breaks ties between
    rows with the same date.

    Support for line breaks in quoted fields prevents Spark from splitting a file across tasks. Disable ``multiline``
    for very large files that have no such line breaks.
    """
    df = _read_csv(
        spark, path, schema, SCHEMAS["observations"], multiline, station_per_file
    )
    return _assign_row_ids(df, "obs_id")


def read_downloads_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = True,
    station_per_file: bool = False,
) -> DataFrame:
    """Read CSV exports as ``recent_observations``, following the same rules as ``read_history_csv``.

    If ``fetched_at`` is missing, each file is treated as one download, fetched at its modification time.
    """
    df = _read_csv(
        spark, path, schema, SCHEMAS["recent_observations"], multiline, station_per_file
    )
    if "fetched_at" not in df.columns:
        df = df.withColumns(
            {"fetched_at": F.col("_modified_at"), "file_id": F.xxhash64("_path")}
        )
    return _assign_row_ids(
        df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp")), "line_id"
    )


def read_weather_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of CSV downloads as ``weather_files``. Headers may differ between files.

    The station ID comes from a ``station_id=N`` directory in the file path and defaults to 0. Overwriting a file gives
    it a new ``file_id``.
    """
    path_station_id = F.regexp_extract("path", r"/station_id=(-?\d+)/", 1).try_cast(
        "bigint"
    )
    return _read_binary_files(spark, path).select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.coalesce(path_station_id, F.lit(0)).alias("station_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("fetched_at"),
        "content",
    )


def read_request_files(spark: SparkSession, path: str, model_id: str) -> DataFrame:
    """Read a directory's text files as ``request_files`` for one model. Overwritten files get a new ``version_id``."""
    return _read_binary_files(spark, path).select(
        F.xxhash64("path", "modificationTime", "content").alias("version_id"),
        F.col("path").alias("file_path"),
        F.lit(model_id).alias("model_id"),
        F.col("modificationTime").alias("modified_at"),
        "content",
    )


def create_requests(
    spark: SparkSession, windows: Sequence[str], model_id: str
) -> DataFrame:
    """Create ``forecast_requests`` from input windows such as ``"20.5, 21, 22"``, with IDs starting at 1."""
    df = spark.createDataFrame(
        list(enumerate(windows, start=1)), "request_id bigint, text_input string"
    )
    return df.select(
        "request_id",
        F.lit(None).cast("string").alias("client_ip"),
        F.lit(model_id).alias("model_id"),
        F.current_timestamp().alias("received_at"),
        "text_input",
    )


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file's ``path``, ``modificationTime`` and ``content``.

    Spark lists empty files but does not scan them, so they are added separately.
    """
    raw_df = spark.read.load(
        path,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        ignoreMissingFiles=True,
    )

    def strip_scheme(uri_col: str) -> Column:
        return F.regexp_replace(uri_col, r"^\w+:/+", "").alias("place")

    uris = list_input_files(raw_df)
    # Spark assigns only a few dozen files to each task, however small they are, so task startup overhead dominates.
    n_tasks = max(get_task_count(spark), len(uris) // _FILES_PER_TASK)
    listed_df = spark.createDataFrame(pa.table({"uri": pa.array(uris, pa.string())}))
    scanned_df = raw_df.select(strip_scheme("_metadata.file_path")).coalesce(n_tasks)
    skipped_df = listed_df.select("uri", strip_scheme("uri")).join(
        scanned_df, "place", "left_anti"
    )
    files_df = raw_df.select(
        "path", "modificationTime", F.col("content").cast("string")
    ).coalesce(n_tasks)
    if statuses := [get_file_status(spark, row.uri) for row in skipped_df.collect()]:
        empty_files_df = spark.createDataFrame(statuses, "path string, millis bigint")
        return files_df.union(
            empty_files_df.select("path", F.timestamp_millis("millis"), F.lit(""))
        )
    return files_df


def _read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None,
    default_schema: str,
    multiline: bool,
    station_per_file: bool,
) -> DataFrame:
    """Read CSV files, aligning columns by header name and adding each source file's ``_path`` and ``_modified_at``."""
    headers_df = materialize(_read_headers(spark, path), "headers")
    max_positions = (
        headers_df.select(F.posexplode("_names"))
        .groupBy("col")
        .agg(F.max("pos").alias("pos"))
    )
    max_positions = dict(max_positions.orderBy("pos", "col").collect())
    if schema is None:
        default_types = _field_types(default_schema)
        types = {
            name: default_types.get(name, StringType())
            for name in (*max_positions, *_REQUIRED_COLUMNS)
            if name
        }
    else:
        types = _field_types(schema)

    fields = [
        f"_field_{position}"
        for position in range(max(max_positions.values(), default=0) + 1)
    ]
    lines_df = spark.read.csv(
        path,
        ", ".join(f"{name} string" for name in fields),
        escape='"',
        multiLine=multiline,
    )
    partition_cols = lines_df.columns[len(fields) :]
    lines_df = lines_df.select(
        *partition_cols,
        F.array(*fields).alias("_fields"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("_modified_at"),
        F.monotonically_increasing_id().alias("_line"),
    )
    positions = F.array(
        *(F.array_position("_names", name).cast("int") - 1 for name in types)
    ).alias("_positions")
    header_error = F.raise_error(
        F.format_string("No header names datetime and temp in %s", "_path")
    )
    raw_cols = {
        name: F.get("_fields", F.coalesce("_positions", header_error)[index])
        for index, name in enumerate(types)
    }
    has_station_id = (
        F.array_contains("_names", "station_id") & F.lit("station_id" in types)
    ).alias("_names_station")
    df = lines_df.join(
        headers_df.select("_path", positions, has_station_id), "_path", "left"
    )
    df = df.where(
        ~F.array(*map(raw_cols.get, _REQUIRED_COLUMNS)).eqNullSafe(
            F.lit(list(_REQUIRED_COLUMNS))
        )
    )

    typed_cols = {
        name: raw_cols[name].try_cast(dtype)
        for name, dtype in types.items()
        if name not in partition_cols
    }
    df = df.withColumns(
        typed_cols
        | {"datetime": raw_cols["datetime"], "temp": parse_number(raw_cols["temp"])}
    )
    default_station_id = (
        F.xxhash64(F.substring_index("_path", "/", -1))
        if station_per_file
        else F.lit(0)
    )
    station_id = _column_or_default(
        df, "station_id", F.when(~F.col("_names_station"), default_station_id)
    ).cast("bigint")
    return df.withColumn("station_id", station_id).drop(
        "_fields", "_positions", "_names_station"
    )


def _read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's ``_path`` and column ``_names``. Only the first block of a large file is read."""
    lines_df = spark.read.text(path).where(F.col("_metadata.file_block_start") == 0)
    names = F.transform(
        split_csv_fields(F.ltrim("value", F.lit("\ufeff"))), unquote
    ).alias("_names")
    candidates_df = lines_df.where(F.col("value").contains("datetime")).select(
        F.col("_metadata.file_path").alias("_path"), names
    )
    valid_df = candidates_df.where(
        F.size(F.array_except(F.lit(list(_REQUIRED_COLUMNS)), "_names")) == 0
    )
    return valid_df.groupBy("_path").agg(F.min("_names").alias("_names"))


def _field_types(schema: StructType | str) -> dict[str, DataType]:
    return {
        field.name: field.dataType
        for field in (StructType.fromDDL(schema) if isinstance(schema, str) else schema)
    }


def _assign_row_ids(df: DataFrame, name: str) -> DataFrame:
    # Materialize to keep the generated IDs stable and avoid parsing the CSV again downstream.
    row_id = _column_or_default(df, name, F.col("_line"))
    return materialize(
        df.withColumn(name, row_id.cast("bigint")).drop(
            "_path", "_modified_at", "_line"
        ),
        "csv",
    )


def _column_or_default(df: DataFrame, name: str, default: Column) -> Column:
    """Return the column ``name``, falling back to ``default`` if it is missing or null."""
    return F.coalesce(name, default) if name in df.columns else default
