"""Run a forecasting job on tables, CSV files or a stream, and write the results to an output directory."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seriescast.functions.splits import Cuts
from seriescast.jobs import (
    datasets,
    history,
    reporting,
    serving,
    sweeps,
    training,
    upkeep,
)
from seriescast.operators import requests
from seriescast.operators.series import sensor_series, station_series
from seriescast.plans.catalog import collect_queries
from seriescast.session import build_session
from seriescast.sources import readers
from seriescast.sources.tables import save
from seriescast.streaming import monitoring, weather
from seriescast.streaming import serving as live_serving

#: Maps each command to its job and input tables, in argument order. Streaming jobs read the first table as a stream.
COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {
    "ingest": (history.ingest_files, ["weather_files"]),
    "extract": (history.extract_series, ["observations"]),
    "upsert": (history.upsert_downloads, ["observations", "recent_observations"]),
    "refresh-samples": (
        history.refresh_samples,
        ["observations", "recent_observations"],
    ),
    "roll-up": (history.roll_up_readings, ["sensor_readings"]),
    "prepare": (datasets.prepare_training_set, ["observations"]),
    "prepare-sensors": (datasets.write_training_set, ["sensor_readings"]),
    "fit-scalers": (datasets.fit_scalers, ["observations"]),
    "train": (training.train_and_forecast, ["observations"]),
    "train-and-score": (
        training.train_and_score_downloads,
        ["observations", "recent_observations"],
    ),
    "train-in-stages": (training.train_in_stages, ["observations"]),
    "train-shared": (training.fit_shared_model, ["observations"]),
    "train-sensors": (training.fit_models, ["sensor_readings"]),
    "train-smallest": (sweeps.fit_smallest, ["observations", "sweep_configs"]),
    "sweep": (sweeps.tracked_sweep, ["observations", "sweep_configs"]),
    "live-sweep": (sweeps.live_sweep, ["observations", "sweep_configs"]),
    "select": (sweeps.select_and_forecast, ["observations", "sweep_configs"]),
    "fine-tune": (upkeep.fine_tune, ["recent_observations", "saved_models"]),
    "retrain": (
        upkeep.retrain_degraded,
        ["observations", "recent_observations", "saved_models"],
    ),
    "publish": (serving.publish_models, ["saved_models"]),
    "validate": (serving.validate_requests, ["forecast_requests"]),
    "serve": (serving.serve_requests, ["forecast_requests", "saved_models"]),
    "forecast-files": (serving.forecast_from_files, ["request_files", "saved_models"]),
    "forecast": (serving.forecast_next_day, ["observations", "saved_models"]),
    "score": (serving.score_downloads, ["recent_observations", "saved_models"]),
    "ledger": (reporting.write_ledger, ["training_runs", "run_metrics"]),
    "promote": (
        reporting.promote_models,
        ["saved_models", "training_runs", "run_metrics"],
    ),
    "client-metrics": (reporting.export_client_metrics, ["request_log"]),
    "stream-files": (
        live_serving.forecast_from_files,
        ["request_files", "saved_models"],
    ),
    "stream-messages": (live_serving.follow_files, ["request_files", "saved_models"]),
    "stream-requests": (
        live_serving.serve_requests,
        ["forecast_requests", "saved_models"],
    ),
    "stream-client-metrics": (monitoring.client_metrics, ["request_log"]),
    "stream-windows": (monitoring.metric_windows, ["request_log"]),
    "stream-progress": (monitoring.run_progress, ["run_metrics"]),
    "stream-upsert": (weather.upsert_downloads, ["recent_observations"]),
    "stream-forecast": (
        weather.next_day_forecasts,
        ["recent_observations", "saved_models"],
    ),
    "stream-errors": (
        weather.forecast_errors,
        ["recent_observations", "issued_forecasts"],
    ),
    "stream-sensors": (weather.sensor_state, ["sensor_readings"]),
}

_CSV_READERS = {
    "observations": readers.read_history_csv,
    "recent_observations": readers.read_downloads_csv,
}
_CSV_OPTIONS = ("csv", "schema", "splittable", "by_file")
_FOLDER_INPUTS = ("weather_files", "request_files")
_SERIES_BUILDERS = {"observations": station_series, "sensor_readings": sensor_series}
_INT_RECIPE_OPTIONS = (
    "hidden_size",
    "num_layers",
    "epochs",
    "batch_size",
    "seed",
    "steps_between_averages",
)
_RECIPE_OPTIONS = {"lr": float} | dict.fromkeys(_INT_RECIPE_OPTIONS, int)


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    result = options.run(SparkSession.getActiveSession() or build_session(), options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        result.show(truncate=60)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="seriescast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, tables) in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "'")
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        streamed = tables[0] if name.startswith("stream-") else None
        for table in tables:
            _add_input_arguments(job_parser, table, table == streamed)
        job_parser.add_argument(
            "--output", required=True, help="the folder for the job's tables"
        )
        _add_setting_arguments(job_parser, _get_parameter_defaults(job))
        job_parser.set_defaults(run=partial(_run_job, job, tables, streamed))

    predict_parser = subparsers.add_parser(
        "predict", help="Forecast from windows typed on the command line."
    )
    predict_parser.add_argument(
        "windows", nargs="+", help='temperatures, oldest first, such as "20.5,21,22"'
    )
    predict_parser.add_argument("--saved-models", required=True)
    predict_parser.add_argument("--model-id", required=True)
    predict_parser.set_defaults(run=_predict)

    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a folder of input tables."
    )
    query_parser.add_argument(
        "name", choices=collect_queries(), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--data",
        required=True,
        help="the folder that holds the tables as <name>.parquet",
    )
    query_parser.add_argument(
        "--output", help="a folder in which to keep the result under the query's name"
    )
    query_parser.set_defaults(run=_run_query)

    show_parser = subparsers.add_parser("show", help="Print the first rows of a table.")
    show_parser.add_argument("path")
    show_parser.add_argument("--format", default="parquet")
    show_parser.set_defaults(
        run=lambda spark, options: readers.read_table(
            spark, options.path, options.format
        )
    )
    return parser


def _add_input_arguments(parser: ArgumentParser, table: str, streamed: bool) -> None:
    if table == "sweep_configs":
        parser.add_argument(
            _to_cli_flag(table),
            metavar="PATH",
            help="a table; by default the standard six configurations",
        )
        return
    flag = _to_cli_flag(table)
    input_group = parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        flag,
        metavar="PATH",
        help="a folder where Parquet files arrive" if streamed else "a table",
    )
    if table in _CSV_READERS and not streamed:
        input_group.add_argument(
            f"{flag}-csv", metavar="PATH", help="CSV files with a header"
        )
        parser.add_argument(
            f"{flag}-schema",
            metavar="DDL",
            help="the CSV files' columns; inferred by default",
        )
        parser.add_argument(
            f"{flag}-splittable",
            action="store_true",
            help="no CSV field holds a line break",
        )
        parser.add_argument(
            f"{flag}-by-file",
            action="store_true",
            help="each file without a station_id is a station",
        )
    if table in _FOLDER_INPUTS:
        input_group.add_argument(
            "--folder", metavar="PATH", help="the files themselves"
        )
    if table == "request_files":
        parser.add_argument(
            "--model-id", help="the model that answers the files in --folder"
        )


def _add_setting_arguments(parser: ArgumentParser, defaults: dict) -> None:
    """Add CLI options for each job parameter that has a default value."""
    for name, default in defaults.items():
        if name == "every":
            parser.add_argument(
                "--every",
                default=default,
                help='keep running at an interval such as "2 minutes"',
            )
            parser.add_argument(
                "--drain",
                dest="every",
                action="store_const",
                const=None,
                default=default,
            )
        elif name == "max_delay":
            parser.add_argument(
                "--max-delay",
                help='bound the state by dropping rows later than, say, "3 days"',
            )
        elif name == "bounds":
            parser.add_argument(
                "--bounds",
                nargs=2,
                type=float,
                default=default,
                help="the values scaled to 0 and 1",
            )
            parser.add_argument(
                "--saved-scaler",
                dest="bounds",
                action="store_const",
                const=None,
                default=default,
            )
        elif name == "stops":
            parser.add_argument(
                "--stops", nargs="*", type=int, default=default, metavar="EPOCHS"
            )
        elif name == "features":
            parser.add_argument("--n-lags", type=int, default=default.n_lags)
        elif name == "recipe":
            for field, field_type in _RECIPE_OPTIONS.items():
                parser.add_argument(
                    _to_cli_flag(field),
                    type=field_type,
                    default=getattr(default, field),
                )
            parser.add_argument("--cuts", nargs=2, type=float, default=default.cuts)
        elif name == "cuts":
            parser.add_argument("--cuts", nargs=2, type=float, default=default)
        elif isinstance(default, bool):
            parser.add_argument(_to_cli_flag(name), action="store_true")
        else:
            parser.add_argument(_to_cli_flag(name), type=type(default), default=default)


def _run_job(
    job: Callable,
    tables: Sequence[str],
    streamed: str | None,
    spark: SparkSession,
    options: Namespace,
) -> DataFrame | StreamingQuery:
    cli_args = vars(options)
    inputs = [
        _read_input(spark, cli_args, table, table == streamed) for table in tables
    ]
    if "series" in inspect.signature(job).parameters:
        inputs[0] = _SERIES_BUILDERS[tables[0]](inputs[0])
    settings = {
        name: _resolve_setting(name, default, cli_args)
        for name, default in _get_parameter_defaults(job).items()
    }
    return job(*inputs, options.output, **settings)


def _read_input(
    spark: SparkSession, cli_args: dict, table: str, streamed: bool
) -> live_serving.FileVersions:
    if cli_args[table]:
        return (
            readers.read_stream(spark, cli_args[table], table)
            if streamed
            else readers.read_table(spark, cli_args[table])
        )
    if table in _CSV_READERS:
        path, schema, splittable, by_file = (
            cli_args[f"{table}_{option}"] for option in _CSV_OPTIONS
        )
        return _CSV_READERS[table](
            spark, path, schema, multiline=not splittable, station_per_file=by_file
        )
    if table == "sweep_configs":
        return sweeps.standard_configs(spark)
    if table == "weather_files":
        return readers.read_weather_files(spark, cli_args["folder"])
    if cli_args["model_id"] is None:
        raise SystemExit("--folder needs --model-id")
    read_current_files = partial(
        readers.read_request_files, spark, cli_args["folder"], cli_args["model_id"]
    )
    return read_current_files if streamed else read_current_files()


def _resolve_setting(name: str, default: object, cli_args: dict) -> object:
    if name == "recipe":
        return replace(
            default,
            cuts=Cuts(*cli_args["cuts"]),
            **{field: cli_args[field] for field in _RECIPE_OPTIONS},
        )
    if name == "features":
        return replace(
            default,
            n_lags=cli_args["n_lags"],
            fit_on=default.fit_on and Cuts(*cli_args["cuts"]),
        )
    return Cuts(*cli_args[name]) if name == "cuts" else cli_args[name]


def _predict(spark: SparkSession, options: Namespace) -> DataFrame:
    requests_df = readers.create_requests(spark, options.windows, options.model_id)
    results_df = requests.forecast_requests(
        requests_df, readers.read_table(spark, options.saved_models)
    )
    return results_df.orderBy("request_id").select("text_input", "error", "predicted")


def _run_query(spark: SparkSession, options: Namespace) -> DataFrame:
    result_df = collect_queries()[options.name](spark, options.data)
    return (
        save(result_df, options.output, options.name) if options.output else result_df
    )


def _get_parameter_defaults(job: Callable) -> dict:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
