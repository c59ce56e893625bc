"""Jobs that serve requests and generate forecasts using saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.functions.messages import (
    format_forecast_response,
    escape_tsv_field,
    format_response_field,
)
from seriescast.functions.scaling import Bounds
from seriescast.operators import forecasting, requests
from seriescast.operators.model_store import (
    CurrentModels,
    with_validation_status,
    with_identity_scaler,
)
from seriescast.operators.requests import SCHEDULED_BOUNDS, SERVICE_BOUNDS
from seriescast.operators.scoring import score
from seriescast.operators.series import filter_valid_dates
from seriescast.sources.scratch import WIDE_ROW_OPTIONS
from seriescast.sources.tables import TableLayout, Table, save

_PROBE_INPUT = 0.5


def validate_requests(pending: DataFrame, output: str) -> DataFrame:
    """Deduplicate and validate requests, writing all of them to ``checked`` and invalid ones to ``quarantine``."""
    validated_df = save(
        requests.validate(pending.select("request_id", "text_input").distinct()),
        output,
        "checked",
    )
    save(validated_df.where(F.col("error").isNotNull()).drop("x"), output, "quarantine")
    return validated_df


def serve_requests(
    pending: DataFrame,
    models: DataFrame,
    output: str,
    bounds: Bounds | None = SERVICE_BOUNDS,
) -> DataFrame:
    """Serve forecast requests, writing JSON results to ``responses`` and failed requests to ``rejected``.

    Pass ``bounds=None`` to use each model's saved scaler and avoid training-serving skew.
    """
    requests_df = pending.select("request_id", "model_id", "text_input")
    results_df = save(
        requests.forecast_requests(requests_df, models, bounds), output, "answers"
    )
    save(select_responses(results_df), output, "responses", TableLayout(format="json"))
    save(select_rejections(results_df), output, "rejected")
    return results_df.withColumn("response", format_forecast_response("predicted"))


def select_responses(results_df: DataFrame) -> DataFrame:
    """Return the successful results in the client response schema."""
    return results_df.where(F.col("error").isNull()).select(
        "request_id", format_response_field("predicted")
    )


def select_rejections(results_df: DataFrame) -> DataFrame:
    """Return the failed requests with their original input and error."""
    return results_df.where(F.col("error").isNotNull()).drop(
        "n_values", "predicted", "message"
    )


def forecast_from_files(
    files: DataFrame,
    models: DataFrame,
    output: str,
    bounds: Bounds | None = SCHEDULED_BOUNDS,
) -> DataFrame:
    """Forecast from the latest version of each request file. Designed to run on a schedule at any frequency.

    Each run overwrites ``results``, ``failed`` and the ``messages`` text output (one ``path<TAB>message`` per line).
    """
    results_df = save(
        requests.forecast_request_files(files, models, bounds, latest_only=True),
        output,
        "results",
    )
    publish_messages(results_df, output)
    save(select_rejections(results_df), output, "failed")
    return results_df


def publish_messages(results_df: DataFrame, output: str) -> None:
    """Overwrite the ``messages`` text output with one ``path<TAB>message`` line per result that has a message."""
    line = F.concat_ws("\t", escape_tsv_field("file_path"), "message").alias("value")
    save(
        results_df.where(F.col("message").isNotNull()).select(line),
        output,
        "messages",
        TableLayout(format="text"),
    )


def score_downloads(downloads: DataFrame, models: DataFrame, output: str) -> DataFrame:
    """Score new downloads with the current models, writing ``predictions`` and ``stations_without_model``."""
    current_models = CurrentModels.of(models)
    save(
        forecasting.stations_without_model(downloads, current_models.catalog),
        output,
        "stations_without_model",
    )
    return save(
        forecasting.score_downloads(downloads, current_models), output, "predictions"
    )


def forecast_next_day(
    observations: DataFrame, models: DataFrame, output: str
) -> DataFrame:
    """Write each station's next-day forecast to ``latest`` and upsert the successful ones into ``forecasts``."""
    latest_df = save(
        forecasting.next_day(filter_valid_dates(observations), models), output, "latest"
    )
    layout = TableLayout(keys=["station_id", "target_date"], bucket_by="target_date")
    forecasts_table = Table(latest_df.sparkSession, f"{output}/forecasts", layout)
    forecasts_table.upsert(latest_df.where(F.col("error").isNull()).drop("error"))
    return latest_df


def publish_models(models: DataFrame, output: str) -> DataFrame:
    """Write valid models to ``models`` and invalid ones to ``quarantine``.

    Returns each model's validation status. As a smoke test that published models load, the report also includes
    their parameter count and their output for a fixed input.
    """
    validated_df = with_validation_status(models)
    layout = TableLayout(options=WIDE_ROW_OPTIONS)
    published_df = save(
        validated_df.where(F.col("verdict") == "ok").drop("verdict"),
        output,
        "models",
        layout,
    )
    quarantined_df = save(
        validated_df.where(F.col("verdict") != "ok"), output, "quarantine", layout
    )
    probes_df = published_df.select(
        "model_id",
        F.aggregate(
            F.map_values("weights"),
            F.lit(0).cast("bigint"),
            lambda acc, w: acc + F.size(w),
        ).alias("n_params"),
        F.array_repeat(F.lit(_PROBE_INPUT), F.col("n_lags")).alias("x"),
    )
    scored_df = score(probes_df, with_identity_scaler(published_df), ["model_id"])
    report_df = scored_df.select(
        "model_id",
        F.lit("ok").alias("verdict"),
        "n_params",
        F.col("output").alias("probe_output"),
    )
    return report_df.unionByName(
        quarantined_df.select("model_id", "verdict"), allowMissingColumns=True
    )
