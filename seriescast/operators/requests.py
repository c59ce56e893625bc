"""Validate and score forecast requests. Each has a model ID and a comma-separated window of temperatures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.functions.messages import format_forecast_message
from seriescast.functions.parsing import first_line, parse_numbers
from seriescast.functions.scaling import Bounds
from seriescast.functions.values import has_no_missing_values
from seriescast.operators.model_store import (
    filter_usable_models,
    with_fixed_bounds,
    with_validation_status,
)
from seriescast.operators.ordered import latest_n_per_group
from seriescast.operators.scoring import score, score_with_bounds

# The temperatures that the request service and the scheduled job scale to 0 and 1, regardless of the training data.
SERVICE_BOUNDS = (18.4, 30.6)
SCHEDULED_BOUNDS = (18.4, 32.2)


def validate(requests: DataFrame) -> DataFrame:
    """Parse each request into the window ``x``, or add an ``error`` and the position of the first non-numeric token."""
    tokens = F.col("_tokens")
    first_invalid_pos = F.array_position(F.transform(tokens, F.isnull), True).cast(
        "int"
    )
    validated = requests.withColumn("_tokens", parse_numbers("text_input")).withColumns(
        {
            "error": F.when(tokens.isNull(), "missing_input").when(
                ~has_no_missing_values(tokens), "bad_input"
            ),
            "n_tokens": F.array_size(tokens),
            "first_bad": F.when(~has_no_missing_values(tokens), first_invalid_pos),
            "x": F.when(has_no_missing_values(tokens), tokens),
        }
    )
    return validated.drop("_tokens")


def forecast_requests(
    requests: DataFrame, models: DataFrame, bounds: Bounds | None = None
) -> DataFrame:
    """Deduplicate and score requests, adding either ``predicted`` and ``n_values`` or an ``error``.

    Windows are scaled by the fixed ``bounds`` if given, otherwise by the scaler saved with the model.
    """
    return _validate_and_score(
        requests.distinct(),
        models,
        bounds,
        "request_id",
        requests.groupBy("model_id").count(),
    )


def forecast_request_files(
    files: DataFrame,
    models: DataFrame,
    bounds: Bounds | None,
    latest_only: bool = False,
) -> DataFrame:
    """Score the first line of each distinct file version, returning ``predicted`` and a ``message``, or an ``error``."""
    lines = files.withColumn("text_input", first_line("content")).drop("content")
    # Deduplicate because Spark's file stream repeats a batch's files if a name contains a glob character such as "[".
    versions = (
        latest_n_per_group(lines, ["file_path"], ["modified_at", "version_id"])
        if latest_only
        else lines.distinct()
    )
    responses = _validate_and_score(
        versions, models, bounds, "version_id", files.groupBy("model_id").count()
    )
    message = format_forecast_message("predicted").alias("message")
    return responses.select(
        "version_id", "file_path", "modified_at", "error", "predicted", message
    )


def merge_latest_responses(
    existing: DataFrame | None, responses: DataFrame
) -> DataFrame:
    """Upsert ``responses`` into ``existing``, keeping each file's ``latest`` version and latest ``answered`` one."""
    version_cols = ("modified_at", "version_id")
    answered = F.when(
        F.col("error").isNull(), F.struct(*version_cols, "predicted", "message")
    )
    updates = responses.select(
        "file_path",
        F.struct(*version_cols, "error").alias("latest"),
        answered.alias("answered"),
    )
    combined = updates if existing is None else updates.unionByName(existing)
    return combined.groupBy("file_path").agg(
        F.max("latest").alias("latest"), F.max("answered").alias("answered")
    )


def compare_fixed_bounds(
    requests: DataFrame, models: DataFrame, named_bounds: dict[str, Bounds]
) -> DataFrame:
    """Summarize, per model and pair of fixed bounds, how much forecasts differ from those using the saved scaler."""
    demand = requests.groupBy("model_id").count()
    windows = validate(
        requests.select("request_id", "model_id", "text_input").distinct()
    ).dropna(subset="x")
    inputs = windows.select("model_id", "request_id", "x")
    bounds = list(named_bounds.values())
    scored = score_with_bounds(
        inputs, filter_usable_models(models), ["request_id"], bounds, demand
    )
    forecasts_by_bounds = F.map_from_arrays(F.lit(list(named_bounds)), "fixed")
    comparisons = scored.select(
        "model_id", "saved", F.explode(forecasts_by_bounds).alias("bounds", "fixed")
    )
    diff = F.col("fixed") - F.col("saved")
    return comparisons.groupBy("model_id", "bounds").agg(
        F.count("*").alias("n_requests"),
        F.avg(diff).alias("mean_gap"),
        F.avg(F.abs(diff)).alias("mean_abs_gap"),
        F.max(F.abs(diff)).alias("max_abs_gap"),
    )


def model_usage(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Return request statistics and the state (usable, broken or unknown) of each stored or requested model ID."""
    with_model_id = requests.where(F.col("model_id").isNotNull())
    unique_requests = with_model_id.select(
        "request_id", "model_id", "client_ip", "received_at"
    ).distinct()
    usage = unique_requests.groupBy("model_id").agg(
        F.count("*").alias("n_requests"),
        F.count_distinct("client_ip").alias("n_clients"),
        F.max("received_at").alias("last_request_at"),
    )
    state = F.when(F.col("verdict") == "ok", "usable").otherwise("broken")
    stored_models = with_validation_status(models).select(
        "model_id", state.alias("state"), "hidden_size"
    )
    return stored_models.join(usage, "model_id", "full").fillna(
        {"state": "unknown", "n_requests": 0, "n_clients": 0}
    )


def _validate_and_score(
    requests: DataFrame,
    models: DataFrame,
    bounds: Bounds | None,
    id_col: str,
    demand: DataFrame,
) -> DataFrame:
    requested_models = filter_usable_models(models).join(
        demand.select("model_id"), "model_id", "left_semi"
    )
    scoring_models = (
        requested_models
        if bounds is None
        else with_fixed_bounds(requested_models, bounds)
    )
    scored = score(
        validate(requests).drop("first_bad"), scoring_models, [id_col], demand
    )
    error = (
        F.when(F.col("error") == "missing_input", F.col("error"))
        .when(~F.col("has_model"), "no_model")
        .when(F.col("predicted").isNull(), F.coalesce("error", F.lit("bad_length")))
    )
    n_values = F.when(F.col("predicted").isNotNull(), F.col("n_tokens"))
    return scored.select(
        *requests.columns, error.alias("error"), n_values.alias("n_values"), "predicted"
    )
