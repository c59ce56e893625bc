"""Score windows with stored models.

Windows are partitioned by model, so weights are transferred once per task rather than once per row. Models with many
rows are salted and replicated across several tasks. The model store is never broadcast, so it can be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, StructType

from seriescast.functions.scaling import (
    SCALER_ENTRY_FIELDS,
    Bounds,
    sort_scaler_entries,
)
from seriescast.operators.grouped import (
    GroupFunction,
    flatten_list_column,
    key_hash,
    map_groups,
    register_pickle_by_value,
)
from seriescast.operators.lstm import Network
from seriescast.operators.model_store import flatten_weights
from seriescast.operators.skew import SALT, Salting
from seriescast.session import get_task_count


def score(
    df: DataFrame,
    models: DataFrame,
    id_cols: Sequence[str],
    demand: DataFrame | None = None,
) -> DataFrame:
    """Forecast from each row's window ``x`` (degrees, oldest first) with the usable model given by ``model_id``.

    ``x`` is replaced by ``has_model``, the network's scaled ``output`` and ``predicted`` in degrees. The last two are
    null if the model or window is missing, or if the window length does not match the model's ``n_lags``. Any
    non-empty window is accepted when all scaler entries are identical.

    ``id_cols`` uniquely identify a row within a model. ``demand`` estimates the ``count`` of rows per ``model_id`` for
    skew handling; omit it only if no model can have many rows.
    """
    scored = score_paths(df, models, id_cols, 1, demand)
    return scored.withColumn("predicted", F.get("path", 0)).drop("path")


def score_recursive(
    df: DataFrame,
    models: DataFrame,
    id_cols: Sequence[str],
    horizon: int,
    demand: DataFrame | None = None,
) -> DataFrame:
    """Like ``score``, but feed each prediction back as input, returning a row per valid window and ``horizon`` step."""
    scored = score_paths(df, models, id_cols, horizon, demand)
    steps = scored.select("*", F.posexplode("path").alias("horizon", "predicted"))
    return steps.withColumn("horizon", F.col("horizon") + 1).drop(
        "has_model", "output", "path"
    )


def estimate_station_demand(
    models: DataFrame, station_counts: DataFrame | None
) -> DataFrame | None:
    """Estimate the number of rows per station model from the ``count`` of rows per station."""
    if station_counts is None:
        return None
    return models.select("model_id", "station_id").join(station_counts, "station_id")


def score_paths(
    df: DataFrame,
    models: DataFrame,
    id_cols: Sequence[str],
    horizon: int,
    demand: DataFrame | None = None,
) -> DataFrame:
    """Like ``score_recursive``, but return each row's predictions as an array ``path``, empty if it cannot be scored."""
    schema = StructType([field for field in df.schema if field.name != "x"])
    schema.add("has_model", BooleanType()).add("output", DoubleType()).add(
        "path", ArrayType(DoubleType())
    )
    return _map_by_model(
        df, models, id_cols, demand, partial(_score_group, horizon), schema
    )


def score_with_bounds(
    df: DataFrame,
    models: DataFrame,
    id_cols: Sequence[str],
    bounds: Sequence[Bounds],
    demand: DataFrame | None,
) -> DataFrame:
    """Forecast from each window with its model's own scaler (``saved``) and with each pair of ``bounds`` (``fixed``).

    Only windows whose length equals a usable model's ``n_lags`` are scored. ``model_id`` is the only input column kept.
    """
    schema = (
        StructType([df.schema["model_id"]])
        .add("saved", DoubleType())
        .add("fixed", ArrayType(DoubleType()))
    )
    return _map_by_model(
        df, models, id_cols, demand, partial(_score_group_with_bounds, bounds), schema
    )


def _map_by_model(
    df: DataFrame,
    models: DataFrame,
    id_cols: Sequence[str],
    demand: DataFrame | None,
    func: GroupFunction,
    schema: StructType,
) -> DataFrame:
    model_params = models.withColumn("scaler", sort_scaler_entries("scaler")).select(
        "model_id",
        "hidden_size",
        "num_layers",
        flatten_weights().alias("weights"),
        *(F.col("scaler")[field].alias(field) for field in SCALER_ENTRY_FIELDS),
    )
    n_tasks = get_task_count(df.sparkSession)
    salting = None if demand is None else Salting.for_demand(demand, ["model_id"])
    if salting is None:
        # Rows with a null model ID need no model, so spread them across all tasks.
        null_key_salt = F.pmod(F.hash(*id_cols), F.lit(n_tasks))
        df = df.withColumn(
            SALT, F.when(F.col("model_id").isNull(), null_key_salt).otherwise(0)
        )
        model_params = model_params.withColumn(SALT, F.lit(0))
    else:
        df = salting.scatter(df, id_cols)
        model_params = salting.replicate(model_params, heavy=True)
    partition_key = key_hash(["model_id"]) + F.col(SALT)
    return map_groups(
        df,
        model_params,
        ["model_id", SALT],
        id_cols,
        func,
        schema,
        partition_key,
        n_tasks,
    )


def _score_group(
    horizon: int, model: dict | None, chunks: Iterator[pa.Table]
) -> Iterator[dict]:
    network = model and _load_network(model)
    for chunk in chunks:
        values, lengths = flatten_list_column(chunk["x"])
        is_valid = _is_valid_window_length(model, lengths)
        output = np.zeros(len(is_valid))
        paths = np.empty(0)
        if is_valid.any():
            with np.errstate(all="ignore"):
                output[is_valid], paths = _forecast_windows(
                    network,
                    model,
                    values[is_valid.repeat(lengths)],
                    lengths[is_valid],
                    horizon,
                )
        path_offsets = np.concatenate([[0], np.cumsum(is_valid) * horizon])
        yield {
            **dict(zip(chunk.column_names, chunk.columns)),
            "has_model": np.full(len(is_valid), model is not None),
            "output": pa.array(output, mask=~is_valid),
            "path": pa.ListArray.from_arrays(path_offsets, paths.ravel()),
        }


def _score_group_with_bounds(
    bounds: Sequence[Bounds], model: dict | None, chunks: Iterator[pa.Table]
) -> Iterator[dict]:
    if model is None:
        return
    network = _load_network(model)
    ones = np.ones_like(model["lo"])
    scalers = [
        model,
        *(
            dict(zip(SCALER_ENTRY_FIELDS, np.outer([*pair, 0, 1], ones)))
            for pair in bounds
        ),
    ]
    for chunk in chunks:
        values, lengths = flatten_list_column(chunk["x"])
        is_valid = lengths == len(ones) - 1
        if is_valid.any():
            windows = values[is_valid.repeat(lengths)], lengths[is_valid]
            with np.errstate(all="ignore"):
                forecasts = np.hstack(
                    [
                        _forecast_windows(network, scaler, *windows, 1)[1]
                        for scaler in scalers
                    ]
                )
            fixed = pa.ListArray.from_arrays(
                len(bounds) * np.arange(len(forecasts) + 1), forecasts[:, 1:].ravel()
            )
            yield {
                "model_id": chunk["model_id"].filter(is_valid),
                "saved": forecasts[:, 0],
                "fixed": fixed,
            }


def _load_network(model: dict) -> Network:
    return Network(model["hidden_size"], model["num_layers"], np.float64).load(
        model["weights"]
    )


def _is_valid_window_length(model: dict | None, lengths: np.ndarray) -> np.ndarray:
    if model is None:
        return np.zeros(len(lengths), bool)
    is_uniform_scaler = all(
        (model[field] == model[field][0]).all() for field in SCALER_ENTRY_FIELDS
    )
    return lengths > 0 if is_uniform_scaler else lengths == len(model["lo"]) - 1


def _forecast_windows(
    network: Network,
    scaler: dict,
    values: np.ndarray,
    lengths: np.ndarray,
    horizon: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's first scaled output and its predictions. Scaling is done here because every step rescales."""
    data_min = scaler["data_min"]
    lo = scaler["lo"]
    scaled_range = scaler["hi"] - scaler["lo"]
    data_range = np.where(
        scaler["data_max"] == data_min, 1.0, scaler["data_max"] - data_min
    )
    end_offsets = np.cumsum(lengths)
    # Either every window has one value per lag, or all scaler entries are identical and the index does not matter.
    entry_idx = np.arange(len(values)) % (len(data_min) - 1)
    outputs, paths = np.empty((2, len(lengths), horizon))
    for step in range(horizon):
        scaled = (values - data_min[entry_idx]) / data_range[entry_idx] * scaled_range[
            entry_idx
        ] + lo[entry_idx]
        outputs[:, step] = network.ragged_outputs(scaled, lengths)
        paths[:, step] = (outputs[:, step] - lo[-1]) / scaled_range[-1] * data_range[
            -1
        ] + data_min[-1]
        values = np.roll(values, -1)
        values[end_offsets - 1] = paths[:, step]
    return outputs[:, 0], paths


register_pickle_by_value(__name__)
