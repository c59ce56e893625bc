"""Brute-force reference implementations of the model queries, independent of the library under test."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

WHITESPACE = " \t\n\v\f\r"


@cache
def table(data_dir: str, name: str) -> list[dict]:
    """Read an input table, deduplicated on its first column."""
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )
    return list({next(iter(row.values())): row for row in rows}.values())


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for (path,) in conn.sql(f"FROM glob('{data_dir}/*.parquet')").fetchall():
            conn.read_parquet(path).create_view(
                path.rsplit("/", 1)[1].removesuffix(".parquet")
            )
        return pa.table(conn.sql(sql).arrow())


def group_rows(rows: Iterable[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return dict(groups)


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def mean(values: Iterable[float]) -> float | None:
    values = list(values)
    return math.fsum(values) / len(values) if values else None


def all_finite(*values: float | None) -> bool:
    return all(value is not None and math.isfinite(value) for value in values)


def parse_date(text: str | None) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text or "")
            else None
        )
    except ValueError:
        return None


def parse_window(text: str) -> list[float] | None:
    tokens = [token.strip(WHITESPACE) for token in text.split(",")]
    try:
        values = [
            float(token) if set(token) <= set("0123456789+-.eE") else None
            for token in tokens
        ]
    except ValueError:
        return None
    return values if all_finite(*values) else None


def build_series(rows: list[dict], tiebreaker_col: str, *keys: str) -> dict:
    valid_rows = [
        row | {"obs_date": parse_date(row["datetime"])}
        for row in rows
        if parse_date(row["datetime"])
    ]
    return group_rows(
        sorted(valid_rows, key=lambda row: (row["obs_date"], row[tiebreaker_col])),
        *keys,
    )


def stations(data_dir: str) -> dict[int, list[dict]]:
    return build_series(table(data_dir, "observations"), "obs_id", "station_id")


def samples(
    rows: list[dict], n_lags: int, split_fractions: tuple[float, float] = (0.7, 0.85)
) -> list[dict]:
    temps = [row["temp"] for row in rows]
    valid_indices = [
        index
        for index in range(n_lags, len(rows))
        if all_finite(*temps[index - n_lags : index + 1])
    ]
    train_end, test_end = (
        int(fraction * len(valid_indices)) for fraction in split_fractions
    )
    return [
        rows[index]
        | {
            "x": temps[index - n_lags : index],
            "actual": temps[index],
            "ahead": temps[index : index + 7],
        }
        | {"split": "train" if pos < train_end else "test" if pos < test_end else "val"}
        for pos, index in enumerate(valid_indices)
    ]


def download_samples(data_dir: str, station_id: int, n_lags: int) -> list[dict]:
    station_rows = [
        row
        for row in table(data_dir, "recent_observations")
        if row["station_id"] == station_id
    ]
    return [
        sample
        for rows in build_series(station_rows, "line_id", "fetched_at").values()
        for sample in samples(rows, n_lags)
    ]


def validate_model(model: dict) -> str:
    units = model["hidden_size"]
    layers = model["num_layers"]
    lags = model["n_lags"]
    weights = model["weights"] or {}
    scaler = model["scaler"] or []
    if min(units, layers, lags) < 1 or len(weights) != 4 * layers + 2:
        return "bad_weights"
    sizes = {"fc.weight": units, "fc.bias": 1}
    for k in range(layers):
        sizes |= {
            f"lstm.weight_ih_l{k}": 4 * units * (units if k else 1),
            f"lstm.weight_hh_l{k}": 4 * units * units,
        }
        sizes |= {f"lstm.bias_ih_l{k}": 4 * units, f"lstm.bias_hh_l{k}": 4 * units}
    if {
        name: len(tensor)
        for name, tensor in weights.items()
        if tensor and all_finite(*tensor)
    } != sizes:
        return "bad_weights"
    valid_entries = [
        e
        for e in scaler
        if e
        and all_finite(e["data_min"], e["data_max"], e["lo"], e["hi"])
        and e["lo"] < e["hi"]
    ]
    if len(scaler) != lags + 1 or {e["feature"] for e in valid_entries} != {
        "temp",
        *(f"lag_{k + 1}" for k in range(lags)),
    }:
        return "bad_scaler"
    return "ok"


@cache
def usable_models(data_dir: str) -> dict[str, dict]:
    return {
        m["model_id"]: with_arrays(m)
        for m in table(data_dir, "saved_models")
        if validate_model(m) == "ok"
    }


def with_arrays(model: dict) -> dict:
    return model | {
        "weights": {name: np.array(tensor) for name, tensor in model["weights"].items()}
    }


def current_models(data_dir: str) -> dict[int, dict]:
    oldest_first = sorted(
        usable_models(data_dir).values(),
        key=lambda model: (model["saved_at"], model["model_id"]),
    )
    return {
        model["station_id"]: model
        for model in oldest_first
        if model["station_id"] is not None
    }


def output(weights: dict[str, np.ndarray], sequence) -> float | np.ndarray:
    """Run the LSTM forward pass on a sequence of scalars, or on a batch given as a sequence of equal-length vectors."""
    units = len(weights["fc.weight"])
    inputs = [np.asarray(value)[..., None] for value in sequence]
    for k in range((len(weights) - 2) // 4):
        w_ih, w_hh = (
            weights[f"lstm.weight_{kind}_l{k}"].reshape(4 * units, -1).T
            for kind in ("ih", "hh")
        )
        hidden = cell = np.zeros(units)
        for t, x in enumerate(inputs):
            z = (
                x @ w_ih
                + weights[f"lstm.bias_ih_l{k}"]
                + hidden @ w_hh
                + weights[f"lstm.bias_hh_l{k}"]
            )
            i, f, g, o = (
                z[..., gate * units : (gate + 1) * units] for gate in range(4)
            )
            cell = cell / (1 + np.exp(-f)) + np.tanh(g) / (1 + np.exp(-i))
            inputs[t] = hidden = np.tanh(cell) / (1 + np.exp(-o))
    return inputs[-1] @ weights["fc.weight"] + weights["fc.bias"][0]


def get_scaler_bounds(model: dict, feature: str) -> tuple[float, float, float, float]:
    """Return a feature's data minimum, data range, lo and hi. Lags beyond the model's window use the first entry."""
    entry = next(
        (entry for entry in model["scaler"] if entry["feature"] == feature),
        model["scaler"][0],
    )
    return (
        entry["data_min"],
        entry["data_max"] - entry["data_min"] or 1,
        entry["lo"],
        entry["hi"],
    )


def scaled(model: dict, feature: str, value: float) -> float:
    data_min, data_range, lo, hi = get_scaler_bounds(model, feature)
    return (value - data_min) / data_range * (hi - lo) + lo


def scale_window(model: dict, window: list[float]) -> list[float]:
    return [
        scaled(model, f"lag_{len(window) - index}", value)
        for index, value in enumerate(window)
    ]


def forecast(model: dict, window: list[float]) -> float:
    data_min, data_range, lo, hi = get_scaler_bounds(model, "temp")
    return (
        float(output(model["weights"], scale_window(model, window)) - lo)
        / (hi - lo)
        * data_range
        + data_min
    )


def forecast_with_bounds(
    model: dict, window: list[float], low: float, high: float
) -> float:
    return (
        float(
            output(model["weights"], [(value - low) / (high - low) for value in window])
        )
        * (high - low)
        + low
    )


def forecast_week(model: dict, window: list[float]) -> list[float]:
    values = list(window)
    for _ in range(7):
        values.append(forecast(model, values[-len(window) :]))
    return values[-7:]


def last_window(rows: list[dict], length: int) -> list[float] | None:
    window = [row["temp"] for row in rows[-length:]]
    return window if len(window) == length and all_finite(*window) else None


def mse_loss(
    weights: dict[str, np.ndarray], windows: np.ndarray, labels: np.ndarray
) -> float:
    return np.mean((output(weights, windows.T) - labels) ** 2)


def gradient(
    weights: dict[str, np.ndarray], windows: np.ndarray, labels: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the loss gradient to machine precision using complex-step differentiation, one weight at a time."""
    return {
        name: np.array(
            [
                mse_loss(
                    weights | {name: tensor + 1e-30j * unit_vector}, windows, labels
                ).imag
                for unit_vector in basis
            ]
        )
        * 1e30
        for name, tensor in weights.items()
        for basis in [np.eye(len(tensor))]
    }


def run_adam(
    weights: dict[str, np.ndarray], steps: list[tuple[np.ndarray, np.ndarray, float]]
) -> dict[str, np.ndarray]:
    """Apply one Adam step per ``(windows, labels, learning rate)`` batch and return the updated weights."""
    weights = dict(weights)
    first_moment = defaultdict(float)
    second_moment = defaultdict(float)
    for step, (windows, labels, lr) in enumerate(steps, start=1):
        for name, grad in gradient(weights, windows, labels).items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
            bias_corrected = first_moment[name] / (1 - 0.9**step), second_moment[
                name
            ] / (1 - 0.999**step)
            weights[name] = weights[name] - lr * bias_corrected[0] / (
                np.sqrt(bias_corrected[1]) + 1e-8
            )
    return weights
