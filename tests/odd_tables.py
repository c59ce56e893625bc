"""A small dataset covering every input table, with many edge-case rows. All data, including IP addresses and
corrupted text, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seriescast.sources.schemas import SCHEMAS

NAN, INF = math.nan, math.inf
START = datetime(2024, 6, 17, tzinfo=timezone.utc)
FIRST_DAY = date(2024, 1, 1)

BAD_DATES = [
    None,
    "",
    "n/a",
    "2024-13-40",
    "2023-02-29",
    "2024-1-5",
    " 2024-01-05",
    "2024-01-05\n",
    "0000-01-01",
]
BAD_DATES += ["2024-01-05T00:00:00", "20240105", "２０２４-01-05", "+2024-01-05"]
EDGE_CASE_WINDOWS = [
    None,
    "",
    ",",
    " 20, 26 ,\t32\r\n",
    "20,x,32",
    "20,,32",
    "20,26,",
    "20,nan,32",
    "inf",
    "21.5f",
    "1e999",
]
EDGE_CASE_WINDOWS += [
    "−20",
    "0x1p3",
    "1_0",
    "2.,.5,+3,-4e-1,5E0",
    ".",
    "e5",
    "20 ",
    "\x0020",
    "20\x0b",
    "٢٠",
    "22",
]

_ALL_SCHEMAS = SCHEMAS | {"events": "event_id bigint, ts timestamp_ntz, value double"}


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the input table's declared schema. Columns missing from a row are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(_ALL_SCHEMAS[table_name]))
        ),
        path,
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to ``data_dir`` and return its path. Tables missing from ``tables`` are written empty."""
    for table_name in _ALL_SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def make_observations(temps_by_station: dict[int, list[float | None]]) -> list[dict]:
    """Build well-formed observation rows, one per station per day."""
    rows = [
        {"station_id": station_id, "datetime": str(day(offset)), "temp": temp}
        for station_id, temps in temps_by_station.items()
        for offset, temp in enumerate(temps)
    ]
    return [row | {"obs_id": index} for index, row in enumerate(rows)]


def make_seasonal_temps(num_days: int, seed: int) -> list[float]:
    """Generate slightly noisy yearly and weekly seasonality, a learnable signal that a persistence baseline misses."""
    rng = random.Random(seed)
    angles = (2 * math.pi * offset for offset in range(num_days))
    return [
        24.5
        + 4 * math.sin(angle / 365.25)
        + 1.5 * math.sin(angle / 7)
        + rng.gauss(0, 0.2)
        for angle in angles
    ]


def make_model(
    model_id: str,
    station_id: int | None,
    n_lags: int = 7,
    hidden_size: int = 3,
    num_layers: int = 2,
    **overrides,
):
    """Build a valid saved model row with random weights and distinct scaler bounds for each feature."""
    rng = random.Random(model_id)
    tensor_sizes = {"fc.weight": hidden_size, "fc.bias": 1}
    for layer in range(num_layers):
        tensor_sizes[f"lstm.weight_ih_l{layer}"] = (
            4 * hidden_size * (hidden_size if layer else 1)
        )
        tensor_sizes[f"lstm.weight_hh_l{layer}"] = 4 * hidden_size * hidden_size
        tensor_sizes[f"lstm.bias_ih_l{layer}"] = tensor_sizes[
            f"lstm.bias_hh_l{layer}"
        ] = (4 * hidden_size)
    features = rng.sample(
        ["temp", *(f"lag_{lag + 1}" for lag in range(n_lags))], n_lags + 1
    )
    scaler = [
        {
            "feature": name,
            "data_min": rng.uniform(17, 19),
            "data_max": rng.uniform(24, 27),
            "lo": -1.0,
            "hi": 1.0,
        }
        for name in features
    ]
    weights = {
        name: [rng.uniform(-1, 1) for _ in range(size)]
        for name, size in tensor_sizes.items()
    }
    metadata = {
        "n_lags": n_lags,
        "hidden_size": hidden_size,
        "num_layers": num_layers,
        "saved_at": START,
    }
    return {
        "model_id": model_id,
        "station_id": station_id,
        **metadata,
        "scaler": scaler,
        "weights": weights,
        **overrides,
    }


def build() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "observations": _make_edge_case_observations(rng),
        "recent_observations": _make_downloads(rng),
        "weather_files": _make_weather_files(),
        "sensor_readings": _make_readings(rng),
        "saved_models": _make_models(),
        "forecast_requests": _make_requests(rng),
        "request_files": _make_request_files(rng),
        "request_log": _make_request_log(rng),
        "issued_forecasts": _make_forecasts(rng),
        "sweep_configs": _make_configs(),
        "training_runs": _make_runs(rng),
        "run_metrics": _make_metrics(rng),
        "events": _make_events(rng),
    }


def _random_temp(rng: random.Random, missing_rate: float = 0.03) -> float | None:
    return (
        rng.choice([None, NAN, INF, -INF])
        if rng.random() < missing_rate
        else round(rng.gauss(22, 3), 1)
    )


def _random_date(rng: random.Random, offset: int) -> str | None:
    return rng.choice(BAD_DATES) if rng.random() < 0.04 else str(day(offset))


def _assign_random_ids(
    rng: random.Random, rows: list[dict], id_col: str, copies: bool = False
) -> list[dict]:
    """Assign IDs in random order. With ``copies``, add duplicate rows, with one hot key making up about a third of the table."""
    rows = [
        row | {id_col: index} for index, row in enumerate(rng.sample(rows, len(rows)))
    ]
    if copies:
        rows += rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _make_edge_case_observations(rng: random.Random) -> list[dict]:
    records = [
        (1, _random_date(rng, rng.randrange(150)), _random_temp(rng, 0.005))
        for _ in range(620)
    ]
    records += [
        (station_id, _random_date(rng, n), _random_temp(rng))
        for station_id in (2, 3, 9)
        for n in range(80)
        if rng.random() < 0.9
    ]
    records += [(4, str(day(n)), 20.0) for n in range(97)]
    records += [(5, str(day(n)), None) for n in range(12)]
    records += [(6, str(day(n)), _random_temp(rng, 0)) for n in range(8)]
    records += [(7, date_str, 21.0) for date_str in BAD_DATES]
    records += [
        (-8, date_str, 19.0) for date_str in ("0001-01-01", "1582-10-10", "1969-12-31")
    ]
    rows = [
        {
            "station_id": station_id,
            "datetime": date_str,
            "temp": temp,
            "humidity": _random_temp(rng, 0.3),
            "sky": 'Fog, "thick"\n',
        }
        for station_id, date_str, temp in records
    ]
    return _assign_random_ids(rng, rows, "obs_id")


def _make_downloads(rng: random.Random) -> list[dict]:
    fetches = [(1, hours, 130 + hours, 30) for hours in range(0, 12, 2)]
    fetches += [(2, 0, 70, 25), (2, 5, 75, 4), (3, 0, 60, 30), (4, 1, 90, 12)]
    fetches += [(6, 0, 3, 6), (9, 0, 0, 20), (10, 0, 0, 9)]
    rows = [
        {"station_id": station_id, "fetched_at": START + timedelta(hours=hours)}
        | {
            "datetime": _random_date(rng, start_day + n - (n % 11 == 10)),
            "temp": 20.0 if station_id == 4 else _random_temp(rng),
        }
        for station_id, hours, start_day, num_rows in fetches
        for n in range(num_rows)
    ]
    return _assign_random_ids(rng, rows, "line_id", copies=True)


def _make_weather_files() -> list[dict]:
    temps = [
        "21.5",
        "",
        " NaN ",
        "nan",
        '"22"',
        " 23 ",
        '""',
        "warm",
        "1e999",
        "21.5f",
        '"2,5"',
    ]
    dates = [date_str for date_str in BAD_DATES if date_str and "\n" not in date_str]
    contents = [
        "",
        "﻿\n\r\n",
        "datetime,temp",
        "﻿\ndatetime,temp\r\n\r\n"
        + "\r".join(f"2024-01-01,{temp}" for temp in temps)
        + "\n",
        "temp,datetime\n" + "\n".join(f"20,{date_str}" for date_str in dates),
        '"place, ""old""","temp",,datetime,temp\n"a,b",1,,"2024-02-29",2\n"""",3,x,2024-03-01,\nx,1\n,,,,,\n ',
        "datetime,Temp\n2024-01-01,20\nx",
        "datetime,temp\n" + "2024-01-01,20\n" * 40,
    ]
    metadata = {"station_id": 1, "file_name": "download.csv", "fetched_at": START}
    return [
        {"file_id": index, **metadata, "content": content}
        for index, content in enumerate(contents)
    ]


def _make_readings(rng: random.Random) -> list[dict]:
    rows = [
        {
            "sensor_id": sensor_id,
            "received_at": START,
            "temp": None if sensor_id == 5 else _random_temp(rng),
        }
        | {
            "read_at": (
                None
                if rng.random() < 0.03
                else START + timedelta(hours=rng.randrange(hours))
            )
        }
        for sensor_id, count, hours in [
            (1, 300, 70),
            (2, 60, 1),
            (3, 30, 200),
            (4, 2, 5),
            (5, 9, 30),
        ]
        for _ in range(count)
    ]
    rows.append(
        {
            "sensor_id": 6,
            "received_at": START,
            "read_at": START.replace(year=1969, hour=23),
            "temp": -3.0,
        }
    )
    return _assign_random_ids(rng, rows, "reading_id", copies=True)


def _make_models() -> list[dict]:
    next_day = START + timedelta(days=1)

    def rescaled(base: dict, **bounds) -> dict:
        return base | {"scaler": [entry | bounds for entry in base["scaler"]]}

    def make_invalid_model(model_id: str, get_overrides) -> dict:
        base = make_model(model_id, 2, saved_at=next_day, run_id="run-0")
        return base | get_overrides(base)

    def with_tensor(name: str, tensor: list | None):
        return lambda base: {"weights": base["weights"] | {name: tensor}}

    return [
        *(
            make_model(
                f"one-{n}", 1, run_id=f"run-{n}", saved_at=START - timedelta(days=n)
            )
            for n in range(1, 4)
        ),
        make_model(
            "one-long", 1, n_lags=9, hidden_size=20, saved_at=START - timedelta(days=9)
        ),
        make_model("two-a", 2, run_id="run-4"),
        make_model("two-b", 2, n_lags=5, num_layers=1, run_id="run-4"),
        rescaled(
            make_model("three", 3, n_lags=1, num_layers=3), data_min=18.0, data_max=30.0
        ),
        rescaled(make_model("four", 4, run_id="run-5"), data_min=20.0, data_max=20.0),
        make_model("five", 5, run_id="absent"),
        make_model("unobserved", 99),
        rescaled(
            make_model("shared", None, hidden_size=4),
            data_min=30.0,
            data_max=15.0,
            lo=0.0,
        ),
        make_model("", None, n_lags=3),
        make_invalid_model("no-weights", lambda _: {"weights": None}),
        make_invalid_model("empty-weights", lambda _: {"weights": {}, "scaler": None}),
        make_invalid_model("short-tensor", with_tensor("fc.weight", [0.5])),
        make_invalid_model("null-tensor", with_tensor("fc.bias", None)),
        make_invalid_model("null-value", with_tensor("fc.weight", [0.5, None, 0.5])),
        make_invalid_model("nan-value", with_tensor("fc.bias", [NAN])),
        make_invalid_model(
            "infinite-value", with_tensor("fc.weight", [0.5, -INF, 0.5])
        ),
        make_invalid_model("extra-tensor", with_tensor("fc.other", [1.0])),
        make_invalid_model("vast", lambda _: {"hidden_size": 2**31 - 1}),
        make_invalid_model("deep", lambda _: {"num_layers": 2**31 - 1}),
        make_invalid_model("no-lags", lambda _: {"n_lags": 0}),
        make_invalid_model("endless-lags", lambda _: {"n_lags": 2**31 - 1}),
        make_invalid_model("no-scaler", lambda _: {"scaler": None}),
        make_invalid_model(
            "null-entry", lambda base: {"scaler": [None, *base["scaler"][1:]]}
        ),
        make_invalid_model(
            "twice-an-entry",
            lambda base: {"scaler": [base["scaler"][1], *base["scaler"][1:]]},
        ),
        make_invalid_model("flat-range", lambda base: rescaled(base, hi=-1.0)),
        make_invalid_model("nan-bound", lambda base: rescaled(base, hi=NAN)),
    ]


def _random_window(rng: random.Random) -> str:
    return ",".join(
        str(_random_temp(rng, 0)) for _ in range(rng.choice([7] * 8 + [1, 3, 5, 9, 40]))
    )


def _random_model_id(rng: random.Random) -> str | None:
    rare_ids = [
        "one-1",
        "one-long",
        "two-b",
        "three",
        "four",
        "",
        "Shared",
        "nan-value",
        None,
    ]
    return rng.choice(["shared"] * 6 + rare_ids)


def _make_requests(rng: random.Random) -> list[dict]:
    requests = [
        (model_id, text)
        for text in EDGE_CASE_WINDOWS
        for model_id in ("shared", "unknown")
    ]
    requests += [(_random_model_id(rng), _random_window(rng)) for _ in range(120)]
    rows = [
        {
            "model_id": model_id,
            "text_input": text,
            "client_ip": rng.choice([None, "192.0.2.1", "192.0.2.2"]),
        }
        | {"received_at": START + timedelta(seconds=rng.randrange(999))}
        for model_id, text in requests
    ]
    return _assign_random_ids(rng, rows, "request_id", copies=True)


def _make_request_files(rng: random.Random) -> list[dict]:
    contents = [text for text in EDGE_CASE_WINDOWS if text is not None] + [
        "\n20,21",
        "temps\n20,21",
        "﻿20",
    ]
    contents += [
        _random_window(rng) + rng.choice(["", "\n", "\r\nx", "\r1,2", " \n\n"])
        for _ in range(60)
    ]
    rows = [
        {
            "file_path": rng.choice(
                ["hot.txt"] * 9
                + ["Hot.txt", "a\tb\n.txt", *(f"in/é{n}.txt" for n in range(20))]
            )
        }
        | {
            "model_id": _random_model_id(rng),
            "modified_at": START + timedelta(minutes=rng.randrange(3)),
            "content": content,
        }
        for content in contents
    ]
    return _assign_random_ids(rng, rows, "version_id")


def _make_request_log(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(400):
        start_ts = START + timedelta(
            hours=rng.choice([0, 1, 24, 50]), seconds=rng.randrange(-20, 20)
        )
        runtime = rng.choice([None, -2, 0, 0.1, 0.100001, 0.5, 1, 1, 3, 10, 4000])
        rows.append(
            {
                "instance": rng.choice(["a", "a", "A", "b"]),
                "client_ip": rng.choice(
                    [
                        None,
                        "",
                        "192.0.2.1",
                        "192.0.2.1",
                        f"198.51.100.{rng.randrange(60)}",
                    ]
                ),
                "handler": rng.choice([None, "none", "/", "/predict", "/predict"]),
                "method": rng.choice(["GET", "GET", "get"]),
                "status": rng.choice([200] * 6 + [None, 99, 304, 400, 599, 600]),
                "start_ts": start_ts,
                "end_ts": (
                    None if runtime is None else start_ts + timedelta(seconds=runtime)
                ),
                "n_values": rng.choice([None, 0, 3, 7, 7]),
                "cpu_pct": _random_temp(rng, 0.3),
                "mem_pct": _random_temp(rng, 0.3),
                **{
                    name: None if rng.random() < 0.15 else rng.randrange(10**11)
                    for name in (
                        "bytes_sent",
                        "bytes_recv",
                        "request_bytes",
                        "response_bytes",
                    )
                },
            }
        )
    return _assign_random_ids(rng, rows, "call_id", copies=True)


def _make_forecasts(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(600):
        station_id, target_day = (
            (2, 40)
            if rng.random() < 0.3
            else (rng.choice([1, 2, 3, 5, 11]), rng.randrange(20, 170))
        )
        midnight = datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(
            days=target_day
        )
        issued_at = midnight - timedelta(
            hours=rng.choice([-30, 0, 1, 1, 12, 24, 25, 100, 200])
        )
        metadata = {
            "station_id": station_id,
            "model_name": rng.choice(["weekly", "weekly", "Weekly", "höhe"]),
        }
        rows.append(
            metadata
            | {
                "issued_at": issued_at,
                "target_date": day(target_day),
                "predicted": _random_temp(rng, 0.1),
            }
        )
    return _assign_random_ids(rng, rows, "forecast_id", copies=True)


def _make_configs() -> list[dict]:
    base_config = {"hidden_size": 3, "lr": 0.02, "epochs": 2, "cut1": 0.7, "cut2": 0.85}
    overrides_by_name = {
        "small": {},
        "small again": {},
        "no test": {"hidden_size": 4, "cut1": 0.9, "cut2": 0.9},
        "no units": {"hidden_size": 0},
        "no rate": {"lr": NAN},
        "no epochs": {"epochs": -1},
        "no holdout": {"cut2": 1.0},
        "nan cuts": {"cut1": NAN, "cut2": NAN},
    }
    return [
        {"config_name": name} | base_config | overrides
        for name, overrides in overrides_by_name.items()
    ]


def _make_runs(rng: random.Random) -> list[dict]:
    param_choices = {
        "Learning rate": ["0.001", "1e-03", " 0.005 ", "auto", None],
        "Epoch count": ["10", "10", "010", "1234567890", "+5", "5\n"],
        "Hidden size": ["8", "8", "16", "8.0"],
        "Cuts": ["0.7/0.85", "0.7/0.85", "0.9/0.95", "", None],
    }
    rows = []
    for run_index in range(120):
        params = {
            name: rng.choice(values)
            for name, values in param_choices.items()
            if rng.random() < 0.95
        }
        row = {
            "run_id": f"run-{run_index}",
            "experiment": rng.choice(["daily", "daily", "Daily", "", "a/b=é"]),
            "station_id": rng.choice([None, 1, 1, 2]),
            "run_name": rng.choice([None, "Trial"]),
            "status": rng.choice(["FINISHED"] * 7 + ["FAILED", "KILLED", "RUNNING"]),
            "lifecycle_stage": rng.choice(["active"] * 9 + ["deleted"]),
            "start_ts": START + timedelta(seconds=run_index),
            "end_ts": rng.choice(
                [None, START + timedelta(seconds=rng.uniform(0, 500))]
            ),
            "params": rng.choice([params] * 12 + [None, {}]),
        }
        finished_overrides = {
            "status": "FINISHED",
            "lifecycle_stage": "active",
            "params": {"Cuts": "0.7/0.85"},
        }
        rows.append(row | finished_overrides if run_index < 5 else row)
    return [
        *rows,
        rows[0] | {"run_id": "unended", "experiment": "unended", "end_ts": None},
    ]


def _make_metrics(rng: random.Random) -> list[dict]:
    def random_metric_value() -> float | None:
        return (
            rng.choice([None, NAN, INF])
            if rng.random() < 0.1
            else rng.randrange(1, 9) / 8
        )

    entries = [
        (run_index, "Error", 5, None, error)
        for run_index, error in enumerate([0.1, 0.9, 0.5, 0.5, 0.7])
    ]
    entries += [
        (rng.randrange(125), name, rng.randrange(2), None, random_metric_value())
        for name in ["Error", "error"] * 200
    ]
    for _ in range(300):
        run_index = rng.choice([7, rng.randrange(125)])
        entries.append(
            (
                run_index,
                "Validation Loss",
                rng.randrange(-1, 30),
                None,
                random_metric_value(),
            )
        )
    for step, batches in enumerate(
        [[*range(-100, 250), 5, 5, None], [*range(50), *range(51, 200)], range(100)]
    ):
        entries += [
            (
                7,
                "Batch Loss",
                step,
                batch,
                random_metric_value() if step == 2 else rng.random(),
            )
            for batch in batches
        ]
    rows = [
        {
            "run_id": f"run-{run_index}",
            "metric": metric,
            "step": step,
            "batch_no": batch,
            "metric_value": metric_value,
        }
        | {"logged_at": START + timedelta(seconds=rng.randrange(3))}
        for run_index, metric, step, batch, metric_value in entries
    ]
    return _assign_random_ids(rng, rows, "entry_id")


def _make_events(rng: random.Random) -> list[dict]:
    timestamps = [None, *(datetime(2024, 1, 1, hour) for hour in range(20))]
    rows = [
        {
            "event_id": rng.randrange(9),
            "ts": rng.choice(timestamps),
            "value": _random_temp(rng),
        }
        for _ in range(200)
    ]
    return rows + [{"event_id": 4, "ts": timestamps[9], "value": 1.0}] * 100
