"""Test responses and forecasts from saved models against a reference that scores one window at a time."""

import json
import re
from datetime import timedelta

from seriescast.plans import serving, streams
from seriescast.plans.history_sql import INGEST_WEATHER_FILES
from tests import brute_force as bf
from tests.comparing import assert_same_rows, collect_rows

SERVICE, SCHEDULED = (18.4, 30.6), (18.4, 32.2)


def expected_response(
    data_dir: str,
    model_id: str | None,
    text: str | None,
    bounds: tuple[float, float] | None,
) -> dict:
    model = bf.usable_models(data_dir).get(model_id)
    window = None if text is None else bf.parse_window(text)
    if text is None or model is None or window is None:
        return {
            "error": (
                "missing_input"
                if text is None
                else "bad_input" if model else "no_model"
            ),
            "predicted": None,
        }
    if bounds:
        return {
            "error": None,
            "predicted": bf.forecast_with_bounds(model, window, *bounds),
        }
    distinct_scalers = {
        (entry["data_min"], entry["data_max"], entry["lo"], entry["hi"])
        for entry in model["scaler"]
    }
    if len(window) != model["n_lags"] and len(distinct_scalers) > 1:
        return {"error": "bad_length", "predicted": None}
    return {"error": None, "predicted": bf.forecast(model, window)}


def expected_request_responses(
    data_dir: str, bounds: tuple[float, float] | None
) -> list[dict]:
    requests = bf.table(data_dir, "forecast_requests")
    return [
        row | expected_response(data_dir, row["model_id"], row["text_input"], bounds)
        for row in requests
    ]


def expected_file_responses(data_dir: str, files: list[dict]) -> list[dict]:
    return [
        bf.select_fields(row, "version_id", "file_path")
        | expected_response(
            data_dir, row["model_id"], re.split("[\r\n]", row["content"])[0], SCHEDULED
        )
        for row in files
    ]


def without_checked_message(row: dict) -> dict:
    message = row.pop("message")
    parsed_temp = message and float(
        re.fullmatch(r"Predicted Temperature is (\S+) Degree Celcius", message)[1]
    )
    assert parsed_temp == row["predicted"]
    return row


def test_requests_are_served_with_fixed_bounds(spark, data_dir):
    results = collect_rows(serving.serve_forecast_requests(spark, data_dir))
    for row in results:
        response = json.loads(row.pop("response") or "{}")
        assert {name: float(text.strip()) for name, text in response.items()} == (
            {} if row["error"] else {"predicted_temperature": row["predicted"]}
        )
    expected = [
        bf.select_fields(row, "request_id", "error", "predicted")
        | {"n_values": None if row["error"] else row["text_input"].count(",") + 1}
        for row in expected_request_responses(data_dir, SERVICE)
    ]
    assert_same_rows(results, expected)


def test_requests_are_served_with_saved_scalers(spark, data_dir):
    expected = [
        bf.select_fields(row, "request_id", "error", "predicted")
        for row in expected_request_responses(data_dir, None)
    ]
    assert {row["error"] for row in expected} == {
        None,
        "missing_input",
        "no_model",
        "bad_input",
        "bad_length",
    }
    assert_same_rows(serving.forecast_with_saved_scaler(spark, data_dir), expected)


def test_streamed_requests_are_served_exactly_once(spark, data_dir):
    responses = expected_request_responses(data_dir, SERVICE)
    expected = [
        bf.select_fields(row, "request_id", "client_ip", "error", "predicted")
        for row in responses
    ]
    assert_same_rows(streams.stream_request_forecasts(spark, data_dir), expected)


def test_latest_version_of_each_file_is_scored(spark, data_dir):
    versions = bf.group_rows(bf.table(data_dir, "request_files"), "file_path").values()
    latest = [
        max(rows, key=lambda row: (row["modified_at"], row["version_id"]))
        for rows in versions
    ]
    results = collect_rows(serving.scheduled_file_forecast(spark, data_dir))
    assert_same_rows(
        map(without_checked_message, results), expected_file_responses(data_dir, latest)
    )


def test_every_streamed_file_version_is_scored(spark, data_dir):
    results = collect_rows(streams.stream_file_forecasts(spark, data_dir))
    assert_same_rows(
        map(without_checked_message, results),
        expected_file_responses(data_dir, bf.table(data_dir, "request_files")),
    )


def test_watched_files_retain_latest_successful_prediction(spark, data_dir):
    expected = []
    for versions in bf.group_rows(
        bf.table(data_dir, "request_files"), "file_path"
    ).values():
        responses = expected_file_responses(
            data_dir,
            sorted(versions, key=lambda row: (row["modified_at"], row["version_id"])),
        )
        last_success = next(
            (row for row in reversed(responses) if not row["error"]), {}
        )
        retained = {
            "answered_version_id": last_success.get("version_id"),
            "predicted": last_success.get("predicted"),
        }
        expected.append(responses[-1] | retained)
    assert_same_rows(
        map(
            without_checked_message,
            collect_rows(streams.follow_request_files(spark, data_dir)),
        ),
        expected,
    )


def test_prediction_gap_between_fixed_bounds_and_saved_scalers(spark, data_dir):
    expected = []
    for model_id, rows in bf.group_rows(
        bf.table(data_dir, "forecast_requests"), "model_id"
    ).items():
        model = bf.usable_models(data_dir).get(model_id)
        windows = [bf.parse_window(row["text_input"] or "") or [] for row in rows]
        windows = [
            window for window in windows if model and len(window) == model["n_lags"]
        ]
        for name, bounds in (
            {"service": SERVICE, "scheduled": SCHEDULED}.items() if windows else ()
        ):
            gaps = [
                bf.forecast_with_bounds(model, window, *bounds)
                - bf.forecast(model, window)
                for window in windows
            ]
            gap_stats = {
                "mean_gap": bf.mean(gaps),
                "mean_abs_gap": bf.mean(map(abs, gaps)),
            }
            gap_stats["max_abs_gap"] = max(map(abs, gaps))
            expected.append(
                {
                    "model_id": model_id,
                    "bounds": name,
                    "n_requests": len(gaps),
                    **gap_stats,
                }
            )
    assert_same_rows(serving.serving_bounds_gap(spark, data_dir), expected)


def test_published_models_can_be_reloaded(spark, data_dir):
    expected = []
    for model in bf.table(data_dir, "saved_models"):
        row = {
            "model_id": model["model_id"],
            "verdict": bf.validate_model(model),
            "n_params": None,
            "probe_output": None,
        }
        if row["verdict"] == "ok":
            row["n_params"] = sum(map(len, model["weights"].values()))
            row["probe_output"] = float(
                bf.output(bf.with_arrays(model)["weights"], [0.5] * model["n_lags"])
            )
        expected.append(row)
    assert_same_rows(serving.model_store_reload(spark, data_dir), expected)


def test_downloads_are_scored_with_frozen_models(spark, data_dir):
    expected = [
        bf.select_fields(
            sample, "line_id", "station_id", "fetched_at", "obs_date", "actual"
        )
        | {"model_id": model["model_id"], "predicted": bf.forecast(model, sample["x"])}
        for station, model in bf.current_models(data_dir).items()
        for sample in bf.download_samples(data_dir, station, model["n_lags"])
    ]
    assert_same_rows(serving.score_recent_downloads(spark, data_dir), expected)


def test_csv_downloads_are_loaded_and_scored(spark, data_dir):
    ingested_rows = bf.run_sql(data_dir, INGEST_WEATHER_FILES).to_pylist()
    lines = [row | {"datetime": str(row["obs_date"])} for row in ingested_rows]
    expected = [
        bf.select_fields(
            sample, "file_id", "line_no", "station_id", "obs_date", "actual"
        )
        | {"model_id": model["model_id"], "predicted": bf.forecast(model, sample["x"])}
        for (station, _), rows in bf.build_series(
            lines, "line_no", "station_id", "file_id"
        ).items()
        if (model := bf.current_models(data_dir).get(station))
        for sample in bf.samples(rows, model["n_lags"])
    ]
    assert expected
    assert_same_rows(serving.score_weather_files(spark, data_dir), expected)


def test_next_day_forecast(spark, data_dir):
    expected = []
    for station, rows in bf.stations(data_dir).items():
        model = bf.current_models(data_dir).get(station)
        window = model and bf.last_window(rows, model["n_lags"])
        expected.append(
            {
                "station_id": station,
                "target_date": rows[-1]["obs_date"] + timedelta(days=1),
                "model_id": model and model["model_id"],
                "error": None if window else "no_window" if model else "no_model",
                "predicted": window and bf.forecast(model, window),
            }
        )
    assert_same_rows(serving.next_day_forecast(spark, data_dir), expected)


def expected_week_forecasts(data_dir: str) -> list[dict]:
    expected, stations = [], bf.stations(data_dir)
    for station, model in bf.current_models(data_dir).items():
        window = bf.last_window(stations.get(station, []), model["n_lags"])
        for horizon, predicted in enumerate(
            bf.forecast_week(model, window) if window else [], start=1
        ):
            target = {
                "horizon": horizon,
                "target_date": stations[station][-1]["obs_date"]
                + timedelta(days=horizon),
            }
            expected.append(
                bf.select_fields(model, "station_id", "model_id")
                | target
                | {"predicted": predicted}
            )
    return expected


def test_recursive_week_forecast(spark, data_dir):
    assert_same_rows(
        serving.recursive_week_forecast(spark, data_dir),
        expected_week_forecasts(data_dir),
    )


def test_date_forecasts_use_only_history_up_to_as_of_date(spark, data_dir):
    stations = bf.stations(data_dir)
    models = bf.current_models(data_dir)
    expected = []
    requests = (
        row | {"as_of_date": row["issued_at"].date()}
        for row in bf.table(data_dir, "issued_forecasts")
    )
    for (station, as_of), station_requests in bf.group_rows(
        requests, "station_id", "as_of_date"
    ).items():
        history = [row for row in stations.get(station, []) if row["obs_date"] <= as_of]
        model = models.get(station)
        window, last_date = model and bf.last_window(history, model["n_lags"]), (
            history[-1]["obs_date"] if history else None
        )
        week_forecast = bf.forecast_week(model, window) if window else []
        predictions = {
            last_date + timedelta(days): temp
            for days, temp in enumerate(week_forecast, start=1)
        }
        for target, (request, *_) in bf.group_rows(
            station_requests, "target_date"
        ).items():
            error = (
                None
                if target in predictions
                else "out_of_range" if window else "no_window" if model else "no_model"
            )
            forecast = {
                "last_date": last_date,
                "model_id": model and model["model_id"],
                "predicted": predictions.get(target),
            }
            expected.append(
                bf.select_fields(request, "station_id", "as_of_date", "target_date")
                | forecast
                | {"error": error}
            )
    assert_same_rows(serving.forecast_for_dates(spark, data_dir), expected)


def test_week_ahead_forecast_is_appended_to_series(spark, data_dir):
    observed_rows = [
        bf.select_fields(row, "station_id", "obs_date", "obs_id")
        | {
            "temp": row["temp"] if bf.all_finite(row["temp"]) else None,
            "is_forecast": False,
            "model_id": None,
        }
        for rows in bf.stations(data_dir).values()
        for row in rows
    ]
    forecast_rows = [
        bf.select_fields(row, "station_id", "model_id")
        | {
            "obs_date": row["target_date"],
            "obs_id": None,
            "temp": row["predicted"],
            "is_forecast": True,
        }
        for row in expected_week_forecasts(data_dir)
    ]
    assert_same_rows(
        serving.series_with_week_ahead(spark, data_dir), observed_rows + forecast_rows
    )


def test_streamed_downloads_produce_next_day_forecasts(spark, data_dir):
    expected = []
    for station, rows in bf.build_series(
        bf.table(data_dir, "recent_observations"), "line_id", "station_id"
    ).items():
        daily_groups = bf.group_rows(
            (row for row in rows if bf.all_finite(row["temp"])), "obs_date"
        ).values()
        latest_rows = [
            max(group, key=lambda row: (row["fetched_at"], row["line_id"]))
            for group in daily_groups
        ]
        model = bf.current_models(data_dir).get(station)
        if window := model and bf.last_window(latest_rows, model["n_lags"]):
            forecast = {
                "target_date": latest_rows[-1]["obs_date"] + timedelta(1),
                "predicted": bf.forecast(model, window),
            }
            expected.append(
                bf.select_fields(model, "station_id", "model_id") | forecast
            )
    assert_same_rows(streams.stream_next_day_forecast(spark, data_dir), expected)
