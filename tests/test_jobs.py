"""Check the output of the batch jobs, including failure recovery and idempotent reruns."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from seriescast.jobs import datasets, history, reporting, serving
from seriescast.operators.history import build_daily_samples, deduplicate_observations
from seriescast.operators.series import station_series
from seriescast.sources.readers import (
    load,
    read_history_csv,
    read_request_files,
    read_table,
)
from tests import brute_force as bf
from tests import odd_tables
from tests.comparing import assert_same_rows, collect_rows
from tests.stopping import Stopped, fail_before_commit


@pytest.fixture
def odd(spark, odd_dir):
    return lambda name: load(spark, odd_dir, name)


@pytest.fixture
def stored(spark, output):
    return lambda name: read_table(spark, f"{output}/{name}")


def collect_sorted_ids(df, column: str) -> list:
    return sorted(row[column] for row in df.select(column).collect())


def invalid_date_ids(odd_dir: str) -> list[int]:
    return sorted(
        row["obs_id"]
        for row in bf.table(odd_dir, "observations")
        if not bf.parse_date(row["datetime"])
    )


def test_files_are_ingested_exactly_once(odd, output, tmp_path):
    files_df = odd("weather_files")
    history.ingest_files(files_df.where("file_id < 5"), output)
    with pytest.raises(Stopped), fail_before_commit("lines"):
        history.ingest_files(files_df, output)
    history.ingest_files(files_df, output)
    lines = collect_rows(history.ingest_files(files_df, output))
    assert_same_rows(lines, history.ingest_files(files_df, str(tmp_path / "once")))
    for line in lines:
        is_valid = line["verdict"] in ("ok", "missing_temp")
        assert (line["destination"], line["line"] is None) == (
            "typed" if is_valid else "quarantine",
            is_valid,
        )


def test_extract_rejects_invalid_dates_or_fails_in_strict_mode(
    odd, odd_dir, output, stored
):
    extracted_count = history.extract_series(odd("observations"), output).count()
    assert collect_sorted_ids(stored("rejected"), "obs_id") == invalid_date_ids(odd_dir)
    with pytest.raises(Exception, match="Invalid date"):
        history.extract_series(odd("observations"), output, strict=True)
    assert stored("series").count() == extracted_count


def test_upsert_recovers_from_failure_and_is_idempotent(odd, odd_dir, output, stored):
    inputs = (odd("observations"), odd("recent_observations"))
    daily_cols = ["station_id", "obs_date", "temp"]
    with pytest.raises(Stopped), fail_before_commit("history", after=1):
        history.upsert_downloads(*inputs, output)
    assert_same_rows(
        stored("history").select(daily_cols),
        deduplicate_observations(odd("observations")),
    )

    merged_df = history.upsert_downloads(*inputs, output)
    assert set(collect_sorted_ids(merged_df, "outcome")) == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert set(
        collect_sorted_ids(history.upsert_downloads(*inputs, output), "outcome")
    ) == {"unchanged"}
    assert_same_rows(stored("history").select(daily_cols), merged_df.select(daily_cols))
    lines = bf.table(odd_dir, "recent_observations")
    invalid_ids = [
        row["line_id"]
        for row in lines
        if not (bf.parse_date(row["datetime"]) and bf.all_finite(row["temp"]))
    ]
    assert collect_sorted_ids(stored("rejected"), "line_id") == sorted(invalid_ids)


def test_incremental_refresh_matches_full_rebuild_with_late_downloads(
    odd, output, stored, tmp_path
):
    observations_df = odd("observations")
    downloads_df = odd("recent_observations")
    is_late = F.col("fetched_at") < odd_tables.START + timedelta(hours=4)
    history.refresh_samples(observations_df, downloads_df.where(~is_late), output)
    with pytest.raises(Stopped), fail_before_commit("history"):
        history.refresh_samples(observations_df, downloads_df.where(is_late), output)
    history.refresh_samples(observations_df, downloads_df.where(is_late), output)
    merged_df = history.upsert_downloads(
        observations_df, downloads_df, str(tmp_path / "once")
    )
    assert_same_rows(stored("samples"), build_daily_samples(merged_df, 7))
    assert history.refresh_samples(observations_df, downloads_df, output).count() == 0


def test_daily_rollup_round_trips_through_history_csv(spark, odd, output):
    daily_df = history.roll_up_readings(odd("sensor_readings"), output)
    series_df = station_series(read_history_csv(spark, f"{output}/export")).rows.drop(
        "obs_id"
    )
    assert_same_rows(
        series_df,
        daily_df.select(F.col("sensor_id").alias("station_id"), "obs_date", "temp"),
    )


def test_training_set_is_overwritten_and_partitioned_by_split(
    spark, odd, odd_dir, output, stored
):
    datasets.prepare_training_set(odd("observations").where("station_id = 1"), output)
    samples_df = datasets.prepare_training_set(odd("observations"), output)
    expected = [
        row
        for rows in bf.stations(odd_dir).values()
        for row in bf.samples(rows, 7, (0.9, 0.95))
    ]
    samples_dir = f"{output}/samples"
    assert spark.read.parquet(samples_dir).count() == len(expected)
    for split, rows in bf.group_rows(expected, "split").items():
        assert collect_sorted_ids(
            spark.read.parquet(f"{samples_dir}/split={split}"), "obs_id"
        ) == sorted(row["obs_id"] for row in rows)
    bounds_cols = ["station_id", "data_min", "data_max"]
    entries_df = stored("scalers").select("station_id", F.inline("scaler"))
    assert_same_rows(
        entries_df.groupBy(bounds_cols).count(),
        samples_df.select(*bounds_cols, F.lit(8).alias("count")).distinct(),
    )
    assert collect_sorted_ids(stored("rejected"), "obs_id") == invalid_date_ids(odd_dir)


def test_rejected_requests_are_quarantined_with_raw_input(odd, output, stored):
    validated_df = serving.validate_requests(odd("forecast_requests"), output)
    assert collect_sorted_ids(stored("quarantine"), "request_id") == collect_sorted_ids(
        validated_df.where("x IS NULL"), "request_id"
    )
    assert (
        stored("quarantine")
        .where("text_input = '20,x,32' AND error = 'bad_input' AND first_bad = 2")
        .count()
        == 2
    )


def test_each_request_gets_a_json_response_or_a_rejection(spark, odd, output, stored):
    results_df = serving.serve_requests(
        odd("forecast_requests"), odd("saved_models"), output
    )
    responses_df = spark.read.json(f"{output}/responses")
    assert responses_df.dtypes == [
        ("predicted_temperature", "string"),
        ("request_id", "bigint"),
    ]
    parsed_df = responses_df.select(
        "request_id", F.col("predicted_temperature").cast("double").alias("predicted")
    )
    assert_same_rows(
        parsed_df, results_df.where("error IS NULL").select("request_id", "predicted")
    )
    assert collect_sorted_ids(stored("rejected"), "request_id") == collect_sorted_ids(
        results_df.where("error IS NOT NULL"), "request_id"
    )


def test_each_scheduled_run_writes_one_result_per_file(
    spark, odd, odd_dir, output, stored, tmp_path
):
    def run_job(**contents: str) -> None:
        for name, content in contents.items():
            (tmp_path / "inbox" / name).write_text(content)
        files_df = read_request_files(spark, str(tmp_path / "inbox"), "shared")
        serving.forecast_from_files(files_df, odd("saved_models"), output)

    (tmp_path / "inbox").mkdir()
    run_job(north="20,21\nignored", south="25")
    with pytest.raises(Stopped), fail_before_commit("messages"):
        run_job(north="22,23", south="warm")
    run_job(west="")
    (line,) = spark.read.text(f"{output}/messages").collect()
    path, message = line.value.split("\t")
    predicted = bf.forecast_with_bounds(
        bf.usable_models(odd_dir)["shared"], [22, 23], 18.4, 32.2
    )
    assert path.endswith("north") and float(message.split()[3]) == pytest.approx(
        predicted
    )
    errors_by_file = {
        row.file_path.rpartition("/")[2]: row.error
        for row in stored("failed").collect()
    }
    assert errors_by_file == {"south": "bad_input", "west": "bad_input"}


def test_special_characters_in_file_paths_are_escaped(spark, frame, odd, output):
    files_df = frame(
        "request_files",
        [
            {
                "version_id": 1,
                "file_path": "a\tb\n\\",
                "model_id": "shared",
                "content": "20",
            }
        ],
    )
    serving.forecast_from_files(files_df, odd("saved_models"), output)
    assert [
        row.value.split("\t")[0]
        for row in spark.read.text(f"{output}/messages").collect()
    ] == [r"a\tb\n\\"]


def test_stations_without_a_model_are_reported(odd, output, stored):
    serving.score_downloads(odd("recent_observations"), odd("saved_models"), output)
    assert collect_sorted_ids(stored("stations_without_model"), "station_id") == [
        6,
        9,
        10,
    ]


def test_forecast_overwrites_only_the_same_date(frame, odd, output, stored):
    runs = [
        collect_rows(
            serving.forecast_next_day(
                frame("observations", rows), odd("saved_models"), output
            ).drop("error")
        )
        for rows in (
            odd_tables.make_observations({3: temps})
            for temps in ([20.0], [20.0, 21.0], [20.0, 28.0])
        )
    ]
    assert_same_rows(stored("forecasts"), runs[0] + runs[2])


def test_publish_preserves_valid_models_and_quarantines_invalid(
    odd, odd_dir, output, stored
):
    serving.publish_models(odd("saved_models"), output)
    models = bf.table(odd_dir, "saved_models")
    valid_models = sorted(
        (model for model in models if bf.validate_model(model) == "ok"),
        key=lambda model: model["model_id"],
    )
    assert collect_rows(stored("models").orderBy("model_id")) == valid_models
    assert stored("quarantine").count() == len(models) - len(valid_models)


def test_reads_single_experiment_after_ledger_overwrite(spark, odd, output):
    runs_df = odd("training_runs")
    metrics_df = odd("run_metrics")
    for _ in range(2):
        reporting.write_ledger(runs_df, metrics_df, output)
    for experiment in ("daily", "", "a/b=é"):
        active_runs_df = runs_df.where(
            (F.col("experiment") == experiment) & (F.col("lifecycle_stage") == "active")
        )
        assert collect_sorted_ids(
            reporting.read_experiment(spark, f"{output}/runs", experiment), "run_id"
        ) == collect_sorted_ids(active_runs_df, "run_id")
        entries_df = reporting.read_experiment(spark, f"{output}/metrics", experiment)
        assert collect_sorted_ids(entries_df, "entry_id") == collect_sorted_ids(
            metrics_df.join(active_runs_df, "run_id"), "entry_id"
        )


def test_model_promotion_is_idempotent(odd, output, stored):
    inputs = odd("saved_models"), odd("training_runs"), odd("run_metrics")
    decisions_df = reporting.promote_models(*inputs, output)
    assert collect_sorted_ids(decisions_df.where("promoted"), "model_id") == ["one-2"]
    files_before = stored("serving").inputFiles()
    expected = collect_rows(decisions_df.select("station_id", "model_id"))
    reporting.promote_models(*inputs, output)
    assert stored("serving").inputFiles() == files_before
    assert_same_rows(stored("serving"), expected)


def test_metrics_export_overwrites_previous_snapshot(odd, output, stored):
    reporting.export_client_metrics(odd("request_log"), output)
    reporting.export_client_metrics(odd("request_log").where("instance = 'b'"), output)
    assert set(collect_sorted_ids(stored("client_metrics"), "instance")) == {"b"}
