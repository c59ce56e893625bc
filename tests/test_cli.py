"""Check that the CLI passes its inputs and options through to the jobs."""

import pytest

from seriescast.cli import COMMANDS, main
from seriescast.sources.readers import read_table
from tests import odd_tables


@pytest.mark.parametrize("command", [[], *([name] for name in COMMANDS)], ids=" ".join)
def test_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([*command, "--help"])
    assert exc_info.value.code == 0 and "usage: seriescast" in capsys.readouterr().out


def test_train_from_csv_and_forecast_end_to_end(spark, tmp_path, output, capsys):
    temps = odd_tables.make_seasonal_temps(60, seed=1)
    lines = [f"{odd_tables.day(offset)},{temp}" for offset, temp in enumerate(temps)]
    (tmp_path / "history.csv").write_text("\n".join(["datetime,temp", *lines]))
    train_args = [
        "--hidden-size",
        "4",
        "--epochs",
        "2",
        "--n-lags",
        "3",
        "--cuts",
        "0.5",
        "0.75",
    ]
    main(
        [
            "train",
            "--observations-csv",
            str(tmp_path / "history.csv"),
            "--output",
            output,
            *train_args,
        ]
    )
    (report,) = read_table(spark, f"{output}/report").collect()
    assert (report.hidden_size, report.epochs, report.n_train) == (4, 2, 28)

    capsys.readouterr()
    window = ",".join(map(str, temps[-3:]))
    model_args = ["--saved-models", f"{output}/models", "--model-id", report.run_id]
    main(["predict", *model_args, window, "20,x,22"])
    stdout = capsys.readouterr().out
    assert str(report.next_temp)[:10] in stdout and "bad_input" in stdout

    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "week.txt").write_text(window)
    for command in (["forecast-files"], ["stream-files", "--drain"]):
        output_dir = str(tmp_path / command[0])
        main(
            [
                *command,
                "--folder",
                str(tmp_path / "inbox"),
                *model_args,
                "--saved-scaler",
                "--output",
                output_dir,
            ]
        )
        assert read_table(
            spark, f"{output_dir}/results"
        ).first().predicted == pytest.approx(report.next_temp)


def test_prepare_sensors_and_show_output_table(odd_dir, output, capsys):
    main(
        [
            "prepare-sensors",
            "--sensor-readings",
            f"{odd_dir}/sensor_readings.parquet",
            "--output",
            output,
        ]
    )
    main(["show", f"{output}/scalers"])
    assert "lag_7" in capsys.readouterr().out


def test_query_writes_table_named_after_query(spark, odd_dir, output):
    main(["query", "latest_window", "--data", odd_dir, "--output", output])
    assert (
        read_table(spark, f"{output}/latest_window").where("station_id = 4").first().x
        == [20.0] * 7
    )
