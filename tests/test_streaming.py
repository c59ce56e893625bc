"""However a stream is cut into batches, and wherever it is stopped, it ends with the result of one batch."""

import os
import time
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from seriescast.sources.readers import (
    load_all,
    load_stream,
    read_request_files,
    read_stream,
    read_table,
)
from seriescast.streaming import monitoring, serving, weather
from tests import brute_force as bf
from tests import odd_tables
from tests.comparing import assert_same_rows
from tests.stopping import fail_before_commit

# Each job, its input tables with the streamed one first, and its output tables in the order in which it writes them.
JOBS = [
    (serving.forecast_from_files, ["request_files", "saved_models"], ["results"]),
    (serving.follow_files, ["request_files", "saved_models"], ["failed", "results"]),
    (
        serving.serve_requests,
        ["forecast_requests", "saved_models"],
        ["answers", "responses", "rejected"],
    ),
    (monitoring.client_metrics, ["request_log"], ["client_metrics"]),
    (monitoring.metric_windows, ["request_log"], ["windows"]),
    (monitoring.run_progress, ["run_metrics"], ["progress"]),
    (weather.upsert_downloads, ["recent_observations"], ["history", "rejected"]),
    (
        weather.next_day_forecasts,
        ["recent_observations", "saved_models"],
        ["forecasts"],
    ),
    (
        weather.forecast_errors,
        ["recent_observations", "issued_forecasts"],
        ["history", "errors"],
    ),
    (weather.sensor_state, ["sensor_readings"], ["state"]),
]


def backdate(path, days: int) -> None:
    os.utime(path, (time.time() - days * 86_400,) * 2)


@pytest.mark.parametrize(
    ("job", "inputs", "results"), JOBS, ids=[job.__name__ for job, _, _ in JOBS]
)
def test_batches_restarts_and_file_dates_do_not_matter(
    spark, odd_dir, tmp_path, job, inputs, results
):
    (streamed, *static), inbox, output = inputs, tmp_path / "inbox", tmp_path / "output"
    rows, static = odd_tables.build()[streamed], load_all(spark, odd_dir, *static)

    def drain() -> None:
        stream = read_stream(spark, str(inbox), streamed, max_files_per_batch=1)
        job(stream, *static, str(output), every=None).awaitTermination()

    for part in range(2):
        odd_tables.write_table(inbox / f"{part}.parquet", streamed, rows[part::3])
    with pytest.raises(StreamingQueryException, match="Stopped"), fail_before_commit(
        results[-1], after=1
    ):
        drain()
    drain()
    # Without its commit marker the second batch is replayed, as after a stop just behind its last write.
    for marker in ("1", ".1.crc"):
        (output / "checkpoint" / "commits" / marker).unlink()
    odd_tables.write_table(inbox / "2.parquet", streamed, rows[2::3])
    backdate(inbox / "2.parquet", days=30)
    drain()

    job(
        load_stream(spark, odd_dir, streamed),
        *static,
        str(tmp_path / "once"),
        every=None,
    ).awaitTermination()
    for name in results:
        kind = "json" if name == "responses" else "parquet"
        # The last digit of a number may depend on its batch, so its text is compared by way of the number.
        in_parts, at_once = (
            read_table(spark, f"{tmp_path}/{run}/{name}", kind)
            for run in ("output", "once")
        )
        assert_same_rows(
            *(
                table.drop("message", "predicted_temperature")
                for table in (in_parts, at_once)
            )
        )
        assert not at_once.isEmpty()


@pytest.mark.parametrize(
    ("max_delay", "expected"), [(None, [2, 1]), ("1 hour", [1, 1])]
)
def test_a_very_late_call_counts_unless_the_state_is_bounded(
    spark, tmp_path, output, max_delay, expected
):
    for call_id, hours in enumerate([0, 5, 0]):
        time = odd_tables.START + timedelta(hours=hours)
        call = {
            "call_id": call_id,
            "instance": "a",
            "client_ip": "192.0.2.1",
            "start_ts": time,
            "end_ts": time,
        }
        odd_tables.write_table(
            tmp_path / "inbox" / f"{call_id}.parquet", "request_log", [call, call]
        )
        stream = read_stream(spark, str(tmp_path / "inbox"), "request_log")
        query = monitoring.metric_windows(stream, output, max_delay=max_delay)
        query.awaitTermination()
    assert [
        row.n_calls
        for row in read_table(spark, f"{output}/windows")
        .orderBy("window_start")
        .collect()
    ] == expected
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == (
        2 if max_delay else 5
    )


@pytest.mark.parametrize(
    ("job", "inputs", "results"),
    JOBS[2:4],
    ids=[job.__name__ for job, _, _ in JOBS[2:4]],
)
def test_a_generous_delay_changes_nothing(
    spark, odd_dir, tmp_path, job, inputs, results
):
    rows = odd_tables.build()[inputs[0]]
    static = load_all(spark, odd_dir, *inputs[1:])
    for part in range(2):
        odd_tables.write_table(
            tmp_path / "inbox" / f"{part}.parquet", inputs[0], rows[part::2]
        )
    for name, max_delay in {"unbounded": None, "bounded": "7 days"}.items():
        stream = read_stream(
            spark, str(tmp_path / "inbox"), inputs[0], max_files_per_batch=1
        )
        job(
            stream, *static, str(tmp_path / name), max_delay=max_delay
        ).awaitTermination()
    assert_same_rows(
        *(
            read_table(spark, f"{tmp_path}/{name}/{results[0]}")
            for name in ("unbounded", "bounded")
        )
    )


def test_text_files_are_answered_on_a_schedule_and_again_when_rewritten(
    spark, odd_dir, tmp_path, output
):
    (inbox := tmp_path / "inbox").mkdir()
    files = partial(read_request_files, spark, str(inbox), "shared")
    query = serving.forecast_from_files(
        files, *load_all(spark, odd_dir, "saved_models"), output, every="1 second"
    )

    def answered() -> int:
        is_there = os.path.isdir(f"{output}/results") and os.listdir(
            f"{output}/results"
        )
        return (
            read_table(spark, f"{output}/results").where("message IS NOT NULL").count()
            if is_there
            else 0
        )

    try:
        for count, name in enumerate(["week.txt", "week [2].txt", "week.txt"], start=1):
            (tmp_path / name).write_text(f"20,21,2{count}\n")
            (tmp_path / name).replace(inbox / name)
            deadline = time.monotonic() + 120
            while answered() < count and time.monotonic() < deadline:
                query.awaitTermination(0.5)
            assert answered() == count
    finally:
        query.stop()


def test_followed_files_keep_one_current_message_each(spark, odd_dir, tmp_path, output):
    (inbox := tmp_path / "inbox").mkdir()
    files = partial(read_request_files, spark, str(inbox), "shared")
    (models,) = load_all(spark, odd_dir, "saved_models")

    def follow(**contents: str) -> dict[str, float]:
        for name, content in contents.items():
            (inbox / f"{name} é%").write_text(content)
        if "old" in contents:
            backdate(inbox / "old é%", days=400)
        serving.follow_files(files, models, output, every=None).awaitTermination()
        lines = [
            row.value.split("\t")
            for row in spark.read.text(f"{output}/messages").collect()
        ]
        assert len(dict(lines)) == len(lines)
        return {
            path.rpartition("/")[2].removesuffix(" é%"): float(text.split()[3])
            for path, text in lines
        }

    def expected(**windows: list[float]):
        model = bf.usable_models(odd_dir)["shared"]
        return pytest.approx(
            {
                name: bf.forecast_with_bounds(model, x, 18.4, 32.2)
                for name, x in windows.items()
            }
        )

    assert follow(north="20,21", south="25", empty="") == expected(
        north=[20, 21], south=[25]
    )
    with pytest.raises(StreamingQueryException, match="Stopped"), fail_before_commit(
        "messages"
    ):
        follow(north="22,23", south="")
    assert (
        follow(old="19") == follow() == expected(north=[22, 23], south=[25], old=[19])
    )
    assert [row.error for row in read_table(spark, f"{output}/failed").collect()] == [
        "bad_input"
    ] * 2
    assert read_table(spark, f"{output}/results").count() == 6


def test_a_table_that_is_a_folder_streams_too(spark, tmp_path, output):
    rows = odd_tables.build()["run_metrics"]
    data_dir = tmp_path / "data"
    for part in range(2):
        odd_tables.write_table(
            data_dir / "run_metrics.parquet" / f"{part}.parquet",
            "run_metrics",
            rows[part::2],
        )
    monitoring.run_progress(
        load_stream(spark, str(data_dir), "run_metrics"), output
    ).awaitTermination()
    assert read_table(spark, f"{output}/progress").groupBy().sum("n_entries").first()[
        0
    ] == len(rows)
