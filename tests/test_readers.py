"""Test that CSV exports and file directories yield the same rows as tables. All file contents are synthetic."""

import csv

import pytest

from seriescast.operators.csv_files import to_downloads, parse_lines
from seriescast.operators.samples import build_samples
from seriescast.operators.series import download_series, station_series
from seriescast.session import get_task_count
from seriescast.sources import readers
from seriescast.sources.schemas import SCHEMAS
from tests import brute_force as bf
from tests.comparing import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "schema", [None, SCHEMAS["observations"]], ids=["inferred", "declared"]
)
def test_csv_export_yields_same_series_as_table(spark, odd_dir, tmp_path, schema):
    rows = bf.table(odd_dir, "observations")
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, list(rows[0]))
        writer.writeheader()
        writer.writerows(rows)
    csv_df = readers.read_history_csv(spark, str(tmp_path / "export.csv"), schema)
    assert csv_df.count() == len(rows)
    assert_same_rows(
        station_series(csv_df).rows,
        station_series(readers.load(spark, odd_dir, "observations")).rows,
    )


def test_station_per_file_separates_unkeyed_files_and_breaks_ties_by_line_order(
    spark, tmp_path
):
    (tmp_path / "north.csv").write_text(
        "temp,datetime\n3,2024-01-02\n2,2024-01-01\n1,2024-01-01\n9,2024-1-3\n"
    )
    (tmp_path / "south.csv").write_text("temp,datetime\n30,2024-01-01\n")
    observations_df = readers.read_history_csv(
        spark, str(tmp_path), station_per_file=True
    )
    series_df = station_series(observations_df).with_position().rows.orderBy("pos")
    temps = [
        [row["temp"] for row in rows]
        for rows in bf.group_rows(collect_rows(series_df), "station_id").values()
    ]
    assert sorted(temps) == [[2, 1, 3], [30]]


def test_file_split_across_tasks_preserves_line_order(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 1_000)
    (tmp_path / "long.csv").write_text(
        "datetime,temp\n" + "".join(f"2024-01-01,{n}\n" for n in range(300))
    )
    observations_df = readers.read_history_csv(
        spark, str(tmp_path / "long.csv"), multiline=False
    )
    assert len(observations_df.inputFiles()) > 1
    assert [row.temp for row in observations_df.orderBy("obs_id").collect()] == list(
        range(300)
    )


def test_history_and_download_files_share_default_station_id(spark, tmp_path):
    for name in ("history.csv", "last 30 days.csv"):
        (tmp_path / name).write_text("datetime,temp\n2024-01-01,20.5\n")
    history_df = readers.read_history_csv(spark, str(tmp_path / "history.csv"))
    download_df = download_series(
        readers.read_downloads_csv(spark, str(tmp_path / "last 30 days.csv"))
    ).rows
    assert history_df.first().station_id == download_df.first().station_id


def test_station_id_is_read_from_partition_directory(spark, tmp_path):
    (tmp_path / "station_id=7").mkdir()
    (tmp_path / "station_id=7" / "a.csv").write_text("datetime,temp\n2024-01-01,20.5\n")
    assert readers.read_history_csv(spark, str(tmp_path)).first().station_id == 7
    assert readers.read_weather_files(spark, str(tmp_path)).first().station_id == 7


@pytest.mark.parametrize(
    "schema", [None, "datetime string, temp double"], ids=["inferred", "declared"]
)
def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, schema):
    (tmp_path / "plain.csv").write_text("datetime,temp\n2024-01-01,20\n")
    (tmp_path / "swapped.csv").write_text(
        '\ufefftemp,"a,b.c","datetime"\r\n21,"x\ny",2024-01-02\r\n', encoding="utf-8"
    )
    df = readers.read_history_csv(spark, str(tmp_path), schema).select(
        "station_id", "datetime", "temp"
    )
    assert sorted(df.collect()) == [(0, "2024-01-01", 20), (0, "2024-01-02", 21)]


def test_malformed_station_id_becomes_null(spark, tmp_path):
    (tmp_path / "keyed.csv").write_text(
        "station_id,datetime,temp\n0,2024-01-01,20\nx,2024-01-01,21\n"
    )
    df = readers.read_history_csv(spark, str(tmp_path)).orderBy("temp")
    assert [row.station_id for row in df.collect()] == [0, None]


def test_missing_required_columns_raise_error_with_file_name(spark, tmp_path):
    (tmp_path / "other.csv").write_text("day,degrees\n2024-01-01,20\n")
    with pytest.raises(Exception, match="other.csv"):
        readers.read_history_csv(spark, str(tmp_path))


def test_files_with_same_fetch_time_form_separate_series(frame):
    content = "datetime,temp\n" + "".join(
        f"2024-01-0{day},{day}\n" for day in range(1, 9)
    )
    files_df = frame(
        "weather_files",
        [
            {"file_id": file_id, "station_id": 1, "content": content}
            for file_id in (1, 2)
        ],
    )
    samples_df = build_samples(
        download_series(to_downloads(parse_lines(files_df))), 7
    ).rows
    assert [row.x for row in samples_df.collect()] == [list(range(1, 8))] * 2


def test_download_directory_yields_same_lines_as_table(spark, odd_dir, tmp_path):
    for row in bf.table(odd_dir, "weather_files"):
        (tmp_path / f"{row['file_id']}.csv").write_bytes(row["content"].encode())
    columns = ["line_no", "line", "verdict", "obs_date", "temp"]
    directory_df = parse_lines(
        readers.read_weather_files(spark, str(tmp_path)), large_file_bytes=100
    )
    table_df = parse_lines(readers.load(spark, odd_dir, "weather_files"))
    assert_same_rows(directory_df.select(columns), table_df.select(columns))


def test_malformed_quotes_invalidate_only_their_own_line(frame):
    long_field = '"' + 'a""' * 50_000 + '"'
    content = f'datetime,temp,note\n2024-01-01,"20,x\n2024-01-02,21,{long_field}\n"2024"-01-03,2"2,\n2024-01-04,23,'
    lines = collect_rows(
        parse_lines(
            frame("weather_files", [{"file_id": 1, "content": content}])
        ).orderBy("line_no")
    )
    assert [row["temp"] for row in lines] == [None, 21, None, 23]


def test_small_files_are_packed_into_few_partitions(spark, tmp_path):
    contents = {
        f"request {number}%.txt": str(number) * (number % 50) for number in range(400)
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    files_df = readers.read_request_files(spark, str(tmp_path), "model")
    assert files_df.rdd.getNumPartitions() <= 2 * get_task_count(spark)
    actual = [
        (row.file_path.rpartition("/")[2], row.content) for row in files_df.collect()
    ]
    assert sorted(actual) == sorted(contents.items())
