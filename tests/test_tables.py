"""Output tables are plain directories that recover from crashes; scratch tables use the session's checkpoint dir."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from seriescast.session import TABLE_BUCKETS
from seriescast.sources.scratch import materialize, new_scratch_path
from seriescast.sources.tables import TableLayout, Table, save
from tests.stopping import Stopped, stop_before_move

KEYED_LAYOUT = TableLayout(keys=["key"], newest_by=["version"])


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "key int, version int, text string"
    ).coalesce(1)


@pytest.fixture
def path(output) -> str:
    return f"{output}/table"


def content(path: str) -> list[tuple]:
    """Return the table's sorted rows, read with PyArrow as an external consumer would."""
    return sorted(
        tuple(row.values())
        for row in pq.read_table(path, columns=["key", "version", "text"]).to_pylist()
    )


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def test_save_overwrites_previous_versions(output, path, rows):
    for version in range(3):
        save(rows((1, version, "row")), output, "table")
    assert content(path) == [(1, 2, "row")]
    assert len(list_data_files(output)) == 1


def test_save_backs_up_files_not_written_by_this_application(output, path, rows):
    rows((1, 1, "from an earlier run")).write.parquet(path)
    save(rows((1, 2, "own")), output, "table")
    Path(path, "notes.txt").write_text("kept")
    save(rows((1, 3, "own")), output, "table")
    assert content(path) == [(1, 3, "own")]
    assert len(list_data_files(f"{output}/_replaced")) == 2 and any(
        Path(output, "_replaced").rglob("notes.txt")
    )


def test_failed_write_leaves_table_unchanged(spark, path, rows):
    table = Table(spark, path).replace(rows((1, 1, "old")))
    with pytest.raises(PySparkException):
        table.replace(
            rows((2, 1, "lost")).withColumn(
                "text", F.raise_error("text").cast("string")
            )
        )
    assert content(path) == [(1, 1, "old")]


def test_upsert_keeps_latest_version_per_key(spark, output, path, rows):
    table = Table(spark, path, KEYED_LAYOUT)
    for row in [
        (1, 5, "newest"),
        (2, None, "unversioned"),
        (2, 1, "first"),
        (1, 4, "late"),
        (2, 1, "second"),
    ]:
        table.upsert(rows(row))
    assert content(path) == [(1, 5, "newest"), (2, 1, "second")]
    assert list_data_files(output) == list_data_files(path)


def test_upsert_and_lookup_touch_only_matching_buckets(spark, path, rows, configure):
    Table(spark, path, KEYED_LAYOUT).upsert(
        rows(*((key, 1, "old") for key in range(100)))
    )
    old_files = list_data_files(path)
    configure(TABLE_BUCKETS.key, 3)
    table = Table(spark, path, KEYED_LAYOUT).upsert(rows((7, 2, "new")))
    assert (
        len(old_files),
        len(old_files - list_data_files(path)),
        len(content(path)),
    ) == (TABLE_BUCKETS.default, 1, 100)
    matched_df = table.read(rows((7, 0, "")).select("key"))
    assert (
        matched_df.collect() == [(7, 2, "new")]
        and "(key_bucket" in matched_df._jdf.queryExecution().toString()
    )


def test_next_writer_completes_commit_interrupted_between_renames(spark, path, rows):
    old_rows, new_rows = (
        [(key, version, "row") for key in range(20)] for version in (1, 2)
    )
    table = Table(spark, path, KEYED_LAYOUT).upsert(rows(*old_rows))
    with pytest.raises(Stopped), stop_before_move("/buckets/", after=2):
        table.upsert(rows(*new_rows))
    assert set(content(path)) < {*old_rows, *new_rows}
    Table(spark, path, KEYED_LAYOUT)
    assert content(path) == new_rows


def test_append_is_idempotent_per_batch_id(spark, path, rows):
    table = Table(spark, path)
    for batch_id in (0, 0, 1, 1):
        table.append(rows((batch_id, 1, "row")), batch_id)
    assert content(path) == [(0, 1, "row"), (1, 1, "row")]


def test_empty_table_preserves_schema(spark, output, path, rows):
    assert (
        save(rows(), output, "parts", TableLayout(partition_by=["version"])).dtypes
        == rows().dtypes
    )
    assert spark.read.parquet(f"{output}/parts").count() == 0
    Table(spark, path, KEYED_LAYOUT).upsert(rows()).upsert(rows())
    table = Table(spark, path, KEYED_LAYOUT)
    assert (table.read().dtypes, content(path)) == (rows().dtypes, [])
    table.upsert(rows((1, 2, "row")))
    assert content(path) == [(1, 2, "row")]


def test_upsert_requires_keys(spark, path, rows):
    with pytest.raises(ValueError, match="no keys"):
        Table(spark, path).upsert(rows())


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")
