"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import count

import pytest
from pyspark.sql import DataFrame, SparkSession

from seriescast.session import build_session
from tests import odd_tables
from tests.setups import LARGE_DATA_CONF, SETUPS


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*, 2]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return odd_tables.write_tables(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def given_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values, and restore them after the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    for key, value in LARGE_DATA_CONF.items():
        configure(key, value)


@pytest.fixture(params=SETUPS)
def data_dir(request, configure) -> str:
    dir_fixture_name, conf = SETUPS[request.param]
    for key, value in conf.items():
        configure(key, value)
    return request.getfixturevalue(dir_fixture_name)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def frame(spark, tmp_path) -> Callable[[str, list[dict]], DataFrame]:
    """Return a factory that builds a Parquet-backed input DataFrame from rows."""
    file_counter = count()

    def make_df(name: str, rows: list[dict]) -> DataFrame:
        path = tmp_path / f"{name}-{next(file_counter)}.parquet"
        odd_tables.write_table(path, name, rows)
        return spark.read.parquet(str(path))

    return make_df
