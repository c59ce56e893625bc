"""Datasets and Spark configurations used to test the queries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

from seriescast.plans.catalog import collect_queries
from seriescast.session import LONG_SERIES_ROWS, SALT_ROWS

#: Force the large-data code paths on small tables: block splitting, salting, shuffle joins and multiple Arrow batches.
LARGE_DATA_CONF = {
    LONG_SERIES_ROWS.key: "24",
    SALT_ROWS.key: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}

#: Maps each setup name to its data directory fixture and session configuration.
SETUPS = {
    "given": ("given_dir", {}),
    "odd": ("odd_dir", {}),
    "odd as if large": ("odd_dir", LARGE_DATA_CONF),
}


@contextmanager
def side_by_side(
    spark: SparkSession, names: Iterable[str], data_dir: str, settings: dict[str, str]
) -> Iterator[dict[str, Future]]:
    """Run the named queries concurrently and yield their futures. One query on small data leaves most cores idle."""
    session = spark.newSession()
    queries = collect_queries()
    pool = ThreadPoolExecutor(4)
    for key, value in settings.items():
        session.conf.set(key, value)
    try:
        yield {
            name: pool.submit(
                lambda query: query(session, data_dir).toArrow(), queries[name]
            )
            for name in names
        }
    finally:
        pool.shutdown(cancel_futures=True)
