"""Test that every query with a SQL equivalent matches the result of running that SQL in DuckDB."""

import pytest

from seriescast.plans import (
    evaluation,
    evaluation_sql,
    experiments,
    experiments_sql,
    features,
    features_sql,
    history,
    history_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
    telemetry,
    telemetry_sql,
)
from seriescast.plans.catalog import collect_queries
from tests.brute_force import run_sql
from tests.comparing import assert_same_table
from tests.setups import SETUPS, side_by_side

MODULES = [
    (history, history_sql),
    (features, features_sql),
    (serving, serving_sql),
    (evaluation, evaluation_sql),
    (experiments, experiments_sql),
    (telemetry, telemetry_sql),
    (streams, streams_sql),
]
SQL = {
    name: getattr(sql_module, name.upper())
    for plan_module, sql_module in MODULES
    for name in collect_queries(plan_module)
    if hasattr(sql_module, name.upper())
}


@pytest.fixture(scope="module", params=SETUPS)
def started(request, spark):
    data_dir_fixture, settings = SETUPS[request.param]
    data_dir = request.getfixturevalue(data_dir_fixture)
    with side_by_side(spark, SQL, data_dir, settings) as futures:
        yield data_dir, futures


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(started, name):
    data_dir, futures = started
    expected = run_sql(data_dir, SQL[name])
    assert expected.num_rows
    assert_same_table(futures[name].result(), expected)
