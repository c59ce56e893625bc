"""Check that queries on empty tables return empty results instead of raising errors."""

import pytest

from seriescast.plans.catalog import collect_queries
from tests import odd_tables
from tests.setups import side_by_side


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    empty_dir = odd_tables.write_tables(tmp_path_factory.mktemp("empty"), {})
    with side_by_side(spark, collect_queries(), empty_dir, {}) as futures:
        yield futures


@pytest.mark.parametrize("name", collect_queries())
def test_empty_input_returns_no_rows(results, name):
    assert results[name].result().num_rows == 0
