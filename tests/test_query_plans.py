"""Test physical plan properties that do not affect results but matter for performance at scale."""

import re
import time

import pytest
from pyspark.sql import DataFrame

from seriescast.operators.ordered import OrderedSeries
from seriescast.plans import evaluation, experiments, features, serving, telemetry
from seriescast.session import LONG_SERIES_ROWS

LAZY_QUERIES = [
    features.block_window_sequences,
    features.scale_on_train_only,
    features.single_series_samples,
    serving.apply_saved_scalers,
    serving.serving_bounds_gap,
    evaluation.recursive_backtest,
    evaluation.long_series_baseline_errors,
    evaluation.worst_forecast_misses,
    telemetry.fleet_usage_by_client,
    telemetry.replica_load,
]
# The JVM interprets methods larger than this many bytes instead of JIT-compiling them.
JIT_LIMIT = 8_000


@pytest.fixture
def explain(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_large_input_plans_avoid_slow_operators(
    spark, odd_dir, as_if_large, configure, explain, query
):
    configure("spark.sql.adaptive.enabled", "false")
    result_df = query(spark, odd_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", explain(result_df)
    )
    assert (
        max(
            map(
                int,
                re.findall(r"maxMethodCodeSize:(\d+)", explain(result_df, "codegen")),
            )
        )
        < JIT_LIMIT
    )


@pytest.mark.parametrize(
    "query",
    [
        features.scale_on_train_only,
        features.shuffled_minibatches,
        evaluation.long_series_baseline_errors,
    ],
    ids=lambda query: query.__name__,
)
def test_short_series_are_shuffled_once(spark, odd_dir, explain, query):
    assert explain(query(spark, odd_dir)).count("Exchange") == 1


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_dir, explain):
    assert (
        "ReadSchema: struct<obs_id:bigint,station_id:bigint,datetime:string,temp:double>"
        in explain(features.lag_features(spark, odd_dir), "formatted")
    )
    assert "EqualTo(metric,Error)" in explain(
        experiments.best_runs(spark, odd_dir), "formatted"
    )


def test_top_k_limit_is_applied_before_shuffle(spark, odd_dir, explain):
    assert "row_number(), 20, Partial" in explain(
        evaluation.worst_forecast_misses(spark, odd_dir)
    )


def test_block_search_at_max_depth_is_planned_quickly(spark, configure, explain):
    configure(LONG_SERIES_ROWS.key, 1)
    series = (
        OrderedSeries.of(spark.range(100_000), [], ["id"])
        .with_previous("id", 1, "before")
        .with_position()
    )
    start = time.monotonic()
    explain(series.rows)
    assert time.monotonic() - start < 15
