"""Check that sketch-based estimates are within their documented error bounds."""

import math
from datetime import timezone

import pytest
from pyspark.sql import functions as F

from seriescast.operators.telemetry import estimate_distinct_clients
from seriescast.plans import evaluation, telemetry
from seriescast.plans.evaluation_sql import PAIRED_FORECASTS
from seriescast.plans.telemetry_sql import CALLS
from tests import brute_force as bf
from tests.comparing import collect_rows

RUNTIMES_SQL = f"""
    SELECT instance, coalesce(handler, 'none'), list(runtime ORDER BY runtime)
    FROM {CALLS} WHERE end_ts IS NOT NULL GROUP BY ALL
"""
RESIDUALS_SQL = f"""
    SELECT model_name, lead_days, list(residual ORDER BY residual)
    FROM {PAIRED_FORECASTS} WHERE residual IS NOT NULL AND lead_days BETWEEN 1 AND 7 GROUP BY ALL
"""


@pytest.mark.parametrize(
    ("query", "sql", "quantiles", "slack"),
    [
        pytest.param(
            telemetry.approx_latency_percentiles,
            RUNTIMES_SQL,
            (0.5, 0.95, 0.99),
            0.002,
            id="latency",
        ),
        pytest.param(
            evaluation.approx_forecast_error_bands,
            RESIDUALS_SQL,
            (0.05, 0.5, 0.95),
            0.005,
            id="residuals",
        ),
    ],
)
def test_approx_quantiles_are_within_rank_error(
    spark, data_dir, query, sql, quantiles, slack
):
    values_by_group = {
        (key1, key2): values
        for key1, key2, values in map(
            dict.values, bf.run_sql(data_dir, sql).to_pylist()
        )
    }
    for key1, key2, n, *estimates in query(spark, data_dir).collect():
        values = values_by_group.pop((key1, key2))
        assert n == len(values)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            min_rank = max(math.floor((quantile - slack) * n), 1)
            max_rank = min(math.ceil((quantile + slack) * n) + 1, n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
    assert not values_by_group


def test_distinct_clients_are_exact_at_low_cardinality(spark, data_dir):
    calls = [
        row for row in bf.table(data_dir, "request_log") if row["client_ip"] is not None
    ]
    calls_by_day = bf.group_rows(
        (
            row | {"day": row["start_ts"].astimezone(timezone.utc).date()}
            for row in calls
        ),
        "day",
    )
    expected, seen = [], set()
    for day in sorted(calls_by_day):
        clients = {row["client_ip"] for row in calls_by_day[day]}
        seen |= clients
        expected.append(
            {
                "call_date": day,
                "daily_clients": len(clients),
                "clients_so_far": len(seen),
            }
        )
    assert (
        collect_rows(
            telemetry.approx_distinct_clients(spark, data_dir).orderBy("call_date")
        )
        == expected
    )


def test_high_cardinality_estimates_are_accurate_and_order_independent(spark):
    day = F.floor(F.col("id") / 100_000)
    log_df = spark.range(300_000).select(
        F.timestamp_seconds(day * 86_400).alias("start_ts"),
        (F.col("id") - day * 50_000).cast("string").alias("client_ip"),
    )
    estimates = collect_rows(estimate_distinct_clients(log_df).orderBy("call_date"))
    assert [row["daily_clients"] for row in estimates] == pytest.approx(
        [100_000] * 3, rel=0.03
    )
    assert [row["clients_so_far"] for row in estimates] == pytest.approx(
        [100_000, 150_000, 200_000], rel=0.03
    )
    assert (
        collect_rows(
            estimate_distinct_clients(log_df.union(log_df).repartition(7)).orderBy(
                "call_date"
            )
        )
        == estimates
    )
