"""Check that a model with many lags is scored correctly and widens the lag window only for its own station."""

from datetime import timedelta

import pytest

from seriescast.operators import backtests, forecasting
from seriescast.operators.model_store import CurrentModels, bucket_by_lags
from seriescast.operators.series import filter_valid_dates, station_series
from seriescast.session import LONG_SERIES_ROWS
from tests import brute_force as bf
from tests import odd_tables
from tests.comparing import assert_same_rows
from tests.odd_tables import START, make_model

WEEK = make_model("week", 1)
YEAR = make_model("year", 2, n_lags=365)
UNUSED_MODELS = [
    make_model("superseded", 1, n_lags=365, saved_at=START - timedelta(1)),
    make_model("broken", 1, n_lags=365, saved_at=START + timedelta(1), weights={}),
    make_model("shared", None, n_lags=365),
]


def test_lag_buckets_include_only_current_models(frame):
    buckets = bucket_by_lags(
        CurrentModels.of(frame("saved_models", [WEEK, YEAR, *UNUSED_MODELS])).catalog
    )
    assert [
        (width, [row.model_id for row in bucket_df.collect()])
        for width, bucket_df, _ in buckets
    ] == [
        (7, ["week"]),
        (365, ["year"]),
    ]
    assert buckets[1].stations.collect() == [(2,)]


@pytest.mark.parametrize("long_series_rows", [LONG_SERIES_ROWS.default, 300])
def test_scores_models_with_mixed_lag_counts(frame, configure, long_series_rows):
    configure(LONG_SERIES_ROWS.key, long_series_rows)
    observations = odd_tables.make_observations(
        {
            1: odd_tables.make_seasonal_temps(20, 1),
            2: [20.0, None, *odd_tables.make_seasonal_temps(369, 2)],
            3: [20.0],
        }
    )
    observations_df = frame("observations", observations)
    models_df = frame("saved_models", [WEEK, YEAR, *UNUSED_MODELS])
    downloads_df = frame(
        "recent_observations",
        [row | {"line_id": row["obs_id"], "fetched_at": START} for row in observations],
    )
    series_by_station = bf.build_series(observations, "obs_id", "station_id")
    expected_scores = []
    expected_next_day = [{"station_id": 3, "predicted": None}]
    for model in map(bf.with_arrays, (WEEK, YEAR)):
        rows, n_lags = series_by_station[model["station_id"]], model["n_lags"]
        expected_scores += [
            {"id": row["obs_id"], "predicted": bf.forecast(model, row["x"])}
            for row in bf.samples(rows, n_lags)
        ]
        expected_next_day.append(
            bf.select_fields(model, "station_id")
            | {"predicted": bf.forecast(model, bf.last_window(rows, n_lags))}
        )

    backtest_df = backtests.predictions(station_series(observations_df), models_df)
    assert_same_rows(
        backtest_df.selectExpr("obs_id AS id", "predicted"), expected_scores
    )
    assert_same_rows(
        forecasting.score_downloads(downloads_df, models_df).selectExpr(
            "line_id AS id", "predicted"
        ),
        expected_scores,
    )
    assert_same_rows(
        forecasting.next_day(filter_valid_dates(observations_df), models_df).select(
            "station_id", "predicted"
        ),
        expected_next_day,
    )
