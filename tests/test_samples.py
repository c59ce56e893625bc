"""Test lag features, scaling, splits and batching on a series small enough to verify by hand."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from seriescast.functions.scaling import scale, unscale
from seriescast.functions.splits import LONG_HOLDOUT, SHORT_HOLDOUT
from seriescast.operators import samples
from seriescast.operators.samples import Features
from seriescast.operators.series import station_series
from seriescast.plans.features import shuffled_minibatches
from seriescast.session import LONG_SERIES_ROWS
from seriescast.sources.readers import load
from tests import brute_force as bf
from tests import odd_tables
from tests.comparing import assert_same_rows, collect_rows

TWELVE_DAY_TEMPS = [
    20.0,
    22.0,
    21.0,
    23.0,
    25.0,
    24.0,
    26.0,
    28.0,
    27.0,
    29.0,
    30.0,
    32.0,
]


@pytest.fixture
def series_of(frame):
    return lambda temps: station_series(
        frame("observations", odd_tables.make_observations({1: temps})[::-1])
    )


def test_sample_lags_are_ordered_oldest_first(series_of):
    rows = collect_rows(
        samples.build_samples(series_of(TWELVE_DAY_TEMPS), 3)
        .rows.orderBy("obs_date")
        .select("x", "y")
    )
    assert (len(rows), rows[0], rows[-1]) == (
        9,
        {"x": [20, 22, 21], "y": 23},
        {"x": [27, 29, 30], "y": 32},
    )


@pytest.mark.parametrize("missing", [None, math.nan, math.inf])
def test_drops_samples_with_missing_label_or_lag(series_of, missing):
    complete_samples = samples.build_samples(
        series_of([*TWELVE_DAY_TEMPS[:5], missing, *TWELVE_DAY_TEMPS[6:]]), 3
    )
    assert sorted(
        row["obs_date"].day for row in collect_rows(complete_samples.rows)
    ) == [4, 5, 10, 11, 12]


def test_invalid_date_raises_in_strict_mode(frame):
    observations_df = frame(
        "observations",
        [{"obs_id": 1, "station_id": 1, "datetime": "2024-13-40", "temp": 20.0}],
    )
    assert station_series(observations_df).rows.count() == 0
    with pytest.raises(PySparkException, match="Invalid date: 2024-13-40"):
        station_series(observations_df, strict=True).rows.count()


def test_station_series_accepts_date_typed_column(spark):
    rows = [(1, 1, odd_tables.FIRST_DAY, 20.0)]
    observations_df = spark.createDataFrame(
        rows, "obs_id bigint, station_id bigint, datetime date, temp double"
    )
    assert station_series(observations_df).rows.collect() == rows


def test_block_windows_contain_full_rows_newest_first(series_of):
    rows = collect_rows(
        samples.build_block_windows(
            samples.build_samples(series_of(TWELVE_DAY_TEMPS), 3), 3
        ).orderBy("obs_date")
    )
    assert len(rows) == 6
    assert (rows[0]["x"], rows[0]["y"]) == (
        [[24, 25, 23, 21], [25, 23, 21, 22], [23, 21, 22, 20]],
        [26, 24, 25, 23],
    )


@pytest.mark.parametrize(
    ("features", "pos", "expected"),
    [
        (Features(3, per_column=False), 0, [0, 2 / 12, 1 / 12, 3 / 12]),
        (Features(3), 1, [2 / 8, 0, 2 / 9, 2 / 9]),
        (Features(3, lo=-1.0), 1, [-1 / 2, -1, -5 / 9, -5 / 9]),
        (
            Features(3, per_column=False, fit_on=LONG_HOLDOUT),
            8,
            [7 / 8, 9 / 8, 10 / 8, 12 / 8],
        ),
    ],
)
def test_min_max_scaling(series_of, features, pos, expected):
    scaled_df = samples.scaled_samples(
        series_of(TWELVE_DAY_TEMPS), features
    ).rows.where(F.col("pos") == pos)
    (row,) = collect_rows(
        scaled_df.withColumn("restored", features.in_degrees(F.col("y_scaled")))
    )
    assert [*row["x_scaled"], row["y_scaled"]] == pytest.approx(expected)
    assert row["restored"] == pytest.approx(row["y"])


def test_unscaling_inverts_scaling(spark):
    bound_cols = [
        F.round(F.randn(seed) * 2).alias(name)
        for seed, name in enumerate(["data_min", "data_max", "lo"])
    ]
    cases_df = (
        spark.range(2_000)
        .select(F.randn(9).alias("value"), *bound_cols)
        .withColumn("hi", F.col("lo") + 0.5)
    )
    scaler = F.struct("data_min", "data_max", "lo", "hi")
    assert cases_df.where("data_min = data_max").count()
    assert (
        cases_df.where(
            F.abs(unscale(scale(F.col("value"), scaler), scaler) - F.col("value"))
            < 1e-12
        ).count()
        == 2_000
    )


@pytest.mark.parametrize(
    ("n_samples", "cuts", "expected"),
    [
        (9, SHORT_HOLDOUT, (8, 0, 1)),
        (90, LONG_HOLDOUT, (62, 14, 14)),
        (890, LONG_HOLDOUT, (623, 133, 134)),
        (890, SHORT_HOLDOUT, (801, 44, 45)),
    ],
)
def test_split_boundaries_truncate_floating_point_products(
    spark, n_samples, cuts, expected
):
    assert (
        tuple(spark.range(1).select(*cuts.sizes(F.lit(n_samples)).values()).first())
        == expected
    )


def test_each_epoch_is_an_independent_permutation_of_train_samples(spark, data_dir):
    epoch_rows = bf.group_rows(
        collect_rows(shuffled_minibatches(spark, data_dir)), "station_id", "epoch"
    )
    for station, rows in bf.stations(data_dir).items():
        train_ids = [
            sample["obs_id"]
            for sample in bf.samples(rows, 7)
            if sample["split"] == "train"
        ]
        permutations = [list(range(len(train_ids)))]
        for epoch in range(10) if train_ids else ():
            by_id = {row["obs_id"]: row for row in epoch_rows[station, epoch]}
            assert len(epoch_rows.pop((station, epoch))) == len(train_ids)
            assert all(
                (row["n_train"], row["batch_no"]) == (len(train_ids), row["slot"] // 64)
                for row in by_id.values()
            )
            permutations.append([by_id[obs_id]["slot"] for obs_id in train_ids])
            assert sorted(permutations[-1]) == permutations[0]
        if len(train_ids) >= 350:
            assert np.abs(np.corrcoef(permutations) - np.eye(11)).max() < 0.3
    assert not epoch_rows


def test_shuffle_order_depends_only_on_seed(spark, odd_dir, configure):
    def collect_batch_assignments(df, seed=0):
        complete_samples = samples.build_samples(station_series(df), 7)
        batches_df = samples.assign_shuffled_batches(
            complete_samples, LONG_HOLDOUT, 2, 64, seed
        )
        return collect_rows(
            batches_df.select("obs_id", "epoch", "slot").orderBy("obs_id", "epoch")
        )

    observations_df = load(spark, odd_dir, "observations")
    baseline = collect_batch_assignments(observations_df)
    assert collect_batch_assignments(observations_df, seed=1) != baseline
    configure(LONG_SERIES_ROWS.key, 40)
    assert_same_rows(
        collect_batch_assignments(observations_df.repartition(3)), baseline
    )
