"""Test that partitioning series into blocks preserves results and avoids skewed groups."""

from itertools import accumulate

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seriescast.operators.ordered import (
    BlockAggregate,
    OrderedSeries,
    add_duplicate_index,
)
from seriescast.operators.skew import SALT, Salting, replicate_rows, salted_join
from seriescast.session import LONG_SERIES_ROWS, SALT_ROWS
from tests.brute_force import group_rows
from tests.comparing import assert_same_rows

READINGS = st.lists(
    st.tuples(
        st.sampled_from([1, 1, 1, 2, None]),
        st.integers(0, 5),
        st.none() | st.integers(-9, 9),
    ),
    min_size=15,
    max_size=60,
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(readings=READINGS, limit=st.sampled_from([1, 9, 17, 1_000]), keyed=st.booleans())
def test_window_functions_match_list_operations(
    spark, configure, readings, limit, keyed
):
    configure(LONG_SERIES_ROWS.key, limit)
    rows = [
        {"key": k if keyed else 0, "time": t, "id": i, "value": v}
        for i, (k, t, v) in enumerate(readings)
    ]
    df = spark.createDataFrame(rows * 2, "key int, time int, id int, value int")
    series = OrderedSeries.of(
        df, ["key"] if keyed else [], ["time", "id"], distinct=True
    )
    series = series.with_previous("value", 3, "before").with_following(
        "value", 2, "after"
    )
    series = series.with_folds(
        {"n": BlockAggregate.count(), "sum": BlockAggregate.sum("id")},
        {"top": BlockAggregate.max("value")},
    )

    expected = []
    for group in group_rows(
        sorted(rows, key=lambda row: (row["time"], row["id"])), "key"
    ).values():
        padded = [None] * 3 + [row["value"] for row in group] + [None] * 2
        max_value = max((value for value in padded if value is not None), default=None)
        for index, (row, running_sum) in enumerate(
            zip(group, accumulate(row["id"] for row in group))
        ):
            neighbors = {
                "before": padded[index : index + 3],
                "after": padded[index + 4 : index + 6],
            }
            expected.append(
                row | neighbors | {"n": index + 1, "sum": running_sum, "top": max_value}
            )
    assert_same_rows(series.rows, expected)


@pytest.mark.parametrize("hot", [-1, None])
def test_skewed_series_is_split_evenly_when_all_timestamps_tie(spark, configure, hot):
    configure(LONG_SERIES_ROWS.key, 8_000)
    df = spark.range(90_000).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id") % 500).otherwise(hot).alias("key")
    )
    series = OrderedSeries.of(df.withColumn("time", F.lit(0)), ["key"], ["time", "id"])
    assert (
        series.frame.groupBy("key", "_block").count().agg(F.max("count")).first()[0]
        < 2_000
    )
    assert [row.key for row in series.long_series().collect()] == [hot]
    hot_key_df = series.with_position().rows.where(F.col("key").eqNullSafe(hot))
    assert hot_key_df.where(F.col("pos") * 3 == F.col("id")).count() == 30_000


def test_short_series_are_not_split(spark):
    series = OrderedSeries.of(
        spark.range(1_000).withColumn("key", F.col("id") % 2), ["key"], ["id"]
    )
    assert series.long_series() is None


def test_duplicate_indexes_are_contiguous(spark, configure):
    configure(LONG_SERIES_ROWS.key, 4)
    counts = {"a": 1, "b": 4, "c": 5, None: 13}
    df = spark.createDataFrame(
        [(name,) for name, count in counts.items() for _ in range(count)], "name string"
    )
    expected = [
        {"name": name, "copy": index}
        for name, count in counts.items()
        for index in range(count)
    ]
    assert_same_rows(add_duplicate_index(df, "copy"), expected)


def test_multi_stage_replication_assigns_contiguous_indexes(spark):
    df = spark.createDataFrame(
        [(count,) for count in (1, 3, 4, 9, 10, 28)], "count int"
    )
    expected = [
        {"count": row["count"], "copy": index}
        for row in df.collect()
        for index in range(row["count"])
    ]
    assert_same_rows(
        replicate_rows(df, ["count"], "count", "copy", most=28, fan=3), expected
    )


def test_salting_distributes_hot_keys_and_preserves_join_results(spark, configure):
    configure(SALT_ROWS.key, 50)
    join_key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    skewed_df = spark.range(900).withColumn("key", join_key)
    lookup_df = spark.range(40).select(
        (F.col("id") % 20).alias("key"), F.col("id").alias("found")
    )
    for how in ("inner", "left"):
        assert_same_rows(
            salted_join(skewed_df, lookup_df, ["key"], ["id"], how),
            skewed_df.join(lookup_df, "key", how),
        )

    salting = Salting.for_demand(skewed_df.groupBy("key").count(), ["key"])
    assert (
        salting.scatter(skewed_df, ["id"])
        .groupBy("key", SALT)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 100
    )
    assert salting.replicate(lookup_df).where("key > 0").count() == 38
