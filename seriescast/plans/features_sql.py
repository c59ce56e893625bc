"""DuckDB SQL equivalents of the queries in ``plans.features``."""

from seriescast.plans.common_sql import (
    SENSOR_SAMPLES,
    SENSOR_SERIES,
    cut,
    finite_or_null,
    samples_sql,
    split,
    station_samples_sql,
    min_max_scale,
)


def _scale_by_shared_range(source: str, key: str) -> str:
    return f"""(
        SELECT * REPLACE ([{min_max_scale("v", "data_min", "data_max")} FOR v IN x] AS x,
                          {min_max_scale("y", "data_min", "data_max")} AS y)
        FROM (
            SELECT *, min(least(list_min(x), y)) OVER series AS data_min,
                   max(greatest(list_max(x), y)) OVER series AS data_max
            FROM {source} WINDOW series AS (PARTITION BY {key})
        )
    )"""


def _scale_per_column(n_lags: int, fit_predicate: str) -> str:
    """Return SQL for station samples with ``unit`` (lags and label scaled to [0, 1]) and an ``outside`` range flag."""
    column_indices = range(1, n_lags + 2)
    return f"""(
        WITH vectors AS (SELECT *, list_append(x, y) AS v FROM {station_samples_sql(n_lags)}), bounds AS (
            SELECT station_id, [{", ".join(f"min(v[{k}])" for k in column_indices)}] AS low,
                   [{", ".join(f"max(v[{k}])" for k in column_indices)}] AS high
            FROM vectors WHERE {fit_predicate} GROUP BY station_id
        )
        SELECT *, [{min_max_scale("v[k]", "low[k]", "high[k]")} FOR k IN range(1, len(v) + 1)] AS unit,
               list_bool_or([v[k] < low[k] OR v[k] > high[k] FOR k IN range(1, len(v) + 1)]) AS outside
        FROM vectors JOIN bounds USING (station_id)
    )"""


def _block_windows(source: str) -> str:
    return f"""
        SELECT obs_id, station_id, obs_date, list_reverse(list(vector) OVER earlier) AS x, vector AS y
        FROM (SELECT *, list_prepend(y, list_reverse(x)) AS vector FROM {source})
        WINDOW earlier AS (PARTITION BY station_id ORDER BY pos ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
        QUALIFY pos >= 7
    """


_EVENTS = f"(SELECT 0 AS whole, ts, event_id, {finite_or_null('value')} AS temp FROM events WHERE ts IS NOT NULL)"

PREPARE_TRAINING_SET = f"""
    SELECT obs_id, station_id, obs_date, pos, {split(0.9, 0.95)} AS split, x, y, data_min, data_max
    FROM {_scale_by_shared_range(station_samples_sql(), "station_id")}
"""

LAG_FEATURES = f"""
    SELECT obs_id, station_id, obs_date, temp, {", ".join(f"x[-{k}] AS lag_{k}" for k in range(1, 8))}
    FROM {station_samples_sql()}
"""

BLOCK_WINDOWS = _block_windows(station_samples_sql())

BLOCK_WINDOW_SEQUENCES = f"""
    SELECT obs_id, CAST(piece AS INTEGER) AS piece, station_id,
           CAST(flatten(x)[7 * piece + 1:7 * piece + 7] AS FLOAT[]) AS x, CAST(y[piece + 1] AS FLOAT) AS y
    FROM (
        SELECT *, unnest(range(8)) AS piece
        FROM ({_block_windows(_scale_by_shared_range(station_samples_sql(), "station_id"))})
    )
"""

SPLIT_POINTS = f"""
    SELECT station_id, cuts, first_test AS n_train, first_val - first_test AS n_test, n - first_val AS n_val,
           min(obs_date) FILTER (pos = first_test AND pos < first_val) AS test_from,
           min(obs_date) FILTER (pos = first_val) AS val_from
    FROM (
        SELECT *, {cut("split_part(cuts, '/', 1)")} AS first_test, {cut("split_part(cuts, '/', 2)")} AS first_val
        FROM (SELECT *, unnest(['0.7/0.85', '0.9/0.95', '0.9/0.99']) AS cuts FROM {station_samples_sql()})
    )
    GROUP BY station_id, cuts, n, first_test, first_val
"""

FIT_MINMAX_SCALERS = f"""
    SELECT station_id, feature, min(v) AS data_min, max(v) AS data_max,
           min(min(v)) OVER (PARTITION BY station_id) AS global_min,
           max(max(v)) OVER (PARTITION BY station_id) AS global_max, count(*) AS n_samples
    FROM (UNPIVOT ({LAG_FEATURES}) ON COLUMNS('^(temp|lag_.)$') INTO NAME feature VALUE v)
    GROUP BY station_id, feature
"""

SCALE_PER_COLUMN = f"""
    SELECT obs_id, station_id, obs_date, [2 * u - 1 FOR u IN unit[:5]] AS x, 2 * unit[6] - 1 AS y
    FROM {_scale_per_column(5, "true")}
"""

SCALE_ON_TRAIN_ONLY = f"""
    SELECT obs_id, station_id, {split(0.7, 0.85)} AS split, unit[:7] AS x, unit[8] AS y, outside AS out_of_range
    FROM {_scale_per_column(7, f"pos < {cut(0.7)}")}
"""

LONG_SERIES_LAG_FEATURES = f"""
    SELECT reading_id, sensor_id, row_number() OVER series - 1 AS pos, read_at, temp,
           {", ".join(f"lag(temp, {k}) OVER series AS lag_{k}" for k in range(1, 8))}
    FROM {SENSOR_SERIES} WINDOW series AS (PARTITION BY sensor_id ORDER BY read_at, reading_id)
"""

LONG_SERIES_TRAINING_SET = f"""
    SELECT reading_id, sensor_id, pos, split,
           (row_number() OVER (PARTITION BY sensor_id, split ORDER BY pos) - 1) // 64 AS batch_no, x, y
    FROM (SELECT *, {split(0.9, 0.95)} AS split FROM {_scale_by_shared_range(SENSOR_SAMPLES, "sensor_id")})
"""

SINGLE_SERIES_SAMPLES = f"""
    SELECT pos, event_id, {split(0.7, 0.85)} AS split, x, y
    FROM {samples_sql(_EVENTS, "whole", "ts, event_id, temp NULLS FIRST")}
"""
