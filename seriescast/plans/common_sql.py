"""DuckDB SQL fragments shared by the ``*_sql`` modules."""


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def try_parse_date(text: str) -> str:
    matches_format = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"CASE WHEN {matches_format} THEN TRY_CAST({text} AS DATE) END"


def strip_whitespace(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def try_parse_number(text: str) -> str:
    matches_format = f"regexp_full_match({strip_whitespace(text)}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {matches_format} THEN {finite_or_null(f'TRY_CAST({strip_whitespace(text)} AS DOUBLE)')} END"


def seconds_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def floor_time(timestamp: str, interval_seconds: int, offset_seconds: int = 0) -> str:
    return f"to_timestamp(floor(epoch_us({timestamp}) / {interval_seconds}e6) * {interval_seconds} + {offset_seconds})"


def cut(fraction: float | str) -> str:
    return f"CAST(floor(CAST({fraction} AS DOUBLE) * n) AS BIGINT)"


def split(train_end: float, test_end: float) -> str:
    return f"CASE WHEN pos < {cut(train_end)} THEN 'train' WHEN pos < {cut(test_end)} THEN 'test' ELSE 'val' END"


def min_max_scale(value: str, data_min: str, data_max: str) -> str:
    return f"(({value} - {data_min}) / CASE WHEN {data_max} = {data_min} THEN 1 ELSE {data_max} - {data_min} END)"


def valid_date_rows_sql(table: str) -> str:
    """Build a subquery for the distinct rows with a valid date, with non-finite temperatures set to null."""
    return f"""(
        SELECT DISTINCT * REPLACE ({finite_or_null("temp")} AS temp), {try_parse_date("datetime")} AS obs_date
        FROM {table} WHERE obs_date IS NOT NULL
    )"""


def samples_sql(series: str, partition_by: str, order_by: str, n_lags: int = 7) -> str:
    """Build a subquery for complete samples, with lags ``x``, target ``y``, index ``pos`` and per-series count ``n``."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY row_no) - 1 AS pos,
               count(*) OVER (PARTITION BY {partition_by}) AS n
        FROM (
            SELECT *, list(temp) OVER earlier AS x, temp AS y, row_number() OVER earlier AS row_no FROM {series}
            WINDOW earlier AS (PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN {n_lags} PRECEDING AND 1 PRECEDING)
        )
        WHERE y IS NOT NULL AND list_count(x) = {n_lags}
    )"""


def station_samples_sql(n_lags: int = 7) -> str:
    return samples_sql(
        valid_date_rows_sql("observations"), "station_id", "obs_date, obs_id", n_lags
    )


SENSOR_SERIES = f"""(
    SELECT DISTINCT reading_id, sensor_id, read_at, {finite_or_null("temp")} AS temp
    FROM sensor_readings WHERE read_at IS NOT NULL
)"""

SENSOR_SAMPLES = samples_sql(SENSOR_SERIES, "sensor_id", "read_at, reading_id")

MEASURED_DAYS = f"""(
    SELECT station_id, obs_date, arg_max(temp, obs_id) AS temp
    FROM {valid_date_rows_sql("observations")} WHERE temp IS NOT NULL GROUP BY ALL
)"""

DOWNLOADED_DAYS = f"""(
    SELECT station_id, obs_date, temp, fetched_at, line_id FROM {valid_date_rows_sql("recent_observations")} WHERE temp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_date ORDER BY fetched_at DESC, line_id DESC) = 1
)"""

USABLE_MODELS = """(
    SELECT * EXCLUDE (weights) FROM saved_models
    WHERE least(n_lags, hidden_size, num_layers) > 0
      AND cardinality(weights) = 4 * CAST(num_layers AS BIGINT) + 2
      AND len(weights['fc.weight']) = hidden_size AND len(weights['fc.bias']) = 1
      AND len([k FOR k IN range(CAST(cardinality(weights) // 4 AS BIGINT)) IF
               len(weights['lstm.weight_ih_l' || k]) = 4e0 * hidden_size * if(k = 0, 1, hidden_size)
               AND len(weights['lstm.weight_hh_l' || k]) = 4e0 * hidden_size * hidden_size
               AND len(weights['lstm.bias_ih_l' || k]) = 4e0 * hidden_size
               AND len(weights['lstm.bias_hh_l' || k]) = 4e0 * hidden_size]) = num_layers
      AND len([w FOR w IN flatten(map_values(weights)) IF w IS NULL OR NOT isfinite(w)]) = 0
      AND len(scaler) - 1 = n_lags
      AND list_sort([e.feature FOR e IN scaler IF
                     isfinite(e.data_min) AND isfinite(e.data_max)
                     AND isfinite(e.lo) AND isfinite(e.hi) AND e.lo < e.hi])
          = list_sort(['temp'] || ['lag_' || k FOR k IN range(1, len(scaler))])
)"""

CURRENT_MODELS = f"""(
    SELECT * FROM {USABLE_MODELS} WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY saved_at DESC, model_id DESC) = 1
)"""
