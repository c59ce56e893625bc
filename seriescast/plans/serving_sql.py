"""DuckDB SQL equivalents of the queries in ``plans.serving`` that need no model inference."""

from seriescast.plans.common_sql import (
    CURRENT_MODELS,
    DOWNLOADED_DAYS,
    USABLE_MODELS,
    valid_date_rows_sql,
    try_parse_number,
    min_max_scale,
)


def _scale_feature(value: str, feature: str) -> str:
    entry = f"entries[{feature}]"
    return f"{min_max_scale(value, f'{entry}.data_min', f'{entry}.data_max')} * ({entry}.hi - {entry}.lo) + {entry}.lo"


_SCALERS = f"""(
    SELECT station_id, model_id, n_lags, map(list(entry.feature), list(entry)) AS entries
    FROM (SELECT *, unnest(scaler) AS entry FROM {CURRENT_MODELS}) GROUP BY ALL
)"""

VALIDATE_FORECAST_REQUESTS = f"""
    WITH parsed AS (
        SELECT request_id, [{try_parse_number("token")} FOR token IN string_split(text_input, ',')] AS numbers
        FROM (SELECT DISTINCT request_id, text_input FROM forecast_requests)
    ), checked AS (SELECT *, list_position([v IS NULL FOR v IN numbers], true) AS first_bad FROM parsed)
    SELECT request_id, CASE WHEN numbers IS NULL THEN 'missing_input' WHEN first_bad > 0 THEN 'bad_input' END AS error,
           CAST(len(numbers) AS INTEGER) AS n_tokens, first_bad, CASE WHEN first_bad IS NULL THEN numbers END AS x
    FROM checked
"""

MODEL_REQUEST_USAGE = f"""
    SELECT model_id,
           CASE WHEN hidden_size IS NULL THEN 'unknown'
                WHEN model_id IN (SELECT model_id FROM {USABLE_MODELS}) THEN 'usable' ELSE 'broken' END AS state,
           hidden_size, coalesce(requests, 0) AS n_requests, coalesce(clients, 0) AS n_clients, last_request_at
    FROM saved_models FULL JOIN (
        SELECT model_id, count(DISTINCT request_id) AS requests, count(DISTINCT client_ip) AS clients,
               max(received_at) AS last_request_at
        FROM forecast_requests WHERE model_id IS NOT NULL GROUP BY model_id
    ) USING (model_id)
"""

APPLY_SAVED_SCALERS = f"""
    WITH windows AS (
        SELECT *, list(temp) OVER (
            PARTITION BY station_id, fetched_at ORDER BY obs_date, line_id ROWS BETWEEN n_lags PRECEDING AND 1 PRECEDING
        ) AS lags
        FROM {valid_date_rows_sql("recent_observations")} JOIN {_SCALERS} USING (station_id)
    )
    SELECT line_id, station_id, model_id,
           [{_scale_feature("lags[-k]", "'lag_' || k")} FOR k IN range(n_lags, 0, -1)] AS x, {_scale_feature("temp", "'temp'")} AS y
    FROM windows WHERE temp IS NOT NULL AND list_count(lags) = n_lags
"""

SCALER_RANGE_DRIFT = f"""
    SELECT station_id, model_id, count(temp) AS n_days, count(*) FILTER (temp < low) AS n_below,
           count(*) FILTER (temp > high) AS n_above, (n_below + n_above) / nullif(n_days, 0) AS share_outside,
           least(low, min(temp)) AS new_min, greatest(high, max(temp)) AS new_max
    FROM (SELECT *, entries['temp'].data_min AS low, entries['temp'].data_max AS high FROM {_SCALERS})
    LEFT JOIN {DOWNLOADED_DAYS} USING (station_id)
    GROUP BY station_id, model_id, low, high
"""
