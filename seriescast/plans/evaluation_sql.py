"""DuckDB SQL reference queries for the ``plans.evaluation`` queries that need no model inference."""

from seriescast.plans.common_sql import (
    MEASURED_DAYS,
    SENSOR_SAMPLES,
    finite_or_null,
    split,
)

PAIRED_FORECASTS = f"""(
    SELECT f.*, target_date - CAST(make_timestamp(epoch_us(issued_at)) AS DATE) AS lead_days, temp AS actual,
           predicted - temp AS residual
    FROM (SELECT DISTINCT * REPLACE ({finite_or_null("predicted")} AS predicted) FROM issued_forecasts) f
    LEFT JOIN {MEASURED_DAYS} d ON f.station_id = d.station_id AND target_date = obs_date
)"""

_ERRORS = (
    "avg(abs(residual)) AS mae, avg(residual) AS bias, avg(residual * residual) AS mse"
)

LONG_SERIES_BASELINE_ERRORS = f"""
    SELECT sensor_id, split, baseline, count(*) AS n_samples, {_ERRORS}
    FROM (
        SELECT sensor_id, {split(0.7, 0.85)} AS split, unnest(['persistence', 'window_mean']) AS baseline,
               unnest([x[7] - y, list_avg(x) - y]) AS residual
        FROM {SENSOR_SAMPLES}
    )
    GROUP BY ALL
"""

ACTUAL_VS_PREDICTED = f"""
    SELECT forecast_id, station_id, target_date, CAST(lead_days AS INTEGER) AS horizon, predicted, actual, residual,
           abs(residual) AS abs_residual
    FROM {PAIRED_FORECASTS}
"""

FORECAST_ERROR_BY_HORIZON = f"""
    SELECT model_name, CAST(lead_days AS INTEGER) AS horizon, count(*) AS n_forecasts, count(residual) AS n_scored,
           {_ERRORS}
    FROM {PAIRED_FORECASTS} GROUP BY ALL
"""

ROLLING_FORECAST_ERROR = f"""
    WITH kept AS (
        SELECT * FROM {PAIRED_FORECASTS} WHERE lead_days = 1 AND residual IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY station_id, model_name, target_date ORDER BY issued_at DESC, forecast_id DESC
        ) = 1
    )
    SELECT station_id, model_name, kept.target_date, count(*) AS n_days, avg(abs(span.residual)) AS mae,
           avg(span.residual) AS bias
    FROM kept JOIN kept span USING (station_id, model_name)
    WHERE span.target_date BETWEEN kept.target_date - 29 AND kept.target_date
    GROUP BY ALL
"""

WORST_FORECAST_MISSES = f"""
    SELECT model_name,
           CAST(row_number() OVER (PARTITION BY model_name ORDER BY abs(residual) DESC, forecast_id) AS INTEGER)
           AS place, forecast_id, station_id, target_date, predicted, actual, abs(residual) AS abs_residual
    FROM {PAIRED_FORECASTS} WHERE residual IS NOT NULL QUALIFY place <= 20
"""

APPEND_FORECASTS_TO_HISTORY = f"""
    WITH days AS {MEASURED_DAYS}
    SELECT station_id, obs_date, temp, false AS is_forecast, NULL AS model_name FROM days
    UNION ALL
    SELECT station_id, target_date, predicted, true, model_name FROM issued_forecasts f
    WHERE isfinite(predicted)
      AND NOT EXISTS (SELECT 1 FROM days d WHERE d.station_id = f.station_id AND obs_date >= target_date)
    QUALIFY row_number() OVER (PARTITION BY station_id, target_date ORDER BY issued_at DESC, forecast_id DESC) = 1
"""
