"""DuckDB SQL for the final results of the queries in ``plans.streams`` that need no model inference."""

from seriescast.plans.common_sql import (
    DOWNLOADED_DAYS,
    SENSOR_SERIES,
    finite_or_null,
    floor_time,
    min_max_scale,
)
from seriescast.plans.telemetry_sql import CALL_COUNTS, CALLS, EXPORT_CLIENT_METRICS

STREAM_CLIENT_METRICS = EXPORT_CLIENT_METRICS

STREAM_METRIC_WINDOWS = f"""
    SELECT {floor_time("end_ts", 10)} AS window_start, instance, client_ip, {CALL_COUNTS},
           avg(runtime) AS mean_runtime, max(runtime) AS max_runtime
    FROM {CALLS} WHERE client_ip IS NOT NULL AND end_ts IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_RUN_PROGRESS = f"""
    SELECT run_id, metric, count(*) OVER logged AS n_entries, step AS latest_step, logged_at AS latest_at,
           {finite_or_null("metric_value")} AS latest_value, min({finite_or_null("metric_value")}) OVER logged AS lowest_value
    FROM run_metrics WINDOW logged AS (PARTITION BY run_id, metric)
    QUALIFY row_number() OVER (logged ORDER BY step DESC, logged_at DESC, entry_id DESC) = 1
"""

STREAM_OBSERVATION_UPSERT = f"SELECT * FROM {DOWNLOADED_DAYS}"

STREAM_FORECAST_ERRORS = f"""
    SELECT f.station_id, model_name, count(*) AS n_scored, avg(abs(predicted - temp)) AS mae,
           avg(predicted - temp) AS bias
    FROM (SELECT DISTINCT * FROM issued_forecasts WHERE isfinite(predicted)) f
    JOIN {DOWNLOADED_DAYS} d ON f.station_id = d.station_id AND target_date = obs_date
    GROUP BY ALL
"""

STREAM_SENSOR_STATE = f"""
    SELECT sensor_id, data_min, data_max, last_read_at,
           [{min_max_scale("v", "data_min", "data_max")} FOR v IN list_reverse(newest_first[:7])] AS x
    FROM (
        SELECT sensor_id, min(temp) AS data_min, max(temp) AS data_max, max(read_at) AS last_read_at,
               list(temp ORDER BY read_at DESC, reading_id DESC) AS newest_first
        FROM {SENSOR_SERIES} WHERE temp IS NOT NULL GROUP BY sensor_id
    )
"""
