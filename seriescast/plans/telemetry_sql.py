"""DuckDB SQL equivalents of the queries in ``plans.telemetry`` that have exact results."""

from seriescast.plans.common_sql import finite_or_null, floor_time, seconds_between

CALLS = f"""(
    SELECT DISTINCT *, {seconds_between("start_ts", "end_ts")} AS runtime, bytes_sent + bytes_recv AS network FROM request_log
)"""

CALL_COUNTS = """
    count(*) AS n_calls, count(n_values) AS n_counted, count(*) FILTER (status IS NULL OR status >= 400) AS n_failed
"""

_COUNTED = (
    f"(SELECT * FROM {CALLS} WHERE client_ip IS NOT NULL AND n_values IS NOT NULL)"
)

EXPORT_CLIENT_METRICS = f"""
    SELECT instance, client_ip, api_usage_counter, runtime AS api_runtime_gauge,
           runtime / nullif(n_values, 0) AS api_tl_time_gauge, api_tl_time_gauge * 1e6 AS processing_time_gauge,
           cpu_pct AS cpu_utilization_gauge, mem_pct AS memory_utilization_gauge, network AS network_io_bytes_gauge,
           network / nullif(runtime, 0) AS network_io_bytes_rate_gauge
    FROM (SELECT instance, client_ip, count(*) AS api_usage_counter FROM {_COUNTED} GROUP BY ALL)
    LEFT JOIN (
        SELECT * FROM {_COUNTED} WHERE status = 200 AND end_ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY instance, client_ip ORDER BY end_ts DESC, call_id DESC) = 1
    ) USING (instance, client_ip)
"""

FLEET_USAGE_BY_CLIENT = f"""
    SELECT client_ip, {CALL_COUNTS}, count(DISTINCT instance) AS n_instances,
           count(n_values) / nullif(sum(count(n_values)) OVER (), 0) AS usage_share, max(start_ts) AS last_call_at
    FROM {CALLS} WHERE client_ip IS NOT NULL GROUP BY client_ip
"""

REQUEST_TIMINGS = f"""
    SELECT call_id, runtime AS runtime_s, runtime / nullif(n_values, 0) AS seconds_per_value,
           seconds_per_value * 1e6 AS micros_per_value, network AS network_bytes,
           network / nullif(runtime, 0) AS network_bytes_per_s
    FROM {CALLS}
"""

HTTP_REQUEST_STATS = f"""
    SELECT instance, coalesce(handler, 'none') AS handler, method, (status // 100) || 'xx' AS status_class,
           count(*) AS n_calls, CAST(sum(coalesce(request_bytes, 0)) AS BIGINT) AS request_bytes,
           CAST(sum(coalesce(response_bytes, 0)) AS BIGINT) AS response_bytes, fsum(runtime) AS runtime_sum,
           count(*) FILTER (runtime <= 0.1) AS le_100ms, count(*) FILTER (runtime <= 0.5) AS le_500ms,
           count(*) FILTER (runtime <= 1) AS le_1s
    FROM {CALLS} WHERE end_ts IS NOT NULL AND status BETWEEN 100 AND 599 GROUP BY 1, 2, 3, 4
"""

SCRAPED_USAGE_SERIES = f"""
    SELECT instance, client_ip, scrape_ts, count(*) OVER scrape AS n_new, count(*) OVER so_far AS api_usage_counter,
           last_value(CASE WHEN status = 200 THEN runtime END IGNORE NULLS) OVER so_far AS api_runtime_gauge
    FROM (SELECT *, {floor_time("end_ts", 10, 10)} AS scrape_ts FROM {_COUNTED} WHERE end_ts IS NOT NULL)
    WINDOW so_far AS (PARTITION BY instance, client_ip ORDER BY end_ts, call_id ROWS UNBOUNDED PRECEDING),
           scrape AS (PARTITION BY instance, client_ip, scrape_ts)
    QUALIFY row_number() OVER (scrape ORDER BY end_ts DESC, call_id DESC) = 1
"""

NETWORK_COUNTER_RATES = f"""
    SELECT instance, {floor_time("end_ts", 3600)} AS hour_start, count(*) AS n_readings,
           count(*) FILTER (increase < 0) AS n_resets,
           CAST(sum(if(increase < 0, network, increase)) AS BIGINT) AS bytes_moved, bytes_moved / 3600 AS bytes_per_s
    FROM (
        SELECT *, network - lag(network, 1, network) OVER (PARTITION BY instance ORDER BY end_ts, call_id) AS increase
        FROM {CALLS} WHERE end_ts IS NOT NULL AND network IS NOT NULL
    )
    GROUP BY 1, 2
"""

REPLICA_LOAD = f"""
    WITH calls AS {CALLS}, lasting AS (SELECT * FROM calls WHERE end_ts > start_ts),
    begun AS (
        SELECT DISTINCT instance, start_ts AS since, count(*) OVER (PARTITION BY instance ORDER BY start_ts) AS n
        FROM lasting
    ), ended AS (
        SELECT DISTINCT instance, end_ts AS since, count(*) OVER (PARTITION BY instance ORDER BY end_ts) AS n
        FROM lasting
    ), seen AS (
        SELECT calls.*, {floor_time("start_ts", 3600)} AS hour_start,
               coalesce(begun.n, 0) - coalesce(ended.n, 0) AS in_flight
        FROM calls
        ASOF LEFT JOIN begun ON begun.instance = calls.instance AND begun.since <= start_ts
        ASOF LEFT JOIN ended ON ended.instance = calls.instance AND ended.since <= start_ts
    )
    SELECT instance, hour_start, count(*) AS n_calls,
           count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS traffic_share,
           avg({finite_or_null("cpu_pct")}) AS mean_cpu_pct, max({finite_or_null("mem_pct")}) AS max_mem_pct,
           max(in_flight) AS peak_in_flight
    FROM seen GROUP BY instance, hour_start
"""

APPROX_HEAVY_CLIENTS = f"""
    SELECT client_ip, count(*) AS est_calls, CAST(sum(count(*)) OVER () AS BIGINT) AS total_calls
    FROM {_COUNTED} GROUP BY client_ip QUALIFY est_calls * 100 >= total_calls
"""
