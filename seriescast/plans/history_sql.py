"""DuckDB SQL equivalents of the queries in ``plans.history``."""

from seriescast.plans.common_sql import (
    DOWNLOADED_DAYS,
    MEASURED_DAYS,
    SENSOR_SERIES,
    valid_date_rows_sql,
    try_parse_number,
    samples_sql,
    station_samples_sql,
    strip_whitespace,
    try_parse_date,
)

_FILE_LINES = """
    split_files AS (
        SELECT file_id, station_id,
               [l FOR l IN regexp_split_to_array(regexp_replace(content, '^' || chr(65279), ''), '\\r|\\n') IF l <> '']
               AS lines
        FROM weather_files
    ), file_lines AS (
        SELECT file_id, station_id, CAST(generate_subscripts(lines, 1) - 1 AS INTEGER) AS line_no,
               unnest(lines) AS line
        FROM split_files
    ), records AS (
        SELECT *, [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
                   FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
        FROM file_lines
    ), headers AS (SELECT file_id, fields AS names FROM records WHERE line_no = 0)
"""

_MERGED_DAYS = f"""(
    SELECT station_id, obs_date, coalesce(fresh.temp, stored.temp) AS temp, stored.temp AS previous_temp
    FROM {MEASURED_DAYS} stored FULL JOIN {DOWNLOADED_DAYS} fresh USING (station_id, obs_date)
)"""

INGEST_WEATHER_FILES = f"""
    WITH {_FILE_LINES}, checked AS (
        SELECT *, fields[list_position(names, 'datetime')] AS date_text,
               fields[list_position(names, 'temp')] AS temp_text,
               CASE WHEN NOT list_has_all(names, ['datetime', 'temp']) THEN 'bad_header'
                    WHEN len(fields) <> len(names) THEN 'bad_shape'
                    WHEN {try_parse_date("date_text")} IS NULL THEN 'bad_date'
                    WHEN {strip_whitespace("temp_text")} IN ('', 'NaN') THEN 'missing_temp'
                    WHEN {try_parse_number("temp_text")} IS NULL THEN 'bad_temp'
                    ELSE 'ok' END AS verdict
        FROM records JOIN headers USING (file_id) WHERE line_no > 0
    )
    SELECT file_id, line_no, station_id, verdict,
           CASE WHEN verdict IN ('ok', 'missing_temp') THEN {try_parse_date("date_text")} END AS obs_date,
           CASE WHEN verdict = 'ok' THEN {try_parse_number("temp_text")} END AS temp
    FROM checked
"""

WEATHER_FILE_SHAPES = f"""
    WITH {_FILE_LINES}
    SELECT file_id, station_id, greatest(len(lines) - 1, 0) AS n_rows,
           CAST(coalesce(len(names), 0) AS INTEGER) AS n_columns, coalesce(names, []) AS column_names,
           coalesce(list_has_all(names, ['datetime', 'temp']), false) AS loadable
    FROM split_files LEFT JOIN headers USING (file_id)
"""

OBSERVATION_QUALITY_REPORT = f"""
    WITH totals AS (SELECT station_id, count(*) AS n_rows FROM observations GROUP BY ALL),
    series AS (
        SELECT *, obs_date - lag(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date) - 1 AS gap
        FROM {valid_date_rows_sql("observations")}
    ), days AS (
        SELECT station_id, count(*) AS n_dated, count(temp) AS n_temps, count(DISTINCT obs_date) AS n_days,
               min(obs_date) AS first_date, max(obs_date) AS last_date, max(gap) AS gap
        FROM series GROUP BY ALL
    ), complete AS (SELECT station_id, count(*) AS n FROM {station_samples_sql()} GROUP BY ALL)
    SELECT station_id, n_rows, n_rows - coalesce(n_dated, 0) AS n_bad_dates,
           coalesce(n_dated - n_temps, 0) AS n_missing_temps, coalesce(n_dated - n_days, 0) AS n_repeats,
           first_date, last_date, coalesce(last_date - first_date + 1 - n_days, 0) AS n_absent_days,
           greatest(gap, 0) AS longest_gap, coalesce(n, 0) AS n_samples
    FROM totals LEFT JOIN days USING (station_id) LEFT JOIN complete USING (station_id)
"""

EXTRACT_DAILY_SERIES = f"""
    SELECT obs_id, station_id, row_number() OVER (PARTITION BY station_id ORDER BY obs_date, obs_id) - 1 AS pos,
           obs_date, temp
    FROM {valid_date_rows_sql("observations")}
"""

SERIES_PREVIEW = f"""
    SELECT o.station_id, CAST(pos AS INTEGER) AS pos, obs_id, obs_date, o.temp, humidity, sky
    FROM ({EXTRACT_DAILY_SERIES}) JOIN observations o USING (obs_id) WHERE pos < 5
"""

LATEST_WINDOW = f"""
    SELECT station_id, min(obs_date) AS first_date, max(obs_date) AS last_date,
           list(temp ORDER BY obs_date, obs_id) AS x, count(temp) = 7 AS ready
    FROM (
        SELECT * FROM {valid_date_rows_sql("observations")}
        QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY obs_date DESC, obs_id DESC) <= 7
    )
    GROUP BY station_id
"""

UPSERT_RECENT_OBSERVATIONS = f"""
    SELECT *, CASE WHEN previous_temp IS NULL THEN 'inserted' WHEN temp <> previous_temp THEN 'updated'
                   ELSE 'unchanged' END AS outcome
    FROM {_MERGED_DAYS}
"""

REFRESH_SAMPLES_AFTER_UPSERT = f"""
    SELECT station_id, obs_date, fresh.x, fresh.y, if(stale.y IS NULL, 'inserted', 'updated') AS outcome
    FROM {samples_sql(_MERGED_DAYS, "station_id", "obs_date")} fresh
    LEFT JOIN {samples_sql(MEASURED_DAYS, "station_id", "obs_date")} stale USING (station_id, obs_date)
    WHERE stale.y IS NULL OR stale.y <> fresh.y OR stale.x <> fresh.x
"""

DAILY_SERIES_FROM_READINGS = f"""
    SELECT sensor_id, CAST(make_timestamp(epoch_us(read_at)) AS DATE) AS obs_date, count(*) AS n_readings,
           count(*) - count(temp) AS n_missing, avg(temp) AS temp, min(temp) AS temp_min, max(temp) AS temp_max
    FROM {SENSOR_SERIES} GROUP BY 1, 2
"""
