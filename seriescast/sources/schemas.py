"""Schema definitions for the input tables."""

SCALER_TYPE = "array<struct<feature: string, data_min: double, data_max: double, lo: double, hi: double>>"
WEIGHTS_TYPE = "map<string, array<double>>"

SCHEMAS = {
    "observations": (
        "obs_id bigint, station_id bigint, datetime string, temp double, humidity double, rain_mm double,"
        " wind_kmh double, sky string, remarks string"
    ),
    "recent_observations": "line_id bigint, station_id bigint, fetched_at timestamp, datetime string, temp double",
    "weather_files": "file_id bigint, station_id bigint, file_name string, fetched_at timestamp, content string",
    "sensor_readings": "reading_id bigint, sensor_id bigint, read_at timestamp, received_at timestamp, temp double",
    "saved_models": (
        "model_id string, station_id bigint, run_id string, saved_at timestamp, n_lags int, hidden_size int,"
        f" num_layers int, scaler {SCALER_TYPE}, weights {WEIGHTS_TYPE}"
    ),
    "forecast_requests": (
        "request_id bigint, client_ip string, model_id string, received_at timestamp, text_input string"
    ),
    "request_files": "version_id bigint, file_path string, model_id string, modified_at timestamp, content string",
    "request_log": (
        "call_id bigint, instance string, client_ip string, handler string, method string, status int,"
        " start_ts timestamp, end_ts timestamp, n_values int, cpu_pct double, mem_pct double, bytes_sent bigint,"
        " bytes_recv bigint, request_bytes bigint, response_bytes bigint"
    ),
    "issued_forecasts": (
        "forecast_id bigint, station_id bigint, model_name string, issued_at timestamp, target_date date,"
        " predicted double"
    ),
    "sweep_configs": "config_name string, hidden_size int, lr double, epochs int, cut1 double, cut2 double",
    "training_runs": (
        "run_id string, experiment string, station_id bigint, run_name string, status string, lifecycle_stage string,"
        " start_ts timestamp, end_ts timestamp, params map<string, string>"
    ),
    "run_metrics": (
        "entry_id bigint, run_id string, metric string, step int, batch_no int, metric_value double,"
        " logged_at timestamp"
    ),
}
