"""DuckDB SQL reference queries for ``plans.experiments``."""

from seriescast.plans.common_sql import (
    CURRENT_MODELS,
    USABLE_MODELS,
    finite_or_null,
    try_parse_number,
    seconds_between,
)


def _parse_int_param(param: str) -> str:
    return f"CASE WHEN regexp_full_match(params['{param}'], '[0-9]{{1,9}}') THEN CAST(params['{param}'] AS INTEGER) END"


def _latest_metric_entries(metric: str, partition_by: str) -> str:
    return f"""(
        SELECT run_id, step, batch_no, {finite_or_null("metric_value")} AS value FROM run_metrics WHERE metric = '{metric}'
        QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY step DESC, logged_at DESC, entry_id DESC) = 1
    )"""


_RUNS = f"""(
    SELECT r.*, params['Cuts'] AS cuts, {try_parse_number("params['Learning rate']")} AS learning_rate,
           {_parse_int_param("Epoch count")} AS epoch_count, {_parse_int_param("Hidden size")} AS hidden_size, value AS error
    FROM training_runs r LEFT JOIN {_latest_metric_entries("Error", "run_id")} USING (run_id)
)"""

_RATED_RUNS = f"""(
    SELECT * FROM {_RUNS}
    WHERE lifecycle_stage = 'active' AND status = 'FINISHED' AND cuts IS NOT NULL AND error IS NOT NULL
)"""

_CURVES = _latest_metric_entries("Validation Loss", "run_id, step")

RUN_LEDGER = f"""
    SELECT run_id, experiment, run_name, status, {seconds_between("start_ts", "end_ts")} AS duration_s, learning_rate,
           epoch_count, error, (SELECT count(*) FROM run_metrics m WHERE m.run_id = r.run_id) AS n_entries
    FROM {_RUNS} r WHERE lifecycle_stage = 'active'
"""

BEST_RUNS = f"""
    SELECT station_id, cuts,
           CAST(row_number() OVER (PARTITION BY station_id, cuts ORDER BY error, run_id) AS INTEGER) AS place,
           run_id, experiment, run_name, error
    FROM {_RATED_RUNS} WHERE station_id IS NOT NULL QUALIFY place <= 3
"""

RUNNING_BATCH_LOSS = f"""
    SELECT run_id, step AS epoch, batch_no // 100 AS block_no,
           CASE WHEN count(value) = 100 THEN avg(value) END AS mean_loss
    FROM {_latest_metric_entries("Batch Loss", "run_id, step, batch_no")} WHERE batch_no >= 0
    GROUP BY 1, 2, 3 HAVING count(*) = 100
"""

LEARNING_RATE_SCHEDULE = f"""
    SELECT run_id, step AS epoch, learning_rate * pow(0.1, step // 7) AS lr, value AS validation_loss
    FROM {_CURVES} JOIN {_RUNS} USING (run_id) WHERE step >= 0
"""

VALIDATION_CURVE_SUMMARY = f"""
    SELECT run_id, count(*) AS n_epochs, first(step ORDER BY value, step) FILTER (value IS NOT NULL) AS best_epoch,
           min(value) AS best_loss, max(step) AS last_epoch, last(value ORDER BY step) AS last_loss,
           last_loss - best_loss AS excess, count(value) < count(*) AS diverged
    FROM {_CURVES} GROUP BY run_id
"""

HYPERPARAMETER_ERROR_SPREAD = f"""
    SELECT cuts, hidden_size, learning_rate, epoch_count, count(*) AS n_runs, avg(error) AS mean_error,
           stddev_samp(error) AS stddev_error, min(error) AS min_error, max(error) AS max_error
    FROM {_RATED_RUNS} WHERE hidden_size IS NOT NULL AND learning_rate IS NOT NULL AND epoch_count IS NOT NULL
    GROUP BY ALL
"""

EXPERIMENT_SUMMARY = f"""
    SELECT experiment, count(*) AS n_runs, count(*) FILTER (status = 'FINISHED') AS n_finished,
           count(*) FILTER (status IN ('FAILED', 'KILLED')) AS n_failed, count(error) AS n_with_error,
           sum({seconds_between("start_ts", "end_ts")}) AS run_seconds,
           {seconds_between("min(start_ts)", "max(end_ts)")} AS wall_seconds
    FROM {_RUNS} WHERE lifecycle_stage = 'active' GROUP BY experiment
"""

PROMOTE_BEST_MODELS = f"""
    WITH rated AS (
        SELECT m.station_id, model_id, cuts, error FROM {USABLE_MODELS} m JOIN {_RATED_RUNS} USING (run_id)
    )
    SELECT served.station_id, served.model_id AS previous_model_id,
           coalesce(rival.model_id, served.model_id) AS model_id, rival.error,
           coalesce(rival.model_id <> served.model_id, false) AS promoted
    FROM {CURRENT_MODELS} served
    LEFT JOIN rated own ON own.model_id = served.model_id
    LEFT JOIN rated rival ON rival.station_id = own.station_id AND rival.cuts = own.cuts
    QUALIFY row_number() OVER (PARTITION BY served.station_id ORDER BY rival.error, promoted, rival.model_id) = 1
"""
