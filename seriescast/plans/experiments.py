"""Reports on tracked training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriescast.jobs import reporting
from seriescast.operators import experiments
from seriescast.sources.readers import load, load_all
from seriescast.sources.scratch import new_scratch_path

_RUN_STORE = ("training_runs", "run_metrics")


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a comparison table of the active runs with their parameters and final error."""
    return reporting.write_ledger(
        *load_all(spark, data_dir, *_RUN_STORE), new_scratch_path(spark, "ledger")
    )


def best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three runs per station and holdout split."""
    return experiments.best_runs(*load_all(spark, data_dir, *_RUN_STORE))


def running_batch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the logged training loss over each complete block of 100 batches."""
    return experiments.running_loss(load(spark, data_dir, "run_metrics"))


def learning_rate_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation loss and learning rate for each logged epoch."""
    return experiments.learning_rates(*load_all(spark, data_dir, *_RUN_STORE))


def validation_curve_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's best and last epoch, and whether the run diverged."""
    return experiments.curve_summary(load(spark, data_dir, "run_metrics"))


def hyperparameter_error_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and range of the holdout error per hyperparameter combination."""
    return experiments.error_spread(*load_all(spark, data_dir, *_RUN_STORE))


def experiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each experiment's run counts by status and its total runtime."""
    return experiments.summary(*load_all(spark, data_dir, *_RUN_STORE))


def promote_best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model to serve for each station and flag whether it replaces the current one."""
    inputs = load_all(spark, data_dir, "saved_models", *_RUN_STORE)
    return reporting.promote_models(*inputs, new_scratch_path(spark, "promotion"))
