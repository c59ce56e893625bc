"""Jobs that publish reports from the run store and the request log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.operators import experiments, telemetry
from seriescast.operators.skew import salted_join
from seriescast.sources.readers import read_table
from seriescast.sources.tables import TableLayout, Table, save

# Experiment names are free text with unbounded cardinality, so tables are partitioned by a hash of the name.
_NUM_PARTITION_BUCKETS = 16


def write_ledger(runs: DataFrame, metrics: DataFrame, output: str) -> DataFrame:
    """Write the flattened active ``runs`` and their ``metrics``, partitioned and sorted for ``read_experiment``."""
    ledger_df = _save_partitioned(experiments.ledger(runs, metrics), output, "runs")
    key_counts = ledger_df.select("run_id", F.col("n_entries").alias("count"))
    entries_df = salted_join(
        metrics,
        ledger_df.select("run_id", "experiment"),
        ["run_id"],
        ["entry_id"],
        demand=key_counts,
    )
    _save_partitioned(entries_df, output, "metrics")
    return ledger_df


def read_experiment(spark: SparkSession, path: str, experiment: str) -> DataFrame:
    """Read one experiment from a ``write_ledger`` table, using partition pruning and row group skipping."""
    partition_df = read_table(spark, path).where(
        F.col("shelf") == _partition_bucket(F.lit(experiment))
    )
    return partition_df.where(F.col("experiment") == experiment).drop("shelf")


def promote_models(
    models: DataFrame, runs: DataFrame, metrics: DataFrame, output: str
) -> DataFrame:
    """Write each station's model promotion ``decisions`` and upsert any changes into the ``serving`` table."""
    decisions_df = save(
        experiments.promotions(models, runs, metrics), output, "decisions"
    )
    serving_table = Table(
        models.sparkSession, f"{output}/serving", TableLayout(keys=["station_id"])
    )
    if not serving_table.exists():
        serving_table.replace(
            decisions_df.select(
                "station_id", F.col("previous_model_id").alias("model_id")
            )
        )
    changes_df = decisions_df.select("station_id", "model_id").join(
        serving_table.read(), ["station_id", "model_id"], "left_anti"
    )
    if not changes_df.isEmpty():
        serving_table.upsert(changes_df)
    return decisions_df


def export_client_metrics(log: DataFrame, output: str) -> DataFrame:
    """Recompute the ``client_metrics`` snapshot from the request log and overwrite it."""
    return save(
        telemetry.client_metrics(telemetry.filter_counted_calls(log).distinct()),
        output,
        "client_metrics",
    )


def _partition_bucket(experiment: Column) -> Column:
    return F.pmod(F.hash(experiment), F.lit(_NUM_PARTITION_BUCKETS))


def _save_partitioned(df: DataFrame, output: str, name: str) -> DataFrame:
    sorted_df = df.withColumn(
        "shelf", _partition_bucket(F.col("experiment"))
    ).sortWithinPartitions("shelf", "experiment")
    return save(sorted_df, output, name, TableLayout(partition_by=["shelf"])).drop(
        "shelf"
    )
