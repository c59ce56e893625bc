"""Fine-tune saved models on new samples."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.operators.fitting import all_passes, fit_by_shards, fit_whole, unstarted
from seriescast.operators.learners import FullBatchTuning
from seriescast.operators.model_store import flatten_weights
from seriescast.operators.skew import salted_join
from seriescast.session import TASK_SAMPLES
from seriescast.sources.scratch import WIDE_ROW_OPTIONS, materialize, new_scratch_path
from seriescast.sources.tables import TableLayout, Table


@dataclass(frozen=True)
class TuningConfig:
    """Full-batch Adam settings. The learning rate is multiplied by ``decay`` every ``decay_every`` steps."""

    steps: int = 10
    lr: float = 0.001
    decay_every: int = 7
    decay: float = 0.1


def fine_tune_models(
    scaled_samples: DataFrame, id_col: str, models: DataFrame, config: TuningConfig
) -> DataFrame:
    """Fine-tune each of the usable ``models`` on the samples with its ``model_id``. ``id_col`` identifies a sample.

    Returns the final training states, where ``losses`` holds the loss before each step and after the last.
    """
    samples = materialize(
        scaled_samples.select("model_id", F.col(id_col).alias("slot"), "x", "y"),
        "samples",
    )
    states = materialize(_initial_states(samples, models, config), "states", wide=True)
    sample_counts = states.select("model_id", F.col("n_train").alias("count"))
    run_lookup = states.select("model_id", "run_id", "n_shards")
    samples_with_shard = salted_join(
        samples, run_lookup, ["model_id"], ["slot"], demand=sample_counts
    ).withColumns(
        {"shard": F.pmod(F.hash("slot"), F.col("n_shards")), "is_test": F.lit(False)}
    )
    spark = models.sparkSession
    learner = FullBatchTuning()
    is_single_shard = F.col("n_shards") == 1
    progress_table = Table(
        spark,
        new_scratch_path(spark, "progress"),
        TableLayout(options=WIDE_ROW_OPTIONS),
    )
    single_shard_states = fit_whole(
        samples_with_shard.where(is_single_shard),
        states.where(is_single_shard),
        partial(all_passes, learner),
    )
    multi_shard_states = fit_by_shards(
        samples_with_shard.where(~is_single_shard),
        states.where(~is_single_shard),
        learner,
        progress_table,
    )
    return materialize(
        single_shard_states.union(multi_shard_states), "tuned", wide=True
    )


def tuning_report(states: DataFrame, config: TuningConfig) -> DataFrame:
    """Report each model's loss before and after fine-tuning, and the tuned model ID (null if fine-tuning failed)."""
    return states.select(
        "station_id",
        "model_id",
        F.col("n_train").alias("n_samples"),
        F.get("losses", 0).alias("loss_before"),
        F.get("losses", config.steps).alias("loss_after"),
        F.when(F.col("failure").isNull(), F.col("run_id")).alias("tuned_model_id"),
    )


def _initial_states(
    samples: DataFrame, models: DataFrame, config: TuningConfig
) -> DataFrame:
    digest = F.bit_xor(F.xxhash64("slot", "x", "y")).cast("string")
    runs = samples.groupBy("model_id").agg(
        F.md5(F.concat_ws("/", "model_id", digest, F.lit(repr(config)))).alias(
            "run_id"
        ),
        F.count("*").alias("n_train"),
        F.ceil(F.count("*") / TASK_SAMPLES.get(samples.sparkSession))
        .cast("int")
        .alias("n_shards"),
    )
    model_states = models.select(
        "model_id",
        "station_id",
        "hidden_size",
        "num_layers",
        "scaler",
        flatten_weights().alias("weights"),
        F.lit(None).cast("array<double>").alias("moments"),
        F.array().cast("array<double>").alias("losses"),
        F.lit(config.steps + 1).alias("passes_left"),
        F.lit(config.lr).alias("lr"),
        F.lit(config.decay_every).alias("decay_every"),
        F.lit(config.decay).alias("decay"),
    )
    return model_states.join(runs, "model_id").withColumns(unstarted())
