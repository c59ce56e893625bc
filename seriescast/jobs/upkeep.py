"""Model maintenance jobs. Each writes updated models to its own output and leaves the input models unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.functions.splits import Cuts
from seriescast.jobs.trainer import TrainingPlan, store_models
from seriescast.operators import degradation, forecasting, history, runs
from seriescast.operators.history import STATION_DAY_KEY
from seriescast.operators.model_store import CurrentModels
from seriescast.operators.runs import Recipe
from seriescast.operators.samples import Features
from seriescast.operators.series import STATION_KEYS
from seriescast.operators.tuning import TuningConfig, fine_tune_models, tuning_report
from seriescast.sources.scratch import materialize
from seriescast.sources.tables import save

_CHALLENGER_CUTS = Cuts(0.95, 0.95)
#: The newest samples are held out for evaluation, so neither a challenger's scaler nor its weights are fit on them.
CHALLENGER_FEATURES = Features(fit_on=_CHALLENGER_CUTS)
CHALLENGER_RECIPE = Recipe(
    "challenger",
    hidden_size=16,
    lr=0.01,
    epochs=30,
    cuts=_CHALLENGER_CUTS,
    decay_every=20,
)


def fine_tune(
    downloads: DataFrame,
    models: DataFrame,
    output: str,
    steps: int = 10,
    lr: float = 0.001,
) -> DataFrame:
    """Fine-tune each current model for ``steps`` Adam steps on all samples from its station's downloads.

    The tuned ``models`` keep their scalers and get new ids. The ``report`` has the loss before and after tuning.
    """
    config = TuningConfig(steps, lr)
    current_models = CurrentModels.of(models)
    samples = forecasting.with_saved_scaling(
        forecasting.build_download_samples(downloads, current_models.catalog)
    )
    states = fine_tune_models(samples, "line_id", current_models.with_weights(), config)
    store_models(
        runs.as_models(states.where(F.col("failure").isNull()), STATION_KEYS), output
    )
    return save(tuning_report(states, config), output, "report")


def retrain_degraded(
    observations: DataFrame,
    downloads: DataFrame,
    models: DataFrame,
    output: str,
    tolerance: float = 1.25,
    min_days: int = 7,
    features: Features = CHALLENGER_FEATURES,
    recipe: Recipe = CHALLENGER_RECIPE,
) -> DataFrame:
    """Retrain degraded station models and promote each challenger only if it outperforms the current model.

    The downloads are merged into the history. A current model is *degraded* if its error on the downloaded days
    exceeds ``tolerance`` times its error on the other days. A challenger is trained on the merged history and promoted
    if it has a lower error on the days of its holdout set that both models can score. Both checks require ``min_days``
    days of data. Promoted challengers are saved as ``models``; the ``report`` has one row per current model.
    """
    merged = history.merge_days(
        history.observations_as_downloads(observations),
        history.deduplicate_downloads(downloads),
    )
    days = materialize(
        merged.select(
            *STATION_DAY_KEY, "temp", F.col("fetched_at").isNotNull().alias("recent")
        ),
        "days",
    )
    residuals = materialize(
        degradation.compute_champion_residuals(days, models), "residuals"
    )
    health = materialize(
        degradation.check_model_health(residuals, tolerance, min_days), "health"
    )

    degraded_days = days.join(
        health.where(F.col("degraded")), "station_id", "left_semi"
    )
    plan = TrainingPlan.per_series(
        history.to_daily_series(degraded_days), features, [recipe], "retraining"
    )
    states = plan.train(output)
    evaluations = degradation.evaluate_challengers(
        plan.predictions(plan.models(states)), residuals, min_days
    )

    report = save(
        degradation.select_serving_models(models, health, evaluations), output, "report"
    )
    promoted_runs = report.where(F.col("replaced")).select(
        F.col("model_id").alias("run_id")
    )
    plan.save_models(states.join(promoted_runs, "run_id", "left_semi"), output)
    return report
