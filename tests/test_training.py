"""Training jobs fit the data and report metrics that match their saved models."""

import numpy as np
import pytest

from seriescast.jobs import upkeep
from seriescast.operators.model_store import get_current_models
from seriescast.operators.series import station_series
from seriescast.sources.readers import (
    load_all,
    read_downloads_csv,
    read_history_csv,
    read_stream,
    read_table,
)
from tests import brute_force as bf
from tests.comparing import collect_rows

SPLITS = ("train", "test", "val")


@pytest.fixture
def stored(spark, output):
    return lambda name: collect_rows(read_table(spark, f"{output}/{name}"))


def expected_split_report(model: dict, samples: list[dict]) -> dict:
    model, splits, report = bf.with_arrays(model), bf.group_rows(samples, "split"), {}
    for name in SPLITS:
        errors = [
            abs(bf.forecast(model, row["x"]) - row["actual"])
            for row in splits.get(name, [])
        ]
        report |= {f"n_{name}": len(errors), f"{name}_mae": bf.mean(errors)}
    return report


def train_deviations(samples: list[dict]) -> list[float]:
    labels = [row["actual"] for row in samples if row["split"] == "train"]
    label_mean = bf.mean(labels)
    return [abs(label - label_mean) for label in labels]


def assert_most_beat_mean_baseline(
    errors: dict[int, float],
    series: dict,
    split_bounds=(0.7, 0.85),
    min_labels: int = 500,
) -> None:
    """Assert that at least half of the long, non-constant series have an error below 70% of the mean baseline's MAE."""
    deviations = {
        key: train_deviations(bf.samples(rows, 7, split_bounds))
        for key, rows in series.items()
    }
    baseline_maes = {
        key: bf.mean(values)
        for key, values in deviations.items()
        if len(values) >= min_labels and any(values)
    }
    assert (
        bf.mean(
            errors[key] < 0.7 * baseline_mae
            for key, baseline_mae in baseline_maes.items()
        )
        >= 0.5
    )


def test_retraining_reports_on_every_current_model(spark, odd_dir, output):
    inputs = load_all(
        spark, odd_dir, "observations", "recent_observations", "saved_models"
    )
    report_df = upkeep.retrain_degraded(*inputs, output, tolerance=0.0)
    current_model_ids = {
        station: model["model_id"]
        for station, model in bf.current_models(odd_dir).items()
    }
    assert sorted(
        report_df.select("station_id", "previous_model_id").collect()
    ) == sorted(current_model_ids.items())
    assert (
        report_df.where("replaced").count()
        and report_df.where("replaced AND challenger_mae >= incumbent_mae").isEmpty()
    )
