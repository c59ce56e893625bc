"""Check backtests of saved models against a brute-force reference that scores one sample at a time."""

from functools import cache

from seriescast.operators.backtests import compare_on_downloads
from seriescast.plans import evaluation
from seriescast.sources.readers import load
from tests import brute_force as bf
from tests import odd_tables
from tests.comparing import assert_same_rows, collect_rows


@cache
def replayed(data_dir: str, model_id: str) -> list[dict]:
    model = bf.usable_models(data_dir)[model_id]
    rows = []
    for sample in bf.samples(
        bf.stations(data_dir).get(model["station_id"], []), model["n_lags"]
    ):
        predicted = bf.forecast(model, sample["x"])
        loss = (
            bf.scaled(model, "temp", predicted)
            - bf.scaled(model, "temp", sample["actual"])
        ) ** 2
        scores = {
            "model_id": model_id,
            "predicted": predicted,
            "residual": predicted - sample["actual"],
            "loss": loss,
        }
        rows.append(sample | scores)
    return rows


def current_model_samples(data_dir: str, split: str) -> list[tuple[dict, list[dict]]]:
    """Return a (model, scored samples) pair for each current model that has samples in the split."""
    models = bf.current_models(data_dir).values()
    model_splits = [
        (model, bf.group_rows(replayed(data_dir, model["model_id"]), "split"))
        for model in models
    ]
    return [(model, splits[split]) for model, splits in model_splits if split in splits]


def error_metrics(residuals: list[float]) -> dict:
    return {"mae": bf.mean(map(abs, residuals)), "bias": bf.mean(residuals)}


def test_predictions(spark, data_dir):
    result_df = evaluation.backtest_predictions(spark, data_dir)
    rows = (
        row
        for model in bf.current_models(data_dir).values()
        for row in replayed(data_dir, model["model_id"])
    )
    assert_same_rows(
        result_df, [bf.select_fields(row, *result_df.columns) for row in rows]
    )


def test_errors_by_split(spark, data_dir):
    expected = [
        bf.select_fields(rows[0], "model_id", "split", "station_id")
        | error_metrics([row["residual"] for row in rows])
        | {"n_samples": len(rows), "mse_scaled": bf.mean(row["loss"] for row in rows)}
        for model_id in bf.usable_models(data_dir)
        for rows in bf.group_rows(replayed(data_dir, model_id), "split").values()
    ]
    assert_same_rows(evaluation.backtest_errors_by_split(spark, data_dir), expected)


def test_validation_loss_weights_partial_batch_equally(spark, data_dir):
    expected = []
    for model, rows in current_model_samples(data_dir, "test"):
        losses = [row["loss"] for row in rows]
        batch_losses = [
            bf.mean(losses[start : start + 64]) for start in range(0, len(losses), 64)
        ]
        counts = {"n_samples": len(losses), "n_batches": len(batch_losses)}
        means = {"validation_loss": bf.mean(batch_losses), "mse": bf.mean(losses)}
        expected.append(
            bf.select_fields(model, "station_id", "model_id") | counts | means
        )
    assert any(row["n_batches"] > 1 for row in expected)
    assert_same_rows(evaluation.validation_batch_loss(spark, data_dir), expected)


def test_skill_against_baselines(spark, data_dir):
    expected = []
    for model, rows in current_model_samples(data_dir, "val"):
        row = bf.select_fields(model, "station_id", "model_id") | {
            "n_samples": len(rows),
            "model_mae": bf.mean(abs(row["residual"]) for row in rows),
            "persistence_mae": bf.mean(
                abs(row["x"][-1] - row["actual"]) for row in rows
            ),
            "window_mean_mae": bf.mean(
                abs(bf.mean(row["x"]) - row["actual"]) for row in rows
            ),
        }
        row["skill"] = (
            1 - row["model_mae"] / row["persistence_mae"]
            if row["persistence_mae"]
            else None
        )
        expected.append(row)
    assert_same_rows(evaluation.skill_against_baselines(spark, data_dir), expected)


def test_recursive_backtest(spark, data_dir):
    expected = []
    for model, rows in current_model_samples(data_dir, "val"):
        pairs = [
            {"horizon": horizon, "residual": predicted - actual}
            for row in rows
            for horizon, (predicted, actual) in enumerate(
                zip(bf.forecast_week(model, row["x"]), row["ahead"]), start=1
            )
            if bf.all_finite(actual)
        ]
        for horizon, group in bf.group_rows(pairs, "horizon").items():
            summary = {"horizon": horizon, "n_pairs": len(group)} | error_metrics(
                [pair["residual"] for pair in group]
            )
            expected.append(bf.select_fields(model, "station_id", "model_id") | summary)
    assert_same_rows(evaluation.recursive_backtest(spark, data_dir), expected)


def test_models_are_ranked_on_the_same_samples(spark, data_dir):
    expected = []
    for station_id in bf.group_rows(
        bf.table(data_dir, "recent_observations"), "station_id"
    ):
        candidates = [
            model
            for model in bf.usable_models(data_dir).values()
            if model["station_id"] in (station_id, None)
        ]
        samples = bf.download_samples(
            data_dir, station_id, max(model["n_lags"] for model in candidates)
        )
        ranking = sorted(
            (
                bf.mean(
                    abs(bf.forecast(m, row["x"][-m["n_lags"] :]) - row["actual"])
                    for row in samples
                ),
                m["model_id"],
            )
            for m in (candidates if samples else [])
        )
        current_model_id = (
            bf.current_models(data_dir).get(station_id, {}).get("model_id")
        )
        for rank, (mae, model_id) in enumerate(ranking, start=1):
            summary = {
                "n_samples": len(samples),
                "mae": mae,
                "place": rank,
                "is_current": model_id == current_model_id,
            }
            expected.append({"station_id": station_id, "model_id": model_id} | summary)
    assert_same_rows(evaluation.compare_station_models(spark, data_dir), expected)


def test_ranking_breaks_ties_by_model_id(spark, odd_dir, frame, as_if_large):
    base_model = odd_tables.make_model("original", None)
    station_by_model = {"a": None, "b": 1, "c": None, "d": 1}
    models_df = frame(
        "saved_models",
        [
            base_model | {"model_id": name, "station_id": station_by_model[name]}
            for name in station_by_model
        ],
    )
    ranked_df = compare_on_downloads(
        load(spark, odd_dir, "recent_observations"), models_df
    ).where("station_id = 1")
    assert {row["model_id"]: row["place"] for row in collect_rows(ranked_df)} == {
        "a": 1,
        "b": 2,
        "c": 3,
        "d": 4,
    }
