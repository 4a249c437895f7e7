"""Tests for the ridge regression jobs, using an SVD fit per body style as the reference."""

import pandas as pd
import pytest

from fitloom.jobs.cars import fuel_economy, preparation
from fitloom.jobs.cars.duckdb_sql import LOADED_CARS
from fitloom.jobs.cars.tables import FUEL_ECONOMY_SPEC
from fitloom.sources.workspace import Workspace
from tests.support import textbook
from tests.support.tables import assert_same_rows, collect_rows


def fit_reference_style_models(cars: pd.DataFrame) -> dict[str, textbook.RidgeModel]:
    by_style = textbook.complete(cars, FUEL_ECONOMY_SPEC).groupby("body_style")
    return {
        style: textbook.RidgeModel(rows, FUEL_ECONOMY_SPEC) for style, rows in by_style
    }


def coefficients(step: dict | None) -> dict:
    return {
        f"coef_{name}": step and float(step["b"][i])
        for i, name in enumerate(FUEL_ECONOMY_SPEC.predictors)
    }


def expected_model_metrics(model: textbook.RidgeModel) -> dict:
    best_step = model.best
    tuning_result = {
        "status": "ok" if best_step else "degenerate",
        "penalty": best_step and best_step["step_no"] / 100,
    }
    return (
        tuning_result
        | coefficients(best_step)
        | {"r_square": best_step and best_step["r_square"]}
    )


def test_report_selects_best_penalty_per_style(spark, data):
    models = fit_reference_style_models(data.frame("FROM car_specs"))
    expected = [
        {"body_style": style, "n": model.n} | expected_model_metrics(model)
        for style, model in models.items()
    ]
    assert_same_rows(fuel_economy.train_and_report(spark, data.dir), expected)


def test_regularization_path_includes_every_penalty(spark, data):
    expected = [
        {
            "body_style": style,
            "step_no": step["step_no"],
            "penalty": step["step_no"] / 100,
            "n": model.n,
        }
        | {
            "df": step["df"],
            "gcv": step["gcv"],
            **coefficients(step),
            "is_best": step is model.best,
        }
        for style, model in fit_reference_style_models(
            data.frame("FROM car_specs")
        ).items()
        for step in model.path
    ]
    assert_same_rows(fuel_economy.penalty_path(spark, data.dir), expected)


def test_predictions_cover_all_cars_with_a_fitted_style_model(spark, data):
    models = {
        style: model
        for style, model in fit_reference_style_models(
            data.frame("FROM car_specs")
        ).items()
        if model.best
    }
    expected = [
        {name: car[name] for name in ("car_id", "body_style", "highway_mpg")}
        | {"prediction": models[car["body_style"]].predict(car)}
        for car in data.rows("FROM car_specs")
        if car["body_style"] in models
    ]
    assert_same_rows(fuel_economy.predictions(spark, data.dir), expected)


def test_refreshed_models_match_full_refit(spark, data):
    cars = data.frame(f"FROM car_specs UNION ALL BY NAME ({LOADED_CARS})")
    new_counts = (
        textbook.complete(cars, FUEL_ECONOMY_SPEC)
        .groupby("body_style")["file_id"]
        .count()
    )
    expected = [
        {"body_style": style, "n": model.n, "n_new": int(new_counts[style])}
        | {
            "change_kind": {model.n: "inserted", 0: "kept"}.get(
                new_counts[style], "updated"
            ),
            **expected_model_metrics(model),
        }
        for style, model in fit_reference_style_models(cars).items()
    ]
    assert_same_rows(fuel_economy.refresh_models(spark, data.dir), expected)


def test_refresh_can_be_retried_after_failure_between_append_and_upsert(
    spark, small_data, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(fuel_economy, "upsert", lambda *_: 1 / 0)
        fuel_economy.refresh_models(spark, small_data.dir, tmp_path)

    retry_result = collect_rows(
        fuel_economy.refresh_models(spark, small_data.dir, tmp_path)
    )

    assert_same_rows(retry_result, fuel_economy.refresh_models(spark, small_data.dir))
    car_ids = [
        car["car_id"] for car in collect_rows(Workspace(spark, tmp_path).read("cars"))
    ]
    assert (
        len(set(car_ids))
        == len(car_ids)
        == len(small_data.rows("FROM car_specs")) + len(small_data.rows(LOADED_CARS))
    )


def test_load_accounts_for_every_line_and_registers_catalog_tables(
    spark, small_data, tmp_path
):
    preparation.load_deliveries(spark, small_data.dir, tmp_path)
    schema = Workspace.for_job(spark, "cars", tmp_path, in_catalog=True).schema
    loaded_df = spark.table(f"{schema}.cars")
    rejected_df = spark.table(f"{schema}.cars_rejected")
    assert rejected_df.columns == ["file_id", "line_no", "line", "reason"]
    assert_same_rows(
        loaded_df.select("file_id", "line_no").union(
            rejected_df.where("reason IS NOT NULL").select("file_id", "line_no")
        ),
        small_data.rows(
            "SELECT file_id, line_no FROM delivery_lines WHERE feed = 'cars'"
        ),
    )
