"""Tests for the patient cost model and model registry against reference fits."""

import math

import numpy as np

from fitloom.jobs.patients import cost_model, stored_models
from fitloom.jobs.patients.duckdb_sql import RANDOM_SPLIT
from fitloom.jobs.patients.tables import COST_SPEC
from tests.support import textbook
from tests.support.tables import assert_same_rows, collect_rows


def load_patients_with_split(data):
    return data.frame(
        f"FROM patient_history JOIN ({RANDOM_SPLIT}) USING (patientid, infection_cost)"
    )


def held_out(train_df, test_df) -> dict:
    model = textbook.fit_least_squares(train_df, COST_SPEC)
    scorable_df = model.scorable(test_df) if model else test_df[:0]
    costs = scorable_df[COST_SPEC.label]
    mse = float(np.mean(model.errors(scorable_df) ** 2)) if len(scorable_df) else None
    return {
        "n_train": model.n if model else 0,
        "n_test": len(test_df),
        "n_scored": len(scorable_df),
        "rmse": mse and math.sqrt(mse),
        "r_square": float(1 - mse / costs.var(ddof=0)) if costs.nunique() > 1 else None,
    }


def test_registered_model_is_evaluated_on_test_split(spark, data):
    patients = load_patients_with_split(data)
    expected = held_out(
        patients[patients["draw"] < 0.2], patients[patients["draw"] >= 0.2]
    )
    del expected["rmse"]
    [report] = collect_rows(cost_model.train_and_report(spark, data.dir))
    assert report.pop("model_bytes") > 0
    assert_same_rows([report], [{"model_id": 1} | expected])


def test_coefficients_match_reference_fit_on_training_split(spark, data):
    model = textbook.fit_least_squares(
        load_patients_with_split(data).query("draw < 0.2"), COST_SPEC
    )
    assert_same_rows(
        cost_model.coefficients(spark, data.dir), model.summary() if model else []
    )


def test_cross_validation_matches_five_separate_fits(spark, data):
    patients = textbook.complete(load_patients_with_split(data), COST_SPEC)
    fold = np.floor(5 * patients["draw"]) + 1
    expected = [
        {"fold_no": k} | held_out(patients[fold != k], patients[fold == k])
        for k in range(1, 6)
    ]
    assert_same_rows(cost_model.cross_validation(spark, data.dir), expected)


def test_each_hospital_is_scored_by_its_own_model(spark, data):
    expected = []
    for hospital, patients in load_patients_with_split(data).groupby("hospital_no"):
        train_df = patients[patients["draw"] < 0.2]
        test_df = patients[patients["draw"] >= 0.2]
        if model := textbook.fit_least_squares(train_df, COST_SPEC):
            has_enough_rows = model.n > len(model.terms)
            metrics = held_out(train_df, test_df if has_enough_rows else test_df[:0])
            expected.append(
                {
                    "hospital_no": int(hospital),
                    "status": "ok" if has_enough_rows else "too_few",
                    "n_train": model.n,
                }
                | {
                    "train_r_square": model.r_square if has_enough_rows else None,
                    "n_scored": metrics["n_scored"],
                }
                | {"test_rmse": metrics["rmse"], "test_r_square": metrics["r_square"]}
            )
    assert_same_rows(cost_model.by_hospital(spark, data.dir), expected)


def test_register_new_model_is_idempotent(spark, data, tmp_path):
    registry, model = data.rows("FROM cost_model_terms"), textbook.fit_least_squares(
        load_patients_with_split(data), COST_SPEC
    )
    if model:
        model_id = max(term["model_id"] for term in registry) + 1
        registry += [
            {
                "model_id": model_id,
                "term": term,
                "estimate": model.estimates.get(term, 0.0),
            }
            | {"std_error": model.std_errors.get(term), "df_residual": model.df}
            for term in (
                *model.terms,
                *(f"{name}={levels[0]}" for name, levels in model.levels.items()),
            )
        ]
    for _ in range(2):
        assert_same_rows(
            cost_model.register_new_model(spark, data.dir, tmp_path), registry
        )


def test_stored_coefficient_p_values_match_t_test(spark, data):
    expected = []
    for term in data.rows("FROM cost_model_terms WHERE std_error IS NOT NULL"):
        df_residual = term.pop("df_residual")
        expected.append(
            term | textbook.t_test(term["estimate"], term["std_error"], df_residual)
        )
    assert_same_rows(stored_models.coefficients(spark, data.dir), expected)
