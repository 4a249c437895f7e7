"""Tests for the wage models against reference fits, and for the resumable study pipeline."""

import math

import numpy as np
import pytest

from fitloom.jobs.census import study, wage_models
from fitloom.jobs.census.duckdb_sql import PERSONS_AND_HOMES, STATE_WAGES, WAGES
from fitloom.models.spec import ModelSpec
from fitloom.sources.workspace import Workspace
from tests.support import textbook
from tests.support.tables import assert_same_rows

WAGE_WITH_STATE = ModelSpec(
    "wage",
    ("h_state_x", *wage_models.WAGE_HOUSEHOLD_SPEC.predictors),
    categories=("h_state_x",),
)


def load_labelled_wages(data):
    return data.frame(
        f"FROM ({WAGES}) WHERE wage IS NOT NULL AND professional IN (0, 1)"
    )


def logistic(persons):
    return textbook.logistic(
        persons["wage"].to_numpy(), persons["professional"].to_numpy()
    )


def expected_stages(data) -> list[dict]:
    wages = data.frame(WAGES)
    merged = data.frame(PERSONS_AND_HOMES)
    persons = load_labelled_wages(data)

    def compute_ols_metrics(df, spec):
        model = textbook.fit_least_squares(df, spec)
        return (model.n, model.r_square) if model else (0, None)

    stages = {
        "wage_table": (len(wages), None),
        "wage_ols": compute_ols_metrics(wages, wage_models.WAGE_SPEC),
        "wage_ols_all": compute_ols_metrics(
            wages, wage_models.WAGE_ALL_PREDICTORS_SPEC
        ),
        "logistic": (len(persons), (logistic(persons) or [None])[-1]),
        "merged_table": (len(merged), None),
        "merged_ols": compute_ols_metrics(merged, wage_models.WAGE_HOUSEHOLD_SPEC),
        "state_means": (len(data.rows(STATE_WAGES)), None),
        "state_effects": compute_ols_metrics(merged, WAGE_WITH_STATE),
    }
    return [
        {"stage_no": stage_no, "stage": stage, "n_rows": n_rows, "fit_measure": metric}
        for stage_no, (stage, (n_rows, metric)) in enumerate(stages.items(), start=1)
    ]


def test_basic_regression_matches_reference(spark, data):
    model = textbook.fit_least_squares(data.frame(WAGES), wage_models.WAGE_SPEC)
    expected = (
        [term | {"condition_no": model.condition_no} for term in model.summary()]
        if model
        else []
    )
    assert_same_rows(wage_models.basic_regression(spark, data.dir), expected)


@pytest.mark.parametrize(
    ("job", "rows", "spec"),
    [
        (
            wage_models.regression_on_all_columns,
            WAGES,
            wage_models.WAGE_ALL_PREDICTORS_SPEC,
        ),
        (
            wage_models.regression_with_homes,
            PERSONS_AND_HOMES,
            wage_models.WAGE_HOUSEHOLD_SPEC,
        ),
        (wage_models.regression_with_states, PERSONS_AND_HOMES, WAGE_WITH_STATE),
    ],
    ids=["all_columns", "homes", "states"],
)
def test_regression_summary_matches_reference(spark, data, job, rows, spec):
    model = textbook.fit_least_squares(data.frame(rows), spec)
    assert_same_rows(job(spark, data.dir), model.summary() if model else [])


def test_professional_odds_match_reference(spark, data):
    persons = load_labelled_wages(data)
    model, expected = logistic(persons), []
    for i, term in enumerate(("intercept", "wage")):
        stats = dict.fromkeys(
            ("estimate", "std_error", "z_value", "p_value", "odds_ratio")
        )
        if model:
            estimate = float(model[0][i])
            std_error = float(model[1][i])
            p_value = math.erfc(abs(estimate / std_error) / math.sqrt(2))
            stats = dict(
                zip(
                    stats,
                    (
                        estimate,
                        std_error,
                        estimate / std_error,
                        p_value * (p_value >= 1e-9),
                        math.exp(estimate),
                    ),
                )
            )
        fit_summary = {
            "n": len(persons),
            "log_likelihood": model and model[2],
            "status": "ok" if model else "no_fit",
        }
        expected.append({"term": term} | stats | fit_summary)
    assert_same_rows(wage_models.professional_odds(spark, data.dir), expected)


def test_state_models_match_separate_logistic_fits(spark, data):
    expected = []
    for state, persons in load_labelled_wages(data).groupby("h_state"):
        model = logistic(persons)
        stats = (
            (*model[0].tolist(), float(model[1][1]), model[2]) if model else [None] * 4
        )
        expected.append(
            {
                "h_state": int(state),
                "n": len(persons),
                "status": "ok" if model else "no_fit",
            }
            | dict(
                zip(("intercept", "slope", "slope_std_error", "log_likelihood"), stats)
            )
        )
    assert_same_rows(wage_models.professional_odds_by_state(spark, data.dir), expected)


def test_every_person_is_scored(spark, data):
    model = logistic(load_labelled_wages(data))
    expected = []
    for person in data.rows(f"SELECT row_id, professional, wage FROM ({WAGES})"):
        wage = person.pop("wage")
        prob = (
            float(np.exp(-np.logaddexp(0, -model[0] @ [1, wage])))
            if model and wage is not None
            else None
        )
        expected.append(
            person
            | {
                "probability": prob,
                "pred_label": None if prob is None else int(prob > 0.5),
            }
        )
    assert_same_rows(wage_models.professional_scores(spark, data.dir), expected)


def test_study_lists_every_stage(spark, data):
    assert_same_rows(study.run_study(spark, data.dir), expected_stages(data))


def test_study_resumes_without_rerunning_completed_stages(
    spark, small_data, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            study,
            "mean_wage_by_state",
            lambda wages: wages.selectExpr("int(raise_error('stopped')) AS n"),
        )
        study.run_study(spark, small_data.dir, tmp_path)
    workspace = Workspace(spark, tmp_path)
    completed_paths = {table: workspace.folder(table) for table in workspace.tables()}
    assert set(completed_paths) == set(study.STAGES) - {"state_means"}

    assert_same_rows(
        study.run_study(spark, small_data.dir, tmp_path), expected_stages(small_data)
    )
    assert {
        table: workspace.folder(table) for table in completed_paths
    } == completed_paths
