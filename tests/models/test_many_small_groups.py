"""Compare grouped fits with per-group reference fits on small random groups with ties, duplicates and collinearity."""

import numpy as np
import pandas as pd
import pytest

from fitloom.models.least_squares import fit_least_squares, explode_terms
from fitloom.models.logistic import fit_logistic
from fitloom.models.ridge import fit_ridge
from fitloom.models.spec import ModelSpec
from tests.support import textbook
from tests.support.tables import assert_same_rows

FEATURES = ("a", "b", "c", "d")


def generate_random_groups(n_groups: int, most_rows: int) -> pd.DataFrame:
    rng, group_pdfs = np.random.default_rng(7), []
    for group_id in range(n_groups):
        n = rng.integers(1, most_rows + 1)
        values = np.column_stack(
            [
                rng.integers(0, rng.choice([2, 3, 10, 200]), n)
                for _ in range(len(FEATURES) + 1)
            ]
        )
        if rng.random() < 0.3:
            values[:, 2] = values[:, 0] + values[:, 1]
        pdf = pd.DataFrame(
            values * [0.01, 50, 0.1, 1, 1] + [3.3, 4_800, 0, 0, 20],
            columns=[*FEATURES, "y"],
        )
        is_high = rng.random(n) < 0.1 + 0.6 * (values[:, 0] > np.median(values[:, 0]))
        group_pdfs.append(
            pdf.assign(
                g=group_id, kind=rng.choice(list("xyz"), n), high=is_high.astype(int)
            )
        )
    return pd.concat(group_pdfs, ignore_index=True)


def test_least_squares_matches_reference(spark):
    pdf = generate_random_groups(300, most_rows=14)
    spec = ModelSpec("y", ("kind", *FEATURES), ("kind",))
    expected = []
    for group_id, group_pdf in pdf.groupby("g"):
        reference = textbook.LeastSquaresModel(group_pdf, spec)
        expected += [
            {"g": group_id, "term": term, "estimate": reference.estimates.get(term)}
            for term in reference.terms
        ]
    actual = explode_terms(fit_least_squares(spark.createDataFrame(pdf), spec, ["g"]))
    assert_same_rows(actual.select("g", "term", "estimate"), expected)


def test_ridge_matches_reference(spark):
    pdf = generate_random_groups(300, most_rows=9)
    spec = ModelSpec("y", FEATURES)
    expected = []
    for group_id, group_pdf in pdf.groupby("g"):
        reference = textbook.RidgeModel(group_pdf, spec)
        expected += [
            {
                "g": group_id,
                "step_no": step["step_no"],
                "df": step["df"],
                "gcv": step["gcv"],
            }
            | {"coefficients": step["b"].tolist(), "lowest_gcv": reference.best["gcv"]}
            for step in reference.path
        ]
    actual = fit_ridge(spark.createDataFrame(pdf), spec, ["g"]).selectExpr(
        "g", "best.gcv AS lowest_gcv", "inline(path)"
    )
    assert_same_rows(actual.select(*expected[0]), expected)


def test_logistic_matches_reference(spark):
    pdf = generate_random_groups(150, most_rows=12)
    models = {
        model.g: model
        for model in fit_logistic(
            spark.createDataFrame(pdf), ModelSpec("high", ("a",)), ["g"]
        ).collect()
    }
    for group_id, group_pdf in pdf.groupby("g"):
        reference, model = (
            textbook.logistic(group_pdf["a"].to_numpy(), group_pdf["high"].to_numpy()),
            models[group_id],
        )
        assert model.status == ("ok" if reference else "no_fit")
        if reference:
            assert [term.estimate for term in model.terms] == pytest.approx(
                reference[0], abs=1e-7
            )
            assert [term.std_error for term in model.terms] == pytest.approx(
                reference[1]
            )
