"""Tests for least squares, ridge, fixed effects and scoring on numerical and logical edge cases."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression

from fitloom.models import least_squares
from fitloom.models.features import (
    get_category_levels,
    design_layout,
    build_design_matrix,
)
from fitloom.models.fixed_effects import fit_fixed_effects, compute_fixed_effects_terms
from fitloom.models.least_squares import (
    SUMMARY_COLUMNS,
    fit_least_squares,
    explode_terms,
    regression_summary,
    with_t_tests,
)
from fitloom.models.linear_scoring import (
    predict,
    predict_with_each_model,
    register_sql_scorer,
)
from fitloom.models.moments import merge_moments, compute_moments
from fitloom.models.registry import terms_to_models
from fitloom.models.ridge import fit_ridge, predict_ridge
from fitloom.models.spec import ModelSpec
from tests.support import textbook
from tests.support.tables import assert_same_rows, collect_rows

NUMERIC_SPEC = ModelSpec("y", ("a", "b"))
CATEGORICAL_SPEC = ModelSpec("y", ("a", "code", "b"), ("code",))


@pytest.fixture
def points():
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "a": rng.normal(size=120),
            "b": rng.normal(size=120),
            "code": rng.choice([10, 2, 33], 120),
        }
    )
    return pdf.assign(
        g=np.arange(120) % 3,
        y=2 * pdf["a"] - pdf["b"] + pdf["code"] / 10 + rng.normal(size=120),
    )


def estimates(model) -> dict:
    return {row.term: row.estimate for row in explode_terms(model).collect()}


def test_summary_matches_mllib(spark, points):
    df = spark.createDataFrame(points)
    glm = GeneralizedLinearRegression(labelCol="y").fit(
        VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    )
    term_stats = zip(
        [*glm.coefficients, glm.intercept],
        glm.summary.coefficientStandardErrors,
        glm.summary.pValues,
    )
    expected = [
        {
            "term": term,
            "estimate": float(estimate),
            "std_error": std_error,
            "p_value": p_value,
        }
        for term, (estimate, std_error, p_value) in zip(
            ("a", "b", "intercept"), term_stats
        )
    ]
    assert_same_rows(
        regression_summary(fit_least_squares(df, NUMERIC_SPEC)).select(*expected[0]),
        expected,
    )


def test_numeric_levels_sort_numerically(spark, points):
    df = spark.createDataFrame(points)
    assert list(estimates(fit_least_squares(df, CATEGORICAL_SPEC))) == [
        "intercept",
        "a",
        "code=10",
        "code=33",
        "b",
    ]
    encoded = build_design_matrix(df, design_layout(df, CATEGORICAL_SPEC)).collect()
    assert all(
        row.features == [1, row.a, row.code == 10, row.code == 33, row.b]
        for row in encoded
    )


@pytest.mark.parametrize("by", [[], ["g"]])
def test_large_predictor_mean_preserves_precision(spark, points, either_lookup, by):
    points["a"] += 1e9 * (points["g"] if by else 1)
    actual = explode_terms(
        fit_least_squares(spark.createDataFrame(points), CATEGORICAL_SPEC, by)
    ).where("term != 'intercept'")
    expected = []
    for key, pdf in points.groupby(by) if by else [((), points)]:
        reference = textbook.LeastSquaresModel(
            pdf.assign(a=pdf["a"] - pdf["a"].iloc[0]), CATEGORICAL_SPEC
        )
        expected += [
            dict(zip(by, map(int, key)))
            | {"term": term, "estimate": reference.estimates[term]}
            for term in reference.terms[1:]
        ]
    assert_same_rows(actual.select(*by, "term", "estimate"), expected, tolerance=1e-6)


def test_constant_and_collinear_terms_are_dropped_in_order(spark, points):
    points = points.assign(
        flat=0.1, twin=3 * points["a"] - points["b"], coded=points["code"] * 0.7
    )
    spec = ModelSpec("y", ("flat", "a", "twin", "b", "code", "coded"), ("code",))
    summary = collect_rows(
        regression_summary(fit_least_squares(spark.createDataFrame(points), spec))
    )
    assert [row["term"] for row in summary if row["estimate"] is None] == [
        "flat",
        "b",
        "coded",
    ]
    assert_same_rows(summary, textbook.LeastSquaresModel(points, spec).summary())


@pytest.mark.parametrize(
    "predictors",
    [
        ("a", "code", "b"),
        ("coded", "flat", "g", "code", "a"),
        ("parity", "a", "coded", "code"),
        ("code", "parity", "coded"),
    ],
)
@pytest.mark.parametrize("n_rows", [120, 14])
def test_absorbed_categorical_matches_dummy_encoding(
    spark, points, monkeypatch, predictors, n_rows
):
    monkeypatch.setattr(least_squares, "DUMMY_CODED_LEVELS", 0)
    code = np.arange(120) % 8
    points = points.assign(
        code=code, coded=np.minimum(code, 7 - code) * 0.7, parity=code % 2, flat=0.1
    )[:n_rows]
    spec = ModelSpec(
        "y",
        predictors,
        tuple(name for name in predictors if name in ("code", "g", "parity")),
    )
    summary = regression_summary(fit_least_squares(spark.createDataFrame(points), spec))
    assert_same_rows(summary, textbook.LeastSquaresModel(points, spec).summary())


def test_supports_high_cardinality_categorical(spark):
    df = spark.range(75_000).selectExpr(
        "id DIV 3 AS code", "sin(id) AS a", "cos(id) AS b", "code + 2 * a - b AS y"
    )
    expected = {"intercept": 0, "a": 2, "b": -1} | {
        f"code={code}": code for code in range(1, 25_000)
    }
    assert estimates(fit_least_squares(df, CATEGORICAL_SPEC)) == pytest.approx(
        expected, abs=1e-6
    )


def test_degenerate_groups_do_not_fail_the_job(table):
    groups = {
        "one row": [(1.0, 2.0, 3.0)],
        "exact": [(float(a), float(a * a), 1.0 + 2 * a) for a in range(6)],
        "constant": [(float(a), float(a * a), 0.1) for a in range(6)],
        "overflow": [(1e200 * a, float(a * a), float(a)) for a in range(6)],
        "incomplete": [(None, 1.0, 1.0), (1.0, math.nan, 1.0), (1.0, 1.0, math.inf)],
    }
    df = table(
        "g string, a double, b double, y double",
        [(g, *row) for g in groups for row in groups[g]],
    )
    models = {
        model.g: model for model in fit_least_squares(df, NUMERIC_SPEC, ["g"]).collect()
    }
    assert set(models) == set(groups) - {"incomplete"}
    assert [(term.estimate, term.std_error) for term in models["one row"].terms] == [
        (3, None),
        (None, None),
        (None, None),
    ]
    assert (models["exact"].r_square, models["exact"].rmse) == (1, 0)
    assert models["constant"].r_square is None
    assert [term.estimate for term in models["constant"].terms] == [0.1, 0, 0]
    statuses = {
        model.g: model.status for model in fit_ridge(df, NUMERIC_SPEC, ["g"]).collect()
    }
    assert statuses == dict.fromkeys(
        ("one row", "constant", "overflow"), "degenerate"
    ) | {"exact": "ok"}


def test_merged_group_moments_match_global_moments(spark, points):
    df = spark.createDataFrame(points).where("code != 2 OR g = 0")
    assert_same_rows(
        merge_moments(compute_moments(df, CATEGORICAL_SPEC, ["g"]), CATEGORICAL_SPEC),
        compute_moments(df, CATEGORICAL_SPEC),
    )


def test_ridge_with_zero_penalty_matches_least_squares(spark, points):
    df = spark.createDataFrame(points)
    ridge_predictions = predict_ridge(
        df, fit_ridge(df, NUMERIC_SPEC, penalties=[0]), NUMERIC_SPEC
    )
    assert_same_rows(
        ridge_predictions,
        predict(df, fit_least_squares(df, NUMERIC_SPEC), NUMERIC_SPEC),
    )


def test_fixed_effects_estimates_match_dummy_encoding(spark, points):
    dummy_estimates = textbook.LeastSquaresModel(points, CATEGORICAL_SPEC).estimates
    df = spark.createDataFrame(points.assign(coded=points["code"] * 0.7))
    expected = [
        {
            "code": code,
            "n": n,
            "intercept": dummy_estimates["intercept"]
            + dummy_estimates.get(f"code={code}", 0),
        }
        | {
            "slopes": {
                "a": dummy_estimates["a"],
                "coded": None,
                "b": dummy_estimates["b"],
            }
        }
        for code, n in points["code"].value_counts().items()
    ]
    assert_same_rows(
        fit_fixed_effects(df, ModelSpec("y", ("a", "coded", "b")), "code"), expected
    )


@pytest.mark.parametrize("n_rows", [120, 4, 1])
def test_fixed_effects_standard_errors_match_dummy_encoding(spark, points, n_rows):
    points = points.assign(nearly_coded=points["code"] + 1e-7 * points["y"])[:n_rows]
    predictors = ("a", "nearly_coded", "b")
    terms = compute_fixed_effects_terms(
        spark.createDataFrame(points), ModelSpec("y", predictors), "code"
    )
    expected = textbook.LeastSquaresModel(
        points, ModelSpec("y", ("code", *predictors), ("code",))
    ).summary()
    assert_same_rows(with_t_tests(terms).select(*SUMMARY_COLUMNS), expected)


def test_each_stored_model_uses_only_its_own_terms(spark, table, either_lookup):
    terms = [
        (1, "intercept", 1.0),
        (1, "a", 2.0),
        (1, "other", 9.0),
        (5, "code=2", 0.0),
        (5, "code=10", 4.0),
        (5, "b", 0.0),
    ]
    models = terms_to_models(
        table("model_id bigint, term string, estimate double", terms)
    )
    df = table(
        "id int, a double, code int, b double",
        [
            (1, 3.0, 10, 1.0),
            (2, None, 2, 1.0),
            (3, 1.0, 7, 1.0),
            (4, 1e308, 2, math.inf),
        ],
    )
    predictions = {1: [7.0, None, 3.0, None], 5: [4.0, 0.0, None, None]}
    expected = [
        {"id": i + 1, "model_id": model_id, "prediction": values[i]}
        for model_id, values in predictions.items()
        for i in range(4)
    ]
    assert_same_rows(
        predict_with_each_model(df, models, CATEGORICAL_SPEC).select(*expected[0]),
        expected,
    )

    register_sql_scorer("score", models, CATEGORICAL_SPEC, dict(df.dtypes))
    sql_predictions = df.selectExpr(
        "*", "explode(array(1, 5, 6)) AS model_id"
    ).selectExpr("id", "model_id", "score(model_id, a, code, b) AS prediction")
    assert_same_rows(
        sql_predictions,
        expected + [{"id": i + 1, "model_id": 6, "prediction": None} for i in range(4)],
    )


def test_levels_are_ordered_by_code_point(table, either_lookup):
    levels = get_category_levels(
        table(
            "c string, never string",
            [(v, None) for v in ("😀", "ｚ", "a", "B", "", "a", None)],
        ),
        ["c", "never"],
    )
    actual = [
        (row.level_value, row.n, row.is_baseline)
        for row in levels.orderBy("level_no").collect()
    ]
    assert actual == [
        ("", 1, True),
        ("B", 1, False),
        ("a", 2, False),
        ("ｚ", 1, False),
        ("😀", 1, False),
    ]


@pytest.mark.parametrize(
    "arguments",
    [("y", ()), ("y", ("y",)), ("y", ("a",), ("b",)), ("y", ("a", "b"), ("b", "a"))],
)
def test_invalid_specs_are_rejected(arguments):
    with pytest.raises(ValueError):
        ModelSpec(*arguments)
