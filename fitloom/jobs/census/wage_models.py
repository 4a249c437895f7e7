"""Linear regressions of hourly wage and logistic regressions of professional status on wage."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.jobs import job
from fitloom.jobs.census.tables import PERSONS, persons_and_homes, persons_with_wage
from fitloom.models.fixed_effects import compute_fixed_effects_terms
from fitloom.models.least_squares import (
    SUMMARY_COLUMNS,
    fit_least_squares,
    regression_summary,
    with_t_tests,
)
from fitloom.models.logistic import (
    fit_logistic,
    predict_probability,
    compute_wald_tests,
)
from fitloom.models.spec import ModelSpec

WAGE_SPEC = ModelSpec("wage", ("professional", "rooms"))
# Skip the first four columns: the ID, the state and the two columns that wage is derived from.
WAGE_ALL_PREDICTORS_SPEC = ModelSpec.on_all_others(
    "wage", list(PERSONS.columns)[4:], exclude=["row_id"]
)
WAGE_HOUSEHOLD_SPEC = ModelSpec(
    "wage", (*WAGE_SPEC.predictors, "rentshouse", "married")
)
PROFESSIONAL_SPEC = ModelSpec("professional", ("wage",))


@job
def basic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress wage on professional status and rooms, reporting significance tests and the condition number."""
    model = fit_least_squares(
        persons_with_wage(spark, data_dir), WAGE_SPEC, with_condition_no=True
    )
    return regression_summary(model, "condition_no")


@job
def regression_on_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress wage on all predictors. Household size is collinear (adults plus children), so it has no estimate."""
    return regression_summary(
        fit_least_squares(persons_with_wage(spark, data_dir), WAGE_ALL_PREDICTORS_SPEC)
    )


@job
def regression_with_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress wage on professional status and rooms, plus rental and marital status from the homes table."""
    return regression_summary(
        fit_least_squares(persons_and_homes(spark, data_dir), WAGE_HOUSEHOLD_SPEC)
    )


@job
def regression_with_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend `regression_with_homes` with state fixed effects, using the lowest state code as the reference level."""
    terms = compute_fixed_effects_terms(
        persons_and_homes(spark, data_dir), WAGE_HOUSEHOLD_SPEC, "h_state_x"
    )
    return with_t_tests(terms).select(*SUMMARY_COLUMNS)


@job
def professional_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of professional status on wage, reporting Wald tests and odds ratios."""
    return compute_wald_tests(
        fit_logistic(persons_with_wage(spark, data_dir), PROFESSIONAL_SPEC)
    ).select(
        "term",
        "estimate",
        "std_error",
        "z_value",
        "p_value",
        "odds_ratio",
        "n",
        "log_likelihood",
        "status",
    )


@job
def professional_odds_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate logistic regression of professional status on wage for each state."""
    persons = persons_with_wage(spark, data_dir).filter("h_state IS NOT NULL")
    return fit_logistic(persons, PROFESSIONAL_SPEC, ["h_state"]).selectExpr(
        "h_state",
        "n",
        "status",
        "terms[0].estimate AS intercept",
        "terms[1].estimate AS slope",
        "terms[1].std_error AS slope_std_error",
        "log_likelihood",
    )


@job
def professional_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each person's probability of being a professional from their wage."""
    persons = persons_with_wage(spark, data_dir)
    scored_persons = predict_probability(
        persons, fit_logistic(persons, PROFESSIONAL_SPEC), PROFESSIONAL_SPEC
    )
    return scored_persons.select("row_id", "professional", "probability", "pred_label")
