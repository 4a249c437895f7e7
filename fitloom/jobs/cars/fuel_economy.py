"""Ridge regressions of highway fuel economy on the engine features, one per body style."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.sql_text import column_list_sql
from fitloom.jobs import job
from fitloom.jobs.cars.preparation import with_car_ids
from fitloom.jobs.cars.tables import (
    BY_STYLE,
    CAR_FEED,
    CAR_LINE_FORMAT,
    CAR_SPECS,
    FUEL_ECONOMY_SPEC,
)
from fitloom.jobs.deliveries import DELIVERY_LINES, LINEAGE_COLUMNS, parse_feed
from fitloom.models.metrics import regression_metrics
from fitloom.models.moments import merge_moments, compute_moments
from fitloom.models.ridge import (
    fit_ridge,
    predict_ridge,
    register_ridge_scorer,
    solve_ridge,
)
from fitloom.operators.joins import lookup_join, upsert
from fitloom.operators.placement import cluster_by_keys
from fitloom.plans.execution import run_concurrently
from fitloom.plans.lineage import materialise_small_result
from fitloom.sources.delimited import get_loaded_records, get_rejected_lines
from fitloom.sources.workspace import Workspace

MODEL_TABLE = "ridge_models"

_MAKE_ERRORS_SQL = f"""
    SELECT make, count(*) AS n_cars, count(surplus) AS n_scored, avg(surplus) AS mean_surplus
    FROM (
        SELECT make, highway_mpg - predict_mpg(body_style, {column_list_sql(FUEL_ECONOMY_SPEC.predictors)}) AS surplus
        FROM {{cars}}
    )
    GROUP BY make
"""


def fit_body_style_models(cars: DataFrame) -> DataFrame:
    """Fit one ridge model per non-null body style."""
    return fit_ridge(cars.filter("body_style IS NOT NULL"), FUEL_ECONOMY_SPEC, BY_STYLE)


@job
def train_and_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the models, then report each model's penalty, coefficients and in-sample R-squared."""
    cars = CAR_SPECS.read(spark, data_dir)
    models = Workspace.for_job(spark, "car_ridge", output_dir).save(
        MODEL_TABLE, fit_body_style_models(cars)
    )
    scored_cars = predict_ridge(
        FUEL_ECONOMY_SPEC.complete_cases(cars), models, FUEL_ECONOMY_SPEC, BY_STYLE
    )
    metrics = regression_metrics(scored_cars, FUEL_ECONOMY_SPEC.label, BY_STYLE)
    return models.join(metrics, list(BY_STYLE), "left").selectExpr(
        *BY_STYLE,
        "n",
        "status",
        "best.penalty",
        *_coefficient_expressions("best.coefficients"),
        "r_square_corr AS r_square",
    )


@job
def penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each body style's coefficients and cross-validation score at each penalty, flagging the best penalty."""
    path_steps = fit_body_style_models(CAR_SPECS.read(spark, data_dir)).selectExpr(
        *BY_STYLE, "n", "best", "inline(path)"
    )
    output_columns = (
        "step_no",
        "penalty",
        "n",
        "df",
        "gcv",
        *_coefficient_expressions("coefficients"),
    )
    return path_steps.selectExpr(
        *BY_STYLE, *output_columns, "step_no = best.step_no AS is_best"
    )


@job
def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fuel economy for every car whose body style has a model."""
    cars = CAR_SPECS.read(spark, data_dir)
    scored_cars = predict_ridge(
        cars, fit_body_style_models(cars), FUEL_ECONOMY_SPEC, BY_STYLE
    )
    return scored_cars.select(
        "car_id", *BY_STYLE, FUEL_ECONOMY_SPEC.label, "prediction"
    )


@job
def make_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean residual (actual minus predicted MPG) per make in Spark SQL.

    Registers `predict_mpg(body_style, bore, stroke, ...)`, which stays available to any SQL query in the session.
    """
    cars = CAR_SPECS.read(spark, data_dir)
    register_ridge_scorer(
        "predict_mpg", fit_body_style_models(cars), FUEL_ECONOMY_SPEC, "body_style"
    )
    return spark.sql(_MAKE_ERRORS_SQL, cars=cars)


@job
def refresh_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append delivered records to the `cars` table and refit only the body styles with new complete cases.

    The first run in a workspace initializes the car and model tables. Later runs append only lines that have
    not been loaded yet, so the job can be retried after a failure at any point, or rerun for new deliveries.
    `n_new` counts the delivered cars included in a model. Refits reuse the initial cars' moments, saved in
    `known_moments`, to avoid rescanning those rows.
    """
    workspace = Workspace.for_job(spark, "car_refresh", output_dir)
    initial_cars = CAR_SPECS.read(spark, data_dir)
    cars, (initial_moments, models) = run_concurrently(
        spark,
        lambda: _append_deliveries(
            workspace, initial_cars, DELIVERY_LINES.read(spark, data_dir)
        ),
        lambda: _initialize_models(workspace, initial_cars),
    )
    new_moments = _compute_style_moments(cars.filter("file_id IS NOT NULL"))
    stale_styles = materialise_small_result(
        new_moments.selectExpr(*BY_STYLE, "n AS n_new").join(
            models, [*BY_STYLE, "n_new"], "left_anti"
        )
    )
    moments = lookup_join(
        initial_moments.unionByName(new_moments), stale_styles, BY_STYLE, "left_semi"
    )
    refitted_models = lookup_join(
        solve_ridge(
            merge_moments(moments, FUEL_ECONOMY_SPEC, BY_STYLE),
            FUEL_ECONOMY_SPEC,
            BY_STYLE,
        ),
        stale_styles,
        BY_STYLE,
    )
    return workspace.save(
        MODEL_TABLE, upsert(models, materialise_small_result(refitted_models), BY_STYLE)
    ).selectExpr(
        *BY_STYLE,
        "n",
        "n_new",
        "CASE n_new WHEN 0 THEN 'kept' WHEN n THEN 'inserted' ELSE 'updated' END AS change_kind",
        "status",
        "best.penalty",
        *_coefficient_expressions("best.coefficients"),
        "best.r_square",
    )


def _append_deliveries(
    workspace: Workspace, initial_cars: DataFrame, deliveries: DataFrame
) -> DataFrame:
    cars_with_null_lineage = initial_cars.selectExpr(
        "*", *(f"bigint(NULL) AS {column}" for column in LINEAGE_COLUMNS)
    )
    parsed_lines = parse_feed(deliveries, CAR_FEED, CAR_LINE_FORMAT)
    workspace.save("cars_rejected", get_rejected_lines(parsed_lines, CAR_LINE_FORMAT))
    cars = workspace.save_once(
        "cars", lambda: cluster_by_keys(cars_with_null_lineage, *BY_STYLE)
    )
    new_records = get_loaded_records(
        parsed_lines, CAR_LINE_FORMAT, *LINEAGE_COLUMNS
    ).join(cars, list(LINEAGE_COLUMNS), "left_anti")
    new_cars = with_car_ids(
        new_records, after=cars.agg(F.max("car_id")).first()[0] or 0
    )
    return workspace.append("cars", cluster_by_keys(new_cars, *BY_STYLE))


def _initialize_models(
    workspace: Workspace, initial_cars: DataFrame
) -> tuple[DataFrame, DataFrame]:
    moments = workspace.save_once(
        "known_moments", lambda: _compute_style_moments(initial_cars)
    )
    models = solve_ridge(moments, FUEL_ECONOMY_SPEC, BY_STYLE).selectExpr(
        "*", "0L AS n_new"
    )
    return moments, workspace.save_once(MODEL_TABLE, lambda: models)


def _compute_style_moments(cars: DataFrame) -> DataFrame:
    return compute_moments(
        cars.filter("body_style IS NOT NULL"), FUEL_ECONOMY_SPEC, BY_STYLE
    )


def _coefficient_expressions(array_column: str) -> list[str]:
    return [
        f"{array_column}[{index}] AS coef_{predictor}"
        for index, predictor in enumerate(FUEL_ECONOMY_SPEC.predictors)
    ]
