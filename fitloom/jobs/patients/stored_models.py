"""Inspection and scoring jobs for previously trained cost models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.sql_text import column_list_sql
from fitloom.jobs import job
from fitloom.jobs.patients.tables import (
    COST_SPEC,
    COST_MODELS,
    PATIENTS,
    read_patients_with_cost,
)
from fitloom.models import registry
from fitloom.models.linear_scoring import predict_with_each_model, register_sql_scorer
from fitloom.models.metrics import regression_metrics

SCORING_FUNCTION_NAME = "predict_infection_cost"

_HOSPITAL_COMPARISON_SQL = f"""
    SELECT hospital_no,
           count(*) AS n_patients,
           count(prediction) AS n_scored,
           avg(infection_cost) FILTER (WHERE prediction IS NOT NULL) AS mean_actual,
           avg(prediction) AS mean_predicted
    FROM (
        SELECT hospital_no, infection_cost, {SCORING_FUNCTION_NAME}(:model_id, {column_list_sql(COST_SPEC.predictors)}) AS prediction
        FROM {{patients}}
    )
    GROUP BY hospital_no
"""


@job
def coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of every stored model, with t-statistics and p-values."""
    return registry.build_coefficient_table(COST_MODELS.read(spark, data_dir))


@job
def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every patient with each stored model."""
    models = registry.terms_to_models(COST_MODELS.read(spark, data_dir))
    return predict_with_each_model(
        PATIENTS.read(spark, data_dir), models, COST_SPEC
    ).select("patientid", "model_id", "prediction")


@job
def comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's error metrics and R-squared on the patients with a cost."""
    models = registry.terms_to_models(COST_MODELS.read(spark, data_dir))
    metrics = regression_metrics(
        predict_with_each_model(
            read_patients_with_cost(spark, data_dir), models, COST_SPEC
        ),
        COST_SPEC.label,
        ["model_id"],
    )
    return (
        models.select("model_id")
        .join(metrics, "model_id", "left")
        .fillna({"n_scored": 0, "n_unscored": 0})
    )


@job
def hospital_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score patients in SQL with the latest model and return the mean actual and predicted cost per hospital.

    Also registers `predict_infection_cost(model_id, age, gender, ...)` as a SQL function for the rest of the session.
    """
    terms = COST_MODELS.read(spark, data_dir)
    register_sql_scorer(
        SCORING_FUNCTION_NAME,
        registry.terms_to_models(terms),
        COST_SPEC,
        PATIENTS.columns,
    )
    latest_model_id = terms.agg(F.max("model_id")).first()[0]
    return spark.sql(
        _HOSPITAL_COMPARISON_SQL,
        {"model_id": latest_model_id},
        patients=read_patients_with_cost(spark, data_dir),
    )
