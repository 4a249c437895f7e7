"""A custom model per dive site: an outlier-resistant regression line of ring count on shell weight."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fitloom.functions.values import finite_or_null, zero_below
from fitloom.jobs import job
from fitloom.jobs.abalone.preparation import read_site_samples
from fitloom.jobs.abalone.tables import BY_SITE
from fitloom.models.resistant_line import ResistantLine
from fitloom.operators.joins import lookup_join
from fitloom.operators.model_functions import (
    register_model_function,
    register_model_table_function,
)
from fitloom.operators.routines import describe_models, score_rows
from fitloom.sources.workspace import Workspace

RESISTANT_LINE = ResistantLine(x="shell_weight", y="rings", key="sample_id")
_ERROR_TOLERANCE = 1e-9

_REGION_ERRORS_SQL = f"""
    SELECT region_no, count(*) AS n_samples, count(error) AS n_scored,
           avg(error) AS mean_error, avg(abs(error)) AS mean_absolute_error
    FROM (SELECT region_no, {finite_or_null("rings")} - predict_rings(site_id, shell_weight) AS error FROM {{samples}})
    GROUP BY region_no
"""
_LINE_TERMS_SQL = (
    "SELECT site_id, term, estimate FROM {models}, LATERAL line_terms(model)"
)


@job
def fit_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a line per site, save the serialised models as `site_lines` and return the saved coefficients."""
    models = _fit_and_save_site_lines(
        Workspace.for_job(spark, "abalone_lines", output_dir),
        read_site_samples(spark, data_dir),
    )
    coefficients = describe_models(
        models, lambda model: [model], "n bigint, slope double, intercept double"
    )
    return coefficients.selectExpr(
        *BY_SITE,
        "n",
        "if(slope IS NULL, 'no_fit', 'ok') AS status",
        "slope",
        "intercept",
    )


@job
def score_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each sample's ring count with its site's saved model, and add the site's mean absolute error."""
    workspace = Workspace.for_job(spark, "abalone_lines", output_dir)
    samples = read_site_samples(spark, data_dir).select(
        *BY_SITE, RESISTANT_LINE.key, RESISTANT_LINE.x, RESISTANT_LINE.y
    )
    models = _fit_and_save_site_lines(workspace, samples)
    schema = "sample_id bigint, prediction double, error double"
    predictions = workspace.save(
        "predictions",
        score_rows(samples, models, BY_SITE, RESISTANT_LINE.score_points, schema),
    )
    site_errors = predictions.groupBy(*BY_SITE).agg(
        expr(zero_below("avg(error)", _ERROR_TOLERANCE)).alias("site_mae")
    )
    return lookup_join(predictions, site_errors, BY_SITE).select(
        "sample_id", *BY_SITE, "prediction", "site_mae"
    )


@job
def region_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the site models' prediction errors by region, using SQL.

    Registers the saved models as the UDF `predict_rings(site_id, shell_weight)` for the rest of the session.
    """
    samples = read_site_samples(spark, data_dir)
    models = _fit_and_save_site_lines(
        Workspace.for_job(spark, "abalone_lines", output_dir), samples
    )
    register_model_function(
        "predict_rings",
        models,
        "site_id",
        RESISTANT_LINE.predict,
        {RESISTANT_LINE.x: "double"},
    )
    return spark.sql(_REGION_ERRORS_SQL, samples=samples)


@job
def line_terms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return an intercept row and a slope row for each site with a fitted line, using SQL.

    Registers a table function, so later queries in the session can apply `LATERAL line_terms(model)` to saved models.
    """
    models = _fit_and_save_site_lines(
        Workspace.for_job(spark, "abalone_lines", output_dir),
        read_site_samples(spark, data_dir),
    )
    register_model_table_function(
        spark, "line_terms", RESISTANT_LINE.terms, "term string, estimate double"
    )
    return spark.sql(_LINE_TERMS_SQL, models=models)


def _fit_and_save_site_lines(workspace: Workspace, samples: DataFrame) -> DataFrame:
    return workspace.save("site_lines", RESISTANT_LINE.fit(samples, BY_SITE))
