"""Least-squares regression of shell ring count on sex and body measurements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fitloom.functions.values import safe_divide, zero_below
from fitloom.jobs import job
from fitloom.jobs.abalone.preparation import read_site_samples
from fitloom.jobs.abalone.tables import BY_REGION, BY_SITE, RINGS_SPEC, SAMPLES
from fitloom.models import resampling
from fitloom.models.least_squares import (
    fit_least_squares,
    explode_terms,
    solve_least_squares,
)
from fitloom.models.linear_scoring import compute_cell_errors
from fitloom.models.moments import merge_moments, compute_moments
from fitloom.operators.sampling import replicate_rows
from fitloom.plans.execution import get_parallelism
from fitloom.sources.workspace import Workspace

COPIES = 64
BOOTSTRAP_REPLICATES = 64
_RMSE_TOLERANCE = 1e-4


@job
def whole_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a single model on all complete samples and return its coefficients."""
    return estimates(fit_least_squares(SAMPLES.read(spark, data_dir), RINGS_SPEC))


@job
def by_region(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one model per region, save the models as `region_models` and return their coefficients."""
    models = fit_least_squares(
        _read_regional_samples(spark, data_dir),
        RINGS_SPEC,
        BY_REGION,
        need_spare_rows=True,
    )
    return estimates(
        Workspace.for_job(spark, "abalone_regions", output_dir).save(
            "region_models", models
        ),
        *BY_REGION,
    )


@job
def by_site(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one small model per dive site, save the models as `site_models` and return goodness-of-fit metrics."""
    models = fit_least_squares(
        read_site_samples(spark, data_dir), RINGS_SPEC, BY_SITE, need_spare_rows=True
    )
    saved_models = Workspace.for_job(spark, "abalone_sites", output_dir).save(
        "site_models", models
    )
    return saved_models.selectExpr(
        *BY_SITE,
        "n",
        "n_terms",
        "status",
        "n_estimated",
        "r_square",
        f"{zero_below('rmse', _RMSE_TOLERANCE)} AS rmse",
    )


@job
def replicated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save keyed copies of the table as `copies` and fit a model on each, to load-test a cluster."""
    # Repartition before replicating so each row is shuffled once rather than once per copy.
    repartitioned_df = SAMPLES.read(spark, data_dir).repartition(get_parallelism(spark))
    copies = Workspace.for_job(spark, "abalone_copies", output_dir).save(
        "copies", replicate_rows(repartitioned_df, COPIES, "distkey")
    )
    return estimates(fit_least_squares(copies, RINGS_SPEC, ["distkey"]), "distkey")


@job
def pooled_against_regional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the RMSE of the regional and pooled models for each region, in a single pass over the data."""
    moments = compute_moments(
        _read_regional_samples(spark, data_dir), RINGS_SPEC, BY_REGION
    )
    errors_by_region = compute_cell_errors(
        moments,
        solve_least_squares(merge_moments(moments, RINGS_SPEC), RINGS_SPEC),
        RINGS_SPEC,
    ).groupBy(*BY_REGION)
    pooled_errors = errors_by_region.agg(
        expr(zero_below("sqrt(sum(squared_error) / sum(n))", _RMSE_TOLERANCE)).alias(
            "rmse_pooled"
        )
    )
    regional_models = solve_least_squares(
        moments, RINGS_SPEC, BY_REGION, need_spare_rows=True
    )
    return regional_models.join(pooled_errors, list(BY_REGION)).selectExpr(
        *BY_REGION,
        "n",
        "rmse_pooled",
        f"{zero_below('rmse', _RMSE_TOLERANCE)} AS rmse_own",
        # A regional model minimises the error on its own rows, so a ratio above 1 can only be rounding error.
        f"{safe_divide('if(rmse_own > rmse_pooled, rmse_pooled, rmse_own)', 'rmse_pooled')} AS error_ratio",
    )


@job
def bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full-table coefficients with bootstrap standard errors and 95% percentile intervals."""
    return resampling.bootstrap_intervals(
        SAMPLES.read(spark, data_dir), RINGS_SPEC, "sample_id", BOOTSTRAP_REPLICATES
    )


def estimates(models: DataFrame, *keys: str) -> DataFrame:
    """Return one row per model term, with its coefficient estimate and the model's row count."""
    return explode_terms(models).select(*keys, "term", "estimate", "n")


def _read_regional_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return SAMPLES.read(spark, data_dir).filter("region_no IS NOT NULL")
