"""End-to-end wage study as a single resumable job."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from fitloom.jobs import job
from fitloom.jobs.census.reports import mean_wage_by_state
from fitloom.jobs.census.tables import HOMES, PERSONS, with_wage
from fitloom.jobs.census.wage_models import (
    PROFESSIONAL_SPEC,
    WAGE_SPEC,
    WAGE_ALL_PREDICTORS_SPEC,
    WAGE_HOUSEHOLD_SPEC,
)
from fitloom.models.fixed_effects import compute_fixed_effects_terms
from fitloom.models.least_squares import fit_least_squares
from fitloom.models.logistic import fit_logistic
from fitloom.operators.joins import merge
from fitloom.plans.execution import run_concurrently
from fitloom.sources.workspace import Workspace

# Stages in order, each mapped to its goodness-of-fit column (None for non-model stages).
STAGES = {
    "wage_table": None,
    "wage_ols": "r_square",
    "wage_ols_all": "r_square",
    "logistic": "log_likelihood",
    "merged_table": None,
    "merged_ols": "r_square",
    "state_means": None,
    "state_effects": "r_square",
}


@job
def run_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the wage study and report each saved stage's row count and, for models, its fit metric.

    Both inputs are validated before anything is written. Each stage is saved as a workspace table of the same
    name, and completed stages are skipped. Reuse the same `output_dir` to resume an interrupted run,
    and pass a new one for different input data.
    """
    for table in (PERSONS, HOMES):
        table.check(spark, data_dir)
    persons = PERSONS.read(spark, data_dir)
    homes = HOMES.read(spark, data_dir)
    workspace = Workspace.for_job(spark, "wage_study", output_dir)
    wages = workspace.save_once("wage_table", lambda: with_wage(persons))
    wages_with_homes = workspace.save_once(
        "merged_table", lambda: merge(wages, homes, ["row_id"])
    )
    stage_builders = {
        "wage_ols": lambda: fit_least_squares(wages, WAGE_SPEC, with_condition_no=True),
        "wage_ols_all": lambda: fit_least_squares(wages, WAGE_ALL_PREDICTORS_SPEC),
        "logistic": lambda: fit_logistic(wages, PROFESSIONAL_SPEC),
        "merged_ols": lambda: fit_least_squares(wages_with_homes, WAGE_HOUSEHOLD_SPEC),
        "state_means": lambda: mean_wage_by_state(wages),
        "state_effects": lambda: compute_fixed_effects_terms(
            wages_with_homes, WAGE_HOUSEHOLD_SPEC, "h_state_x"
        ),
    }
    results = run_concurrently(
        spark,
        *(
            partial(workspace.save_once, stage, builder)
            for stage, builder in stage_builders.items()
        ),
    )
    stage_tables = {
        "wage_table": wages,
        "merged_table": wages_with_homes,
        **dict(zip(stage_builders, results)),
    }
    return reduce(
        DataFrame.union,
        (
            _summarise_stage(stage, stage_tables[stage])
            for stage in workspace.tables()
            if stage in STAGES
        ),
    )


def _summarise_stage(stage: str, df: DataFrame) -> DataFrame:
    metric_column = STAGES[stage]
    return df.selectExpr(
        f"{list(STAGES).index(stage) + 1} AS stage_no",
        f"'{stage}' AS stage",
        f"{'coalesce(max(n), 0)' if metric_column else 'count(*)'} AS n_rows",
        f"double({f'max({metric_column})' if metric_column else 'NULL'}) AS fit_measure",
    )
