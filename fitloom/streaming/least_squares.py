"""Incrementally update least-squares models without reprocessing historical rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fitloom.jobs import job
from fitloom.jobs.abalone.ring_models import estimates
from fitloom.jobs.abalone.tables import BY_REGION, RINGS_SPEC, SAMPLES
from fitloom.models.least_squares import solve_least_squares
from fitloom.models.moments import merge_moments, compute_moments
from fitloom.models.spec import ModelSpec
from fitloom.operators.joins import lookup_join
from fitloom.plans.lineage import materialise_small_result
from fitloom.sources.workspace import Workspace
from fitloom.streaming.sinks import create_empty_batch, update_stream


@job
def maintain_region_models(
    spark: SparkSession,
    arrivals: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each region's shell ring model in `region_models` and return the coefficients."""
    samples_df = SAMPLES.stream(spark, arrivals, files_per_batch).filter(
        "region_no IS NOT NULL"
    )
    workspace = Workspace.for_job(spark, "abalone_regions", output_dir)
    return estimates(
        maintain_models(samples_df, RINGS_SPEC, BY_REGION, workspace, "region_models"),
        *BY_REGION,
    )


def maintain_models(
    stream_df: DataFrame,
    spec: ModelSpec,
    by: Sequence[str],
    workspace: Workspace,
    table: str,
) -> DataFrame:
    """Refit and upsert the models for the groups in each micro-batch, and return the model table.

    Cumulative moments are stored in `<table>_moments` per category level, so a late-arriving level can still
    become the baseline. Updates are idempotent: the moments record the last merged `batch_id`, so a replayed
    batch is not counted twice, and the models are derived entirely from the moments.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_moments_df = compute_moments(batch_df, spec, by)
        moments_df = _update_moments(
            workspace, f"{table}_moments", batch_moments_df, batch_id, spec, by
        )
        updated_groups_df = materialise_small_result(
            batch_moments_df.groupBy(*by).count()
        )
        models_df = solve_least_squares(
            lookup_join(moments_df, updated_groups_df, by, "left_semi"),
            spec,
            by,
            need_spare_rows=True,
        )
        if workspace.exists(table):
            models_df = lookup_join(
                workspace.read(table), updated_groups_df, by, "left_anti"
            ).unionByName(models_df)
        workspace.save(table, models_df)

    update_stream(stream_df, workspace, table, process_batch)
    if not workspace.exists(table):
        process_batch(create_empty_batch(stream_df), batch_id=-1)
    return workspace.read(table)


def _update_moments(
    workspace: Workspace,
    table: str,
    moments_df: DataFrame,
    batch_id: int,
    spec: ModelSpec,
    by: Sequence[str],
) -> DataFrame:
    if workspace.exists(table):
        existing_df = workspace.read(table)
        if not existing_df.filter(f"batch_id >= {batch_id}").isEmpty():
            return existing_df
        moments_df = merge_moments(
            existing_df.drop("batch_id").unionByName(moments_df), spec, by
        )
    return workspace.save(table, moments_df.selectExpr("*", f"{batch_id}L AS batch_id"))
