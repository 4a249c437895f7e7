"""Score streaming records with static models."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.jobs import job
from fitloom.jobs.cars.fuel_economy import MODEL_TABLE, fit_body_style_models
from fitloom.jobs.cars.tables import (
    BY_STYLE,
    CAR_FEED,
    CAR_LINE_FORMAT,
    CAR_SPECS,
    FUEL_ECONOMY_SPEC,
)
from fitloom.jobs.deliveries import DELIVERY_LINES, LINEAGE_COLUMNS, parse_feed
from fitloom.jobs.patients.tables import COST_SPEC, COST_MODELS, PATIENTS
from fitloom.models.linear_scoring import predict_with_each_model
from fitloom.models.registry import get_latest_model
from fitloom.models.ridge import predict_ridge
from fitloom.sources.delimited import get_loaded_records
from fitloom.sources.workspace import Workspace
from fitloom.streaming.sinks import append_stream


@job
def score_patients(
    spark: SparkSession,
    data_dir: str,
    arrivals: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming patients with the latest stored cost model and append the results to `cost_predictions`."""
    patients_df = PATIENTS.stream(spark, arrivals, files_per_batch)
    scored_df = predict_with_each_model(
        patients_df, get_latest_model(COST_MODELS.read(spark, data_dir)), COST_SPEC
    )
    workspace = Workspace.for_job(spark, "cost_scoring", output_dir)
    return append_stream(
        scored_df.select("patientid", "admitted_at", "model_id", "prediction"),
        workspace,
        "cost_predictions",
    )


@job
def score_delivered_cars(
    spark: SparkSession,
    data_dir: str,
    arrivals: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Predict fuel economy for each valid car record and append the results to `fuel_predictions`.

    The first run fits the models on the car specs table and saves them; later runs reuse them.
    """
    workspace = Workspace.for_job(spark, "ridge_scoring", output_dir)
    models_df = workspace.save_once(
        MODEL_TABLE, lambda: fit_body_style_models(CAR_SPECS.read(spark, data_dir))
    )
    parsed_df = parse_feed(
        DELIVERY_LINES.stream(spark, arrivals, files_per_batch),
        CAR_FEED,
        CAR_LINE_FORMAT,
    )
    scored_df = predict_ridge(
        get_loaded_records(parsed_df, CAR_LINE_FORMAT, *LINEAGE_COLUMNS),
        models_df,
        FUEL_ECONOMY_SPEC,
        BY_STYLE,
        how="left",
    )
    return append_stream(
        scored_df.select(*LINEAGE_COLUMNS, *BY_STYLE, "prediction"),
        workspace,
        "fuel_predictions",
    )
