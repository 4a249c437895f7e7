"""Jobs that load car records and prepare them for model fitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fitloom.functions.sql_text import and_conditions
from fitloom.functions.values import is_finite
from fitloom.jobs import job
from fitloom.jobs.cars.tables import (
    BY_STYLE,
    CAR_FEED,
    CAR_LINE_FORMAT,
    CAR_SPECS,
    FUEL_ECONOMY_SPEC,
)
from fitloom.jobs.deliveries import DELIVERY_LINES, LINEAGE_COLUMNS, parse_feed
from fitloom.models.features import scale_features
from fitloom.operators.ordering import number_rows
from fitloom.operators.placement import cluster_by_keys
from fitloom.plans.lineage import checkpoint
from fitloom.sources.delimited import get_loaded_records, get_rejected_lines
from fitloom.sources.workspace import Workspace


@job
def load_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the car feed into the `cars` table, assigning sequential IDs from 1 in delivery order.

    Malformed lines are written to `cars_rejected` with their lineage columns and rejection reason.
    """
    workspace = Workspace.for_job(spark, "cars", output_dir, in_catalog=True)
    parsed_lines = parse_feed(
        DELIVERY_LINES.read(spark, data_dir), CAR_FEED, CAR_LINE_FORMAT
    )
    cars = cluster_by_keys(
        with_car_ids(
            get_loaded_records(parsed_lines, CAR_LINE_FORMAT, *LINEAGE_COLUMNS)
        ),
        *BY_STYLE,
    )
    return workspace.save_all(
        {
            "cars": cars,
            "cars_rejected": get_rejected_lines(parsed_lines, CAR_LINE_FORMAT),
        }
    )[0]


def with_car_ids(records: DataFrame, after: int = 0) -> DataFrame:
    """Add a sequential `car_id` starting at `after + 1`, ordered by file ID and line number."""
    # Sorting scans its input twice, so checkpoint to avoid repeating the expensive parsing.
    numbered_records = number_rows(checkpoint(records), LINEAGE_COLUMNS)
    return numbered_records.selectExpr(
        f"row_no + {after}L AS car_id", "* EXCEPT (row_no, group_rows)"
    )


@job
def complete_case_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column, scorable rows and complete cases for each body style."""
    by_style = CAR_SPECS.read(spark, data_dir).groupBy(*BY_STYLE)
    return by_style.agg(
        expr("count(*) AS n"),
        *(
            expr(f"count_if(NOT {is_finite(column)}) AS missing_{column}")
            for column in FUEL_ECONOMY_SPEC.columns
        ),
        expr(
            f"count_if({and_conditions(map(is_finite, FUEL_ECONOMY_SPEC.predictors))}) AS n_scorable"
        ),
        expr(f"count_if({FUEL_ECONOMY_SPEC.is_complete}) AS n_complete"),
    )


@job
def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the engine features of complete cases by their standard deviation within each body style."""
    scaled_cars = scale_features(
        CAR_SPECS.read(spark, data_dir).filter("body_style IS NOT NULL"),
        FUEL_ECONOMY_SPEC,
        BY_STYLE,
    )
    return scaled_cars.select(
        "car_id",
        *BY_STYLE,
        *(f"scaled_{predictor}" for predictor in FUEL_ECONOMY_SPEC.predictors),
    )
