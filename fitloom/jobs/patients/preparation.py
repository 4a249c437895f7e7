"""Splitting, shuffling and encoding patient records."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.jobs import job
from fitloom.jobs.patients.tables import (
    CATEGORICAL_COLUMNS,
    COST_SPEC,
    PATIENTS,
    read_patients_with_cost,
)
from fitloom.models import features
from fitloom.operators.placement import cluster_by_keys
from fitloom.operators.sampling import SPLIT_NAMES, random_split, number_rows_randomly
from fitloom.sources.workspace import Workspace

# Train on the smaller split: 20% of the patients is enough to fit about 20 terms.
TRAIN_FRACTION = 0.2


@job
def split_at_random(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Randomly split the patients with a cost and return each patient's split assignment.

    Saves all assigned rows as `drawn` and the two splits as `train` and `test`.
    """
    workspace = Workspace.for_job(spark, "patient_split", output_dir)
    patient_splits = workspace.save(
        "drawn", cluster_by_keys(assign_patient_splits(spark, data_dir), "patientid")
    )
    train, test = save_train_test_tables(workspace, patient_splits)
    return train.unionByName(test).select(
        "patientid", "infection_cost", "draw", "split_name"
    )


def assign_patient_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each patient with a cost to a split, adding the `draw` and `split_name` columns."""
    return random_split(
        read_patients_with_cost(spark, data_dir), "patientid", TRAIN_FRACTION
    )


def save_train_test_tables(
    workspace: Workspace, patient_splits: DataFrame
) -> list[DataFrame]:
    """Overwrite the `train` and `test` tables and return DataFrames that read from them."""
    return workspace.save_all(
        {name: patient_splits.filter(f"split_name = '{name}'") for name in SPLIT_NAMES}
    )


@job
def shuffled_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all patients from 1 in a random order that is reproducible across runs and clusters."""
    numbered = number_rows_randomly(
        PATIENTS.read(spark, data_dir).select("patientid"), "patientid"
    )
    return numbered.selectExpr("patientid", "row_no AS instance_num")


@job
def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered levels of each categorical predictor. The first level is the baseline."""
    return features.get_category_levels(
        PATIENTS.read(spark, data_dir), CATEGORICAL_COLUMNS
    )


@job
def design_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the cost and dummy-coded feature vector for each complete case.

    Saves the mapping from vector positions to terms as `design_layout`.
    """
    patients = COST_SPEC.complete_cases(read_patients_with_cost(spark, data_dir))
    layout = Workspace.for_job(spark, "patient_design", output_dir).save(
        "design_layout", features.design_layout(patients, COST_SPEC)
    )
    return features.build_design_matrix(patients, layout).select(
        "patientid", "infection_cost", "features", "num_features"
    )
