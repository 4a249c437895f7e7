"""Exploratory reports for the census data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fitloom.jobs import job
from fitloom.jobs.census.tables import PERSONS, persons_with_wage
from fitloom.operators.profiling import numeric_summary

PREVIEW_ROWS = 10
PREVIEW_COLUMNS = 4


@job
def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the leading columns and wage for the persons with the lowest IDs."""
    persons = persons_with_wage(spark, data_dir)
    return (
        persons.select(*persons.columns[:PREVIEW_COLUMNS], "wage")
        .orderBy("row_id")
        .limit(PREVIEW_ROWS)
    )


@job
def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics for every column of the persons table."""
    return numeric_summary(PERSONS.read(spark, data_dir))


@job
def state_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean hourly wage per state."""
    return mean_wage_by_state(persons_with_wage(spark, data_dir))


def mean_wage_by_state(persons: DataFrame) -> DataFrame:
    """Return the person count, non-null wage count and unweighted mean wage per state."""
    return persons.groupBy("h_state").agg(
        expr("count(*) AS n_persons"),
        expr("count(wage) AS n_wages"),
        expr("avg(wage) AS mean_wage"),
    )
