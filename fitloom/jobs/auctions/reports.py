"""Profiling reports for the raw purchases: distributions, data quality and partition skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fitloom.jobs import job
from fitloom.jobs.auctions.tables import BY_STATE, PURCHASES
from fitloom.operators import profiling

CANDIDATE_KEYS = ("refid", "byrno", "vnst", "vnzip1", "make")
TEXT_COLUMNS = tuple(
    name for name, data_type in PURCHASES.columns.items() if data_type == "string"
)
SEGMENTS = 96


@job
def age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count good and bad buys per vehicle age, and compute the bad-buy rate over all purchases of that age."""
    by_age = PURCHASES.read(spark, data_dir).groupBy("vehicleage")
    return by_age.agg(
        expr("count(*) AS n"),
        expr("count_if(isbadbuy = 0) AS n_good"),
        expr("count_if(isbadbuy = 1) AS n_bad"),
        expr("count_if(isbadbuy = 1) / count(*) AS frac_bad_buy"),
    )


@job
def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string and date columns to detect nulls, "NULL" sentinel strings and overlong values."""
    text_values = PURCHASES.read(spark, data_dir).selectExpr(
        "date(purchdate) AS purchdate", *TEXT_COLUMNS
    )
    return profiling.text_summary(text_values, sentinel="NULL")


@job
def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise mileage and costs per state, with approximate distinct counts and quartiles."""
    return profiling.approximate_summary(
        PURCHASES.read(spark, data_dir),
        ["vehodo", "vehbcost", "warrantycost"],
        BY_STATE,
    )


@job
def key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data skew in the purchases for each candidate distribution key."""
    return profiling.measure_key_skew(PURCHASES.read(spark, data_dir), CANDIDATE_KEYS)


@job
def segment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts per storage segment when purchases are distributed by state, by `refid` or evenly."""
    return profiling.measure_segment_balance(
        PURCHASES.read(spark, data_dir), ["vnst", "refid"], SEGMENTS
    )
