"""Staging table for delivered text files awaiting ingestion, with one row per line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fitloom.plans.execution import repartition_small_input
from fitloom.sources.delimited import LineFormat, parse_lines
from fitloom.sources.tables import InputTable

DELIVERY_LINES = InputTable(
    "delivery_lines",
    {"file_id": "bigint", "line_no": "bigint", "feed": "string", "line": "string"},
)
# Source file and line number of each row. A higher file ID means a later delivery.
LINEAGE_COLUMNS = ("file_id", "line_no")


def get_feed_lines(deliveries: DataFrame, feed: str) -> DataFrame:
    """Return the raw lines of a feed with their lineage columns."""
    return deliveries.filter(col("feed") == feed).select(*LINEAGE_COLUMNS, "line")


def parse_feed(deliveries: DataFrame, feed: str, line_format: LineFormat) -> DataFrame:
    """Parse a feed into typed columns, recording the parse outcome of each line."""
    return parse_lines(
        repartition_small_input(get_feed_lines(deliveries, feed)), line_format
    )
