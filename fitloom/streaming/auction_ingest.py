"""Streaming ingestion and cleaning of the auction feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fitloom.jobs import job
from fitloom.jobs.auctions.tables import (
    AUCTION_FEED,
    AUCTION_LINE_FORMAT,
    PURCHASES,
    REQUIRED_COLUMNS,
    with_integer_prices,
)
from fitloom.jobs.deliveries import DELIVERY_LINES, LINEAGE_COLUMNS, parse_feed
from fitloom.sources.workspace import Workspace
from fitloom.streaming.sinks import append_stream

OUTCOMES = ("header", "rejected", "unclean", "loaded")


@job
def ingest_and_report(
    spark: SparkSession,
    arrivals: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest and clean new auction lines, and return a reconciliation report for all files ingested so far."""
    deliveries_df = DELIVERY_LINES.stream(spark, arrivals, files_per_batch)
    return build_file_report(
        ingest_purchases(
            deliveries_df, Workspace.for_job(spark, "auction_ingest", output_dir)
        )
    )


def ingest_purchases(deliveries_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Append incoming auction lines to `ingested_purchases`, partitioned by outcome, and return the table.

    Cleaned purchases and quarantined lines are partitions of the same table, so each micro-batch writes both
    in a single commit, and each line is parsed once and recorded exactly once.
    """
    parsed_df = with_integer_prices(
        parse_feed(deliveries_df, AUCTION_FEED, AUCTION_LINE_FORMAT)
    )
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN '{name} is missing or unreadable'"
        for name in REQUIRED_COLUMNS
    )
    validated_df = parsed_df.withColumn(
        "reason", expr(f"CASE WHEN outcome != 'loaded' THEN reason {null_checks} END")
    ).withColumns(
        {
            "outcome": expr(
                "if(outcome = 'loaded' AND reason IS NOT NULL, 'unclean', outcome)"
            ),
            "line": expr("nvl2(reason, line, NULL)"),
        }
    )
    return append_stream(
        validated_df, workspace, "ingested_purchases", partition_by=["outcome"]
    )


def get_cleaned_purchases(ingested_df: DataFrame) -> DataFrame:
    """Return the successfully loaded purchases, with integer prices."""
    return ingested_df.filter("outcome = 'loaded'").select(*PURCHASES.columns)


def get_quarantined_lines(ingested_df: DataFrame) -> DataFrame:
    """Return the raw 'rejected' and 'unclean' lines with the reason they were quarantined."""
    return ingested_df.filter("outcome IN ('rejected', 'unclean')").select(
        *LINEAGE_COLUMNS, "line", "outcome", "reason"
    )


def build_file_report(ingested_df: DataFrame) -> DataFrame:
    """Return each file's line counts by outcome and a control total of its loaded current auction prices."""
    return ingested_df.groupBy("file_id").agg(
        expr("count(*) AS n_lines"),
        *(
            expr(f"count_if(outcome = '{outcome}') AS n_{outcome}")
            for outcome in OUTCOMES
        ),
        expr(
            "sum(if(outcome = 'loaded', mmrcurrentauctionaverageprice, 0)) AS price_total"
        ),
    )
