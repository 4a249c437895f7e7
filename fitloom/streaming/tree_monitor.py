"""Streaming performance monitoring of the stored bad-buy decision trees on incoming purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fitloom.jobs import job
from fitloom.jobs.auctions.bad_buys import score
from fitloom.jobs.auctions.tables import (
    BAD_BUY_SPEC,
    PURCHASES,
    STATE_TREES,
    filter_valid_purchases,
    with_tree_features,
)
from fitloom.sources.workspace import Workspace
from fitloom.streaming.copies import deduplicate_stream
from fitloom.streaming.sinks import replace_stream


@job
def monitor_trees(
    spark: SparkSession,
    data_dir: str,
    arrivals: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the `monthly_confusion` table of confusion matrix counts per state and month.

    Vehicles are deduplicated across the entire stream, and late-arriving purchases count toward their purchase month.
    This rules out a watermark, so the state store retains one key per vehicle.
    """
    labelled_df = PURCHASES.stream(spark, arrivals, files_per_batch).filter(
        f"{BAD_BUY_SPEC.has_class} AND purchdate IS NOT NULL"
    )
    scored_df = score(
        with_tree_features(filter_valid_purchases(labelled_df)),
        STATE_TREES.read(spark, data_dir),
        "purchdate",
    )
    confusion_df = (
        deduplicate_stream(scored_df, "refid")
        .groupBy("vnst", expr("trunc(date(purchdate), 'month') AS month_start"))
        .agg(
            expr("count_if(pred_label = 1 AND actual_label = 1) AS true_pos"),
            expr("count_if(pred_label = 1 AND actual_label = 0) AS false_pos"),
            expr("count_if(pred_label != 1 AND actual_label = 0) AS true_neg"),
            expr("count_if(pred_label != 1 AND actual_label = 1) AS false_neg"),
        )
    )
    return replace_stream(
        confusion_df,
        Workspace.for_job(spark, "tree_monitor", output_dir),
        "monthly_confusion",
    )
