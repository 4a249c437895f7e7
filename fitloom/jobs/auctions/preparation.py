"""Jobs that load, upsert, clean and export purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first, expr, lit

from fitloom.functions.sql_text import array_sql
from fitloom.functions.values import finite_or_null
from fitloom.jobs import job
from fitloom.jobs.auctions.tables import (
    AUCTION_FEED,
    AUCTION_LINE_FORMAT,
    BAD_BUY_SPEC,
    BY_STATE,
    PURCHASES,
    filter_valid_purchases,
    with_tree_features,
)
from fitloom.jobs.deliveries import DELIVERY_LINES, LINEAGE_COLUMNS, parse_feed
from fitloom.models.features import add_balanced_weights
from fitloom.operators.joins import (
    drop_copies,
    find_large_groups,
    get_latest_per_key,
    lookup_join,
    upsert,
)
from fitloom.operators.ordering import number_in_file_order
from fitloom.operators.packing import pack_matrix
from fitloom.operators.placement import sort_globally, cluster_by_keys
from fitloom.plans.execution import run_concurrently
from fitloom.plans.lineage import checkpoint
from fitloom.sources import text_files
from fitloom.sources.delimited import (
    get_loaded_records,
    reject_where,
    get_rejected_lines,
)
from fitloom.sources.workspace import Workspace

# A state is modelled when it has strictly more clean purchases than this.
SMALL_STATE_ROWS = 1_000
MATRIX_BLOCK_ROWS = 1_000


@job
def load_files(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Load a folder of purchase CSV files into `purchases`, writing malformed lines to `purchases_rejected`."""
    workspace = Workspace.for_job(spark, "auction_load", output_dir)
    return text_files.load_files(
        workspace, "purchases", folder, AUCTION_LINE_FORMAT, key="refid"
    )


@job
def apply_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest delivered record for each vehicle into the `purchases` table.

    The first run in a workspace initializes the table from the existing purchases, deduplicated by `refid`.
    `change_kind` is relative to that initial snapshot. Reapplying the same deliveries is idempotent.
    """
    workspace = Workspace.for_job(spark, "auction_upsert", output_dir)
    initial_purchases = drop_copies(
        PURCHASES.read(spark, data_dir), "refid"
    ).withColumn("change_kind", lit("kept"))
    parsed_lines = parse_feed(
        DELIVERY_LINES.read(spark, data_dir), AUCTION_FEED, AUCTION_LINE_FORMAT
    )
    validated_lines = reject_where(parsed_lines, "refid IS NULL", "no refid")
    incoming_records = get_loaded_records(
        validated_lines, AUCTION_LINE_FORMAT, *LINEAGE_COLUMNS
    )
    target, latest_records, _ = run_concurrently(
        spark,
        lambda: workspace.save_once("purchases", lambda: initial_purchases),
        lambda: checkpoint(
            get_latest_per_key(incoming_records, ["refid"], LINEAGE_COLUMNS)
        ),
        lambda: workspace.save(
            "purchases_rejected",
            get_rejected_lines(validated_lines, AUCTION_LINE_FORMAT),
        ),
    )
    joined_records = latest_records.join(
        target.select("refid", "change_kind"), "refid", "left"
    )
    changes = joined_records.withColumn(
        "change_kind", expr("if(change_kind != 'inserted', 'updated', 'inserted')")
    )
    return workspace.save("purchases", upsert(target, changes, ["refid"]))


@job
def clean_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save purchases with a non-null transmission and valid prices as `clean_purchases`, clustered by state."""
    return save_clean_table(
        Workspace.for_job(spark, "auction_clean", output_dir),
        PURCHASES.read(spark, data_dir),
    )


def save_clean_table(workspace: Workspace, purchases: DataFrame) -> DataFrame:
    """Overwrite the `clean_purchases` table with the valid purchases."""
    return workspace.save(
        "clean_purchases", cluster_by_keys(filter_valid_purchases(purchases), *BY_STATE)
    )


def get_large_states(clean_purchases: DataFrame) -> DataFrame:
    """Return the states with enough clean purchases to model, with their row counts in `state_rows`."""
    return find_large_groups(
        clean_purchases.filter("vnst IS NOT NULL"),
        BY_STATE,
        SMALL_STATE_ROWS,
        "state_rows",
    )


@job
def large_state_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean purchases from states with enough rows to model."""
    clean_purchases = _load_clean_labels(spark, data_dir)
    return lookup_join(clean_purchases, get_large_states(clean_purchases), BY_STATE)


@job
def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clean purchase a class weight that balances good and bad buys within its state."""
    return add_balanced_weights(
        _load_clean_labels(spark, data_dir),
        BAD_BUY_SPEC.label,
        BAD_BUY_SPEC.classes,
        BY_STATE,
    )


@job
def packed_matrices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each state's labels and tree features as row-major matrix blocks of bounded size, ordered by `refid`."""
    feature_rows = with_tree_features(
        filter_valid_purchases(PURCHASES.read(spark, data_dir))
    )
    blocks = pack_matrix(
        feature_rows,
        BY_STATE,
        "refid",
        array_sql([BAD_BUY_SPEC.label, *BAD_BUY_SPEC.features]),
        MATRIX_BLOCK_ROWS,
    )
    renamed_blocks = blocks.selectExpr(
        "vnst",
        "block_no",
        "first_key AS first_refid",
        "n_rows",
        "width AS num_features",
        "matrix AS features_matrix",
    )
    return Workspace.for_job(spark, "auction_pack", output_dir).save(
        "packed_purchases", cluster_by_keys(renamed_blocks, *BY_STATE)
    )


@job
def sorted_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all purchases sorted by state (nulls last), cost (descending, nulls first) and `refid`.

    Reading the exported files in filename order preserves the sort. The returned row numbers come from those files.
    """
    purchases = PURCHASES.read(spark, data_dir).withColumn(
        "vehbcost", expr(finite_or_null("vehbcost"))
    )
    sorted_purchases = sort_globally(
        purchases, [asc_nulls_last("vnst"), desc_nulls_first("vehbcost"), "refid"]
    )
    exported_purchases = Workspace.for_job(spark, "auction_export", output_dir).save(
        "sorted_purchases", sorted_purchases
    )
    return number_in_file_order(exported_purchases).select(
        "row_no", "vnst", "vehbcost", "refid"
    )


def _load_clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ID, state and label of clean purchases, checkpointed so that counting does not repeat the cleaning."""
    clean_purchases = filter_valid_purchases(
        PURCHASES.read(spark, data_dir).filter("vnst IS NOT NULL")
    )
    return checkpoint(clean_purchases.select("refid", "vnst", "isbadbuy"))
