"""Bad-buy classification with per-state decision trees (newly trained or stored) and logistic regression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.sql_text import column_list_sql
from fitloom.functions.values import zero_below
from fitloom.jobs import job
from fitloom.jobs.auctions.preparation import (
    SMALL_STATE_ROWS,
    get_large_states,
    save_clean_table,
)
from fitloom.jobs.auctions.tables import (
    BAD_BUY_SPEC,
    BY_STATE,
    PURCHASES,
    STATE_TREES,
    filter_valid_purchases,
    with_tree_features,
)
from fitloom.models.logistic import fit_logistic, compute_wald_tests
from fitloom.models.metrics import class_recall, confusion_counts, full_confusion
from fitloom.models.spec import ModelSpec
from fitloom.models.trees.growth import fit_trees
from fitloom.models.trees.leaf_rules import extract_leaf_rules
from fitloom.models.trees.spec import TreeParams
from fitloom.models.trees.splits import screen_features
from fitloom.models.trees.voting import register_vote_function
from fitloom.models.trees.walk import predict_with_trees
from fitloom.operators.joins import drop_copies, count_rows_per_group, lookup_join
from fitloom.operators.placement import repartition_evenly
from fitloom.operators.sampling import stratified_split, cross_join_splits
from fitloom.plans.execution import repartition_small_input
from fitloom.plans.lineage import checkpoint, materialise_small_result
from fitloom.sources.workspace import Workspace

# Only about one purchase in nine is a bad buy, so without class balancing a tree would always predict "good".
TREE_PARAMS = TreeParams(
    "entropy", balanced=True, min_split=20, min_leaf=7, max_depth=30, complexity=0.01
)
TRAIN_FRACTION = 0.8
BAD_BUY_LOGISTIC_SPEC = ModelSpec(
    BAD_BUY_SPEC.label, ("vehicleage", "auction", "vehodo"), categories=("auction",)
)
_GAIN_TOLERANCE = 1e-9

_FLAGGED_BY_AUCTION_SQL = f"""
    SELECT auction, count(*) AS n_purchases, count(pred_label) AS n_scored, count_if(pred_label = 1) AS n_flagged,
           count_if(pred_label = 1 AND isbadbuy = 1) AS n_flagged_bad
    FROM (SELECT *, predict_bad_buy(vnst, {column_list_sql(BAD_BUY_SPEC.features)}) AS pred_label FROM {{purchases}})
    GROUP BY auction
"""


@job
def train_and_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the purchases, train a tree per large state, score its purchases and return the confusion matrices.

    Saves `clean_purchases`, `class_counts`, `state_trees` and `predictions`.
    """
    workspace = Workspace.for_job(spark, "auction_trees", output_dir)
    cleaned_df = save_clean_table(workspace, PURCHASES.read(spark, data_dir))
    counts = materialise_small_result(
        count_rows_per_group(cleaned_df, [*BY_STATE, BAD_BUY_SPEC.label], "n")
    )
    state_counts, class_counts = (
        counts.groupBy(key).agg(F.sum("n").alias("n"))
        for key in (*BY_STATE, BAD_BUY_SPEC.label)
    )
    train_df = _filter_training_rows(
        with_tree_features(cleaned_df),
        state_counts.dropna().filter(f"n > {SMALL_STATE_ROWS}"),
    )
    fitted_trees = fit_trees(train_df, BAD_BUY_SPEC, TREE_PARAMS, BY_STATE)
    trees, _ = workspace.save_all(
        {"state_trees": fitted_trees, "class_counts": class_counts}
    )
    predictions = workspace.save(
        "predictions", repartition_evenly(score(train_df, trees))
    )
    modelled_states = trees.filter("node_no = 1").select(*BY_STATE)
    return full_confusion(
        confusion_counts(predictions, BY_STATE), modelled_states, BAD_BUY_SPEC.classes
    )


@job
def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a pruned tree per large state and return its nodes with their good-buy and bad-buy counts."""
    features_df = checkpoint(_read_feature_rows(spark, data_dir))
    trees = fit_trees(
        _filter_training_rows(features_df, get_large_states(features_df)),
        BAD_BUY_SPEC,
        TREE_PARAMS,
        BY_STATE,
    )
    return trees.selectExpr(
        "vnst",
        "node_no",
        "feature",
        "threshold",
        "class_counts[0] AS n_good",
        "class_counts[1] AS n_bad",
        "node_class",
    )


@job
def holdout_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each large state's per-class recall on the training and holdout sets to check for overfitting."""
    features_df = checkpoint(_read_feature_rows(spark, data_dir))
    states = materialise_small_result(get_large_states(features_df).select(*BY_STATE))
    # Deduplicate first so the same vehicle cannot appear in both the training and holdout sets.
    vehicles = drop_copies(_filter_training_rows(features_df, states), "refid")
    split_df = checkpoint(
        stratified_split(
            vehicles, "refid", [*BY_STATE, BAD_BUY_SPEC.label], TRAIN_FRACTION
        )
    )
    trees = fit_trees(
        split_df.filter("split_name = 'train'"), BAD_BUY_SPEC, TREE_PARAMS, BY_STATE
    )
    counts = confusion_counts(
        score(split_df, trees, "split_name", how="left"), [*BY_STATE, "split_name"]
    )
    return class_recall(counts, cross_join_splits(states), BAD_BUY_SPEC.classes)


@job
def root_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the split threshold that best separates good and bad buys for each state and feature."""
    splits = screen_features(
        _read_feature_rows(spark, data_dir), BAD_BUY_SPEC, TREE_PARAMS, BY_STATE
    )
    return splits.selectExpr(
        "vnst",
        "feature",
        "threshold",
        f"{zero_below('gain', _GAIN_TOLERANCE)} AS gain",
        "n_left",
        "n_right",
    )


@job
def stored_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each valid purchase with its state's stored tree and save the result as `predictions`."""
    predictions = score(
        _read_feature_rows(spark, data_dir), STATE_TREES.read(spark, data_dir)
    )
    return Workspace.for_job(spark, "auction_scoring", output_dir).save(
        "predictions", repartition_evenly(predictions)
    )


@job
def stored_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of each state's stored tree on the current labelled purchases."""
    labelled_df = _read_feature_rows(spark, data_dir).filter(BAD_BUY_SPEC.has_class)
    return confusion_counts(
        score(labelled_df, STATE_TREES.read(spark, data_dir)), BY_STATE
    )


@job
def stored_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract decision rules from the stored trees, as the feature ranges that lead to each leaf."""
    return extract_leaf_rules(STATE_TREES.read(spark, data_dir), BY_STATE)


@job
def flagged_by_auction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid purchases flagged by the stored trees, and the true positives, per auction house using SQL.

    Registers the UDF `predict_bad_buy(vnst, vehyear, vehicleage, ...)` for the rest of the session.
    """
    register_vote_function(
        "predict_bad_buy",
        STATE_TREES.read(spark, data_dir),
        BAD_BUY_SPEC.features,
        "vnst",
    )
    purchases = with_tree_features(
        filter_valid_purchases(repartition_small_input(PURCHASES.read(spark, data_dir)))
    )
    return spark.sql(_FLAGGED_BY_AUCTION_SQL, purchases=purchases)


@job
def odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of the bad-buy label on vehicle age, mileage and auction house, with Wald tests."""
    return compute_wald_tests(
        fit_logistic(PURCHASES.read(spark, data_dir), BAD_BUY_LOGISTIC_SPEC)
    ).select(
        "term",
        "estimate",
        "std_error",
        "z_value",
        "p_value",
        "odds_ratio",
        "n",
        "log_likelihood",
        "status",
    )


def score(
    features_df: DataFrame, trees: DataFrame, *extra_cols: str, how: str = "inner"
) -> DataFrame:
    """Score each purchase with its state's tree, returning the actual label, node reached and predicted label."""
    predictions = predict_with_trees(
        features_df, trees, BAD_BUY_SPEC.features, BY_STATE, how
    )
    return predictions.selectExpr(
        "refid",
        "vnst",
        "isbadbuy AS actual_label",
        "node_no",
        "pred_label",
        *extra_cols,
    )


def _read_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases = repartition_small_input(
        PURCHASES.read(spark, data_dir).filter("vnst IS NOT NULL")
    )
    return with_tree_features(filter_valid_purchases(purchases)).selectExpr(
        "refid", "vnst", BAD_BUY_SPEC.label, *BAD_BUY_SPEC.features
    )


def _filter_training_rows(features_df: DataFrame, states: DataFrame) -> DataFrame:
    return BAD_BUY_SPEC.usable(lookup_join(features_df, states, BY_STATE, "left_semi"))
