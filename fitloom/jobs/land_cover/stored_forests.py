"""Scoring and evaluation jobs for previously trained random forests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fitloom.functions.sql_text import column_list_sql
from fitloom.jobs import job
from fitloom.jobs.land_cover.tables import (
    COVER,
    FEATURES,
    PATCHES,
    STORED_FORESTS,
    UNLABELED_PATCHES,
)
from fitloom.models.metrics import confusion_counts
from fitloom.models.trees.importance import permutation_importance
from fitloom.models.trees.voting import register_vote_function, vote
from fitloom.plans.execution import repartition_small_input

_COVER_MAP_SQL = f"""
    SELECT pred_label, count(*) AS n_patches, avg(elevation) AS mean_elevation
    FROM (SELECT elevation, predict_cover(:forest_id, {column_list_sql(FEATURES)}) AS pred_label FROM {{patches}})
    GROUP BY pred_label
"""


@job
def votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored forest's majority-vote prediction for every unlabelled patch."""
    patches = repartition_small_input(UNLABELED_PATCHES.read(spark, data_dir))
    nodes = STORED_FORESTS.read(spark, data_dir)
    return vote(patches, nodes, FEATURES, ["id"], ["forest_id"], collapse_copies=True)


@job
def confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored forest's confusion matrix on labelled patches. On the diagonal, `class_share` is recall."""
    patches = repartition_small_input(
        PATCHES.read(spark, data_dir).filter(COVER.has_class)
    )
    scored = vote(
        patches,
        STORED_FORESTS.read(spark, data_dir),
        FEATURES,
        ["id", COVER.label],
        ["forest_id"],
    )
    counts = confusion_counts(
        scored.withColumnRenamed(COVER.label, "actual_label"), ["forest_id"]
    )
    return counts.selectExpr(
        "*", "n / sum(n) OVER (PARTITION BY forest_id, actual_label) AS class_share"
    )


@job
def feature_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation importance (the accuracy drop per shuffled feature) for the first stored forest."""
    nodes = STORED_FORESTS.read(spark, data_dir)
    first_forest_id = nodes.filter("node_no = 1").agg(F.min("forest_id")).first()[0]
    return permutation_importance(
        PATCHES.read(spark, data_dir),
        nodes.filter(col("forest_id") == first_forest_id),
        COVER,
        "id",
    )


@job
def cover_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unlabelled patches in SQL with the latest forest and return the count and mean elevation per cover type.

    Also registers `predict_cover(forest_id, elevation, aspect, ...)` as a SQL function for the rest of the session.
    """
    nodes = STORED_FORESTS.read(spark, data_dir)
    register_vote_function("predict_cover", nodes, FEATURES, "forest_id")
    latest_forest_id = (
        nodes.filter("node_no = 1").agg(F.max("forest_id")).first()[0] or 0
    )
    return spark.sql(
        _COVER_MAP_SQL,
        {"forest_id": latest_forest_id},
        patches=repartition_small_input(UNLABELED_PATCHES.read(spark, data_dir)),
    )
