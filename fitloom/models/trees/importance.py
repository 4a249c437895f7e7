"""Impurity-based and permutation feature importance for random forests."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fitloom.functions.arrow import to_matrix
from fitloom.functions.values import safe_divide
from fitloom.models.trees.forest import Bagging, labelled_vectors
from fitloom.models.trees.linked import Forests
from fitloom.models.trees.spec import NODE_ROW_COUNT_EXPR, ClassifierSpec
from fitloom.models.trees.voting import tally, voters_of, winners
from fitloom.operators.sampling import with_random_neighbour
from fitloom.plans.execution import get_parallelism
from fitloom.plans.lineage import checkpoint
from fitloom.sources.tables import create_local_dataframe

_ACCURACY_COUNTS_SCHEMA = "_position int, n bigint, n_correct bigint, _lost bigint"


def impurity_importance(nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each `feature` with its 1-based `feature_no` and `gini_share` of the forest's total impurity decrease."""
    impurity_decrease = nodes.groupBy("feature").agg(
        expr(f"sum(gain * {NODE_ROW_COUNT_EXPR}) AS _removed")
    )
    per_feature = _build_feature_table(nodes.sparkSession, features).join(
        impurity_decrease, "feature", "left"
    )
    share_expr = f"coalesce({safe_divide('_removed', 'sum(_removed) OVER ()')}, 0D) AS gini_share"
    return per_feature.selectExpr("feature", "_position + 1 AS feature_no", share_expr)


def permutation_importance(
    df: DataFrame,
    nodes: DataFrame,
    spec: ClassifierSpec,
    key: str,
    bagging: Bagging | None = None,
) -> DataFrame:
    """Return `n`, `n_correct`, `n_correct_shuffled` and the `accuracy_drop` from permuting each `feature`.

    Each valid row takes its permuted values from the next row in a deterministic random order. Tasks rescore the row
    once per feature whose value changes, and return only counts. With `bagging`, trees vote only on their
    out-of-bag rows.
    """
    paired = with_random_neighbour(
        checkpoint(labelled_vectors(df, spec, key)), key, ["_features"]
    )
    paired = paired.repartition(get_parallelism(df.sparkSession), key)
    if bagging:
        paired, nodes = bagging.out_of_bag(paired, nodes)
    forests = Forests(nodes, spec.features)
    n_features = len(spec.features)

    def count_correct(block: pa.RecordBatch) -> Iterator[list]:
        x = to_matrix(block["_features"])
        neighbour_x = to_matrix(block["neighbour"].field(0))
        voters = voters_of(block)
        changed_rows, changed_features = np.nonzero(x != neighbour_x)
        row_indices = np.append(np.arange(len(x)), changed_rows)
        scoring_x = x[row_indices]
        scoring_x[np.arange(len(x), len(row_indices)), changed_features] = neighbour_x[
            changed_rows, changed_features
        ]
        votes = tally(
            dict(forests)[()],
            len(forests.classes),
            scoring_x,
            None if voters is None else voters[row_indices],
        )
        correct = (
            np.asarray(winners(votes[0], forests.classes))
            == block[spec.label].to_numpy()[row_indices]
        ).astype(int)
        correct_drop = np.bincount(
            changed_features, correct[changed_rows] - correct[len(x) :], n_features
        )
        yield [
            np.arange(n_features),
            np.full(n_features, len(x)),
            np.full(n_features, correct[: len(x)].sum()),
            correct_drop,
        ]

    counts = forests.map_blocks(
        paired, count_correct, _ACCURACY_COUNTS_SCHEMA, n_features + 1
    )
    all_counts = counts.unionByName(
        _build_feature_table(df.sparkSession, spec.features), allowMissingColumns=True
    )
    sum_exprs = (
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("n", "n_correct", "_lost")
    )
    metric_exprs = (
        "n_correct - _lost AS n_correct_shuffled",
        f"{safe_divide('_lost', 'n')} AS accuracy_drop",
    )
    per_feature = all_counts.groupBy("_position").agg(
        F.max("feature").alias("feature"), *sum_exprs
    )
    return per_feature.selectExpr("feature", "n", "n_correct", *metric_exprs)


def _build_feature_table(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    return create_local_dataframe(
        spark, enumerate(features), "_position int, feature string"
    )
