"""Extract human-readable decision rules from trees."""

import math
from collections.abc import Sequence
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fitloom.functions.sql_text import column_list_sql, quoted
from fitloom.functions.values import is_finite
from fitloom.models.trees.spec import NODE_DEPTH_EXPR
from fitloom.operators.joins import (
    HOT_GROUP_ROWS,
    dispatch_by_group_size,
    null_safe_join,
)
from fitloom.operators.routines import apply_by_group

_RULE_COLUMNS = {
    "node_no": "bigint",
    "feature": "string",
    "greater_than": "double",
    "at_most": "double",
    "leaf_depth": "int",
    "node_class": "int",
}


def extract_leaf_rules(
    nodes: DataFrame, by: Sequence[str], max_nodes: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Return the range (`greater_than`, `at_most`] for each feature on each leaf's decision path.

    A leaf is included only if all its ancestors exist and have a feature and a finite threshold. Trees with more
    than `max_nodes` nodes are processed with joins instead of in a single task.
    """
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RULE_COLUMNS.items()
    )
    trees = nodes.select(*by, "node_no", "feature", "threshold", "node_class").where(
        "node_no >= 1"
    )
    extract_in_memory = partial(
        apply_by_group, routine=_extract_tree_rules, schema=schema
    )
    return dispatch_by_group_size(
        trees, by, max_nodes, extract_in_memory, _extract_rules_with_joins
    )


def _extract_tree_rules(tree: pd.DataFrame) -> pd.DataFrame:
    is_leaf = tree["feature"].isna()
    splits = {
        node.node_no: node
        for node in tree[~is_leaf].itertuples()
        if math.isfinite(node.threshold)
    }
    rules = [
        (
            leaf.node_no,
            feature,
            greater_than,
            at_most,
            leaf.node_no.bit_length() - 1,
            leaf.node_class,
        )
        for leaf in tree[is_leaf].itertuples()
        for feature, (greater_than, at_most) in _get_path_ranges(
            leaf.node_no, splits
        ).items()
    ]
    return pd.DataFrame(rules, columns=list(_RULE_COLUMNS))


def _get_path_ranges(
    node_no: int, splits: dict
) -> dict[str, tuple[float | None, float | None]]:
    bounds = {}
    while node_no > 1:
        node_no, is_right_child = divmod(node_no, 2)
        if node_no not in splits:
            return {}
        lower_bounds, upper_bounds = bounds.setdefault(
            splits[node_no].feature, ([], [])
        )
        (lower_bounds if is_right_child else upper_bounds).append(
            splits[node_no].threshold
        )
    return {
        name: (max(lower, default=None), min(upper, default=None))
        for name, (lower, upper) in bounds.items()
    }


def _extract_rules_with_joins(nodes: DataFrame, by: Sequence[str]) -> DataFrame:
    leaves = nodes.where("feature IS NULL AND node_no > 1").selectExpr(
        *map(quoted, by), "node_no", "node_class", f"{NODE_DEPTH_EXPR} AS leaf_depth"
    )
    ancestors = leaves.withColumn(
        "_up", expr("explode(sequence(1, leaf_depth))")
    ).selectExpr(
        "*",
        "shiftright(node_no, _up) AS _ancestor",
        "getbit(node_no, _up - 1) = 1 AS _above",
    )
    splits = nodes.where(
        f"feature IS NOT NULL AND {is_finite('threshold')}"
    ).selectExpr(*map(quoted, by), "node_no AS _ancestor", "feature", "threshold")
    ranges = (
        null_safe_join(ancestors, splits, [*by, "_ancestor"])
        .groupBy(*by, "node_no", "feature", "leaf_depth", "node_class")
        .agg(
            expr("max(if(_above, threshold, NULL)) AS greater_than"),
            expr("min(if(_above, NULL, threshold)) AS at_most"),
            expr("count(*) AS _steps"),
        )
    )
    with_ancestor_count = ranges.withColumn(
        "_found",
        expr(f"sum(_steps) OVER (PARTITION BY {column_list_sql([*by, 'node_no'])})"),
    )
    return with_ancestor_count.where("_found = leaf_depth").select(*by, *_RULE_COLUMNS)
