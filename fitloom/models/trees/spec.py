"""Classifier specification and tree hyperparameters."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.functions.sql_text import and_conditions, array_sql, literal, quoted
from fitloom.functions.values import finite_or_null, is_finite

MAX_VALUES_PER_TASK_SETTING = "spark.fitloom.trees.maxValuesPerTask"
DEFAULT_MAX_VALUES_PER_TASK = 2**24
# Gains within this tolerance are treated as tied, and a split's gain must exceed it.
GAIN_TOLERANCE = 1e-12
# Node numbers double with each level and must fit in 63 bits.
MAX_DEPTH = 62

# SQL expressions over a node table for a node's depth and training row count.
NODE_DEPTH_EXPR = "(length(bin(node_no)) - 1)"
NODE_ROW_COUNT_EXPR = "aggregate(class_counts, 0L, (total, count) -> total + count)"


@dataclass(frozen=True)
class ClassifierSpec:
    """An integer label with its declared classes in ascending order, and numeric features."""

    label: str
    features: tuple[str, ...]
    classes: tuple[int, ...]

    def __post_init__(self):
        if (
            not self.features
            or len(self.classes) < 2
            or list(self.classes) != sorted(set(self.classes))
        ):
            raise ValueError(
                "a classifier needs a feature and at least two classes in ascending order"
            )

    @property
    def has_features(self) -> str:
        """SQL predicate requiring every feature to be non-null and finite."""
        return and_conditions(is_finite(quoted(name)) for name in self.features)

    @property
    def has_class(self) -> str:
        """SQL predicate requiring the label to be a declared class."""
        return f"{quoted(self.label)} IN ({', '.join(map(literal, self.classes))})"

    def usable(self, df: DataFrame) -> DataFrame:
        """Filter to valid training rows: those with a declared class and no null or non-finite features."""
        not_null_checks = (f"{quoted(name)} IS NOT NULL" for name in self.features)
        return df.filter(
            and_conditions(
                [
                    self.has_class,
                    *(
                        not_null_checks
                        if _all_int(df, self.features)
                        else [self.has_features]
                    ),
                ]
            )
        )


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for training a tree.

    A node with at least `min_split` rows uses the split with the highest `impurity` gain that leaves at least
    `min_leaf` rows on each side; ties go to the earlier feature, then the lower threshold. `balanced` gives
    every class the same total weight. `features_per_split` limits each node to a random subset of features.
    Branches that reduce the misclassified weight by less than `complexity` times the root's, per split, are pruned.
    """

    impurity: str = "gini"
    balanced: bool = False
    min_split: int = 2
    min_leaf: int = 1
    max_depth: int = MAX_DEPTH
    complexity: float = 0.0
    features_per_split: int | None = None
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if self.impurity not in ("gini", "entropy"):
            raise ValueError("impurity is 'gini' or 'entropy'")
        if (
            self.min_leaf < 1
            or not 0 <= self.max_depth <= MAX_DEPTH
            or self.complexity < 0
        ):
            raise ValueError(
                f"need min_leaf of 1 or more, max_depth up to {MAX_DEPTH} and complexity of 0 or more"
            )

    def candidate_features(
        self, tree_seed: np.ndarray | int, node_no: np.ndarray, n_features: int
    ) -> np.ndarray:
        """Return the sorted indices of the features that each node may split on.

        Sampling is seeded only by the tree and node number, so the result does not depend on which task splits a node.
        """
        if not self.features_per_split or self.features_per_split >= n_features:
            return np.tile(np.arange(n_features), (len(node_no), 1))
        node_seed = _splitmix64_mix((node_no ^ tree_seed).astype(np.uint64))
        priority = _splitmix64_mix(
            node_seed[:, None] + np.arange(n_features, dtype=np.uint64)
        )
        return np.sort(
            np.argpartition(priority, self.features_per_split, axis=1)[
                :, : self.features_per_split
            ],
            axis=1,
        )


def get_max_rows_per_task(spark: SparkSession, features: Sequence[str]) -> int:
    """Return the maximum number of feature vectors that one task may hold in memory."""
    return max(
        1,
        int(
            spark.conf.get(
                MAX_VALUES_PER_TASK_SETTING, str(DEFAULT_MAX_VALUES_PER_TASK)
            )
        )
        // len(features),
    )


def feature_vector_expr(df: DataFrame, features: Sequence[str]) -> str:
    """Build a SQL array of the features, with nulls for missing values: ints if all features are int, else doubles."""
    if _all_int(df, features):
        return array_sql(map(quoted, features))
    return array_sql(finite_or_null(f"double({quoted(name)})") for name in features)


def feature_position_expr(features: Sequence[str]) -> str:
    """Build a SQL expression for the index of a node's `feature` in the feature vector; null for terminal nodes."""
    return f"if({is_finite('threshold')}, nullif(int(array_position({literal(features)}, feature)), 0) - 1, NULL)"


def _all_int(df: DataFrame, columns: Sequence[str]) -> bool:
    types = dict(df.dtypes)
    return all(types[name] == "int" for name in columns)


def _splitmix64_mix(bits: np.ndarray) -> np.ndarray:
    """Apply the finaliser of the SplitMix64 generator (Steele, Lea and Flood 2014)."""
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))
