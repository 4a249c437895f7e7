"""Tests that distributed trees and forests exactly match the single-task and recursive reference implementations."""

import math
import tracemalloc
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from fitloom.models.trees.leaf_rules import extract_leaf_rules
from fitloom.models.trees.spec import ClassifierSpec, TreeParams

FEATURES = ("a", "b", "twin", "flag")
BINARY_SPEC = ClassifierSpec("y", FEATURES, (0, 1))
MULTICLASS_SPEC = ClassifierSpec("kind", FEATURES, (2, 5, 9))
PRUNED_TREE_PARAMS = TreeParams(
    "entropy", balanced=True, min_split=20, min_leaf=7, max_depth=30, complexity=0.01
)
RANDOM_TREE_PARAMS = TreeParams(features_per_split=2)
SCORING_STRATEGIES = ("streamed by nodes", "streamed in parts", "broadcast")

NODE_SCHEMA = (
    "tree_no int, node_no bigint, feature string, threshold double, node_class int"
)
# Synthetic test data: malformed trees covering every defect that stops a traversal.
MALFORMED_NODES = [
    *[
        (1, 1, "a", 1.0, 5),
        (1, 2, None, None, 2),
        (1, 3, "b", 0.0, 9),
        (1, 7, None, None, 2),
        (1, 12, None, None, 5),
    ],
    *[
        (2, 1, "b", 0.0, 9),
        (2, 2, "unknown", 1.0, 5),
        (2, 3, "a", math.nan, 2),
        (2, 4, None, None, 9),
        (2, 6, None, None, 9),
    ],
    *[(3, 2, None, None, 2), (3, 0, None, None, 2)],
    *[
        (4, 2 ** (depth + 1) - 1, "a", float(depth), 5 + 4 * (depth % 2))
        for depth in range(63)
    ],
]
EDGE_CASE_ROWS = [
    (1, 1.0, 0.0),
    (2, 2.0, 0.0),
    (3, 8.0, 1.0),
    (4, None, 1.0),
    (5, 16.5, math.nan),
    (6, math.inf, None),
    (7, 99.0, -1.0),
]


@pytest.fixture
def points():
    rng = np.random.default_rng(2)
    a = rng.integers(-200_000, 200_000, 500)
    b = rng.integers(0, 12, 500)
    signal = (a > 50_000).astype(int) + (b > 7)
    return pd.DataFrame(
        {
            "id": range(500),
            "g": ["hot"] * 400 + [None] * 90 + ["few"] * 10,
            "a": a,
            "b": b,
            "twin": b,
        }
        | {
            "flag": rng.integers(0, 2, 500),
            "y": (rng.random(500) < 0.1 + 0.35 * signal).astype(int),
        }
        | {"kind": np.array([2, 5, 9])[np.where(rng.random(500) < 0.9, signal, 0)]}
    ).astype(dict.fromkeys(FEATURES, "int32"))


@pytest.mark.parametrize("max_nodes", [1, 1_000])
def test_rules_use_tightest_bounds_for_reachable_leaves(table, max_nodes):
    extra_nodes = [
        (5, 1, "a", 9.0, 0),
        (5, 2, "a", 1.0, 0),
        (5, 5, "a", 4.0, 0),
        (5, 10, None, None, 1),
        (6, 1, None, None, 1),
    ]
    rules = extract_leaf_rules(
        table(NODE_SCHEMA, MALFORMED_NODES + extra_nodes), ["tree_no"], max_nodes
    )
    assert set(map(tuple, rules.collect())) == {
        (1, 2, "a", None, 1.0, 1, 2),
        (1, 7, "a", 1.0, None, 2, 2),
        (1, 7, "b", 0.0, None, 2, 2),
        (2, 4, "b", None, 0.0, 2, 9),
        (2, 4, "unknown", None, 1.0, 2, 9),
        (5, 10, "a", 1.0, 4.0, 3, 1),
    }
