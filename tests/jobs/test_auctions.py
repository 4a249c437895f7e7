"""Tests for auction jobs with no SQL equivalent: decision trees, buyer effects and approximate summaries."""

from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from fitloom.jobs.auctions import bad_buys, buyers, preparation, reports
from fitloom.jobs.auctions.duckdb_sql import (
    CLEAN_PURCHASES,
    FEATURE_ROWS,
    LARGE_STATE_ROWS,
    SORTED_POSITIONS,
    UPDATED_PURCHASES,
)
from fitloom.jobs.auctions.tables import BAD_BUY_SPEC, PURCHASES
from fitloom.models.spec import ModelSpec
from fitloom.sources.workspace import Workspace
from tests.support import textbook
from tests.support.tables import assert_same_rows, collect_rows

FEATURES = list(BAD_BUY_SPEC.features)


def load_large_state_groups(data):
    rows = data.frame(
        f"FROM ({FEATURE_ROWS}) WHERE isbadbuy IN (0, 1) AND vnst IN (SELECT vnst FROM ({LARGE_STATE_ROWS}))"
    )
    return rows.dropna(subset=FEATURES).groupby("vnst")


def build_reference_tree(rows) -> dict[int, dict]:
    tree = textbook.fit_balanced_tree(
        rows[FEATURES].to_numpy(float), rows["isbadbuy"].to_numpy()
    )
    return {
        node_no: {
            "node_no": node_no,
            "feature": None if node.feature is None else FEATURES[node.feature],
        }
        | {
            "threshold": node.threshold,
            "n_good": node.counts[0],
            "n_bad": node.counts[1],
            "node_class": node.node_class,
        }
        for node_no, node in tree.items()
    }


@cache
def state_trees(data) -> dict[str, dict[int, dict]]:
    return {
        state: build_reference_tree(rows)
        for state, rows in load_large_state_groups(data)
    }


def test_tree_nodes_match_post_pruned_reference_trees(spark, data):
    expected = [
        {"vnst": state} | node
        for state, tree in state_trees(data).items()
        for node in tree.values()
    ]
    assert_same_rows(bad_buys.tree_nodes(spark, data.dir), expected)


def test_confusion_matrices_match_summed_leaf_counts(spark, data, tmp_path):
    expected = [
        {
            "vnst": state,
            "actual_label": actual,
            "pred_label": predicted,
            "class_rows": tree[1][count_col],
        }
        | {
            "n": sum(
                node[count_col]
                for node in tree.values()
                if node["feature"] is None and node["node_class"] == predicted
            )
        }
        for state, tree in state_trees(data).items()
        for actual, count_col in enumerate(("n_good", "n_bad"))
        for predicted in (0, 1)
    ]
    assert_same_rows(bad_buys.train_and_report(spark, data.dir, tmp_path), expected)
    assert Workspace(spark, tmp_path).tables() == [
        "class_counts",
        "clean_purchases",
        "predictions",
        "state_trees",
    ]


@pytest.mark.accuracy
def test_holdout_trees_are_fit_on_training_split_only(spark, data):
    expected = []
    for state, rows in load_large_state_groups(data):
        vehicles = rows.drop_duplicates("refid").sort_values(
            "refid", key=lambda ids: ids.map(textbook.draw)
        )
        ids_by_class = vehicles.groupby("isbadbuy")["refid"]
        is_train = 5 * (ids_by_class.cumcount() + 1) <= 4 * ids_by_class.transform(
            "size"
        )
        tree = build_reference_tree(vehicles[is_train])
        for split_name, split_df in (
            ("train", vehicles[is_train]),
            ("test", vehicles[~is_train]),
        ):
            for label in (0, 1):
                correct = [
                    textbook.predict_majority_vote([tree], row) == label
                    for row in split_df[split_df["isbadbuy"] == label].to_dict(
                        "records"
                    )
                ]
                expected.append(
                    {"vnst": state, "split_name": split_name, "actual_label": label}
                    | {
                        "n_rows": len(correct),
                        "n_correct": sum(correct),
                        "recall": sum(correct) / len(correct) if correct else None,
                    }
                )
    assert_same_rows(bad_buys.holdout_recall(spark, data.dir), expected)
    if data.is_typical:
        assert (
            np.mean([row["recall"] for row in expected if row["split_name"] == "test"])
            >= 0.56
        )


def test_buyer_effects_match_fixed_effects_regression(spark, data):
    spec = ModelSpec("vehbcost", ("byrno", *buyers.COST_SLOPES.values()), ("byrno",))
    by_buyer = textbook.complete(data.frame(CLEAN_PURCHASES), spec).astype(
        {name: float for name in spec.measures}
    )
    by_buyer = by_buyer.groupby("byrno")[list(spec.measures)]
    centred = np.vstack(
        [
            np.empty((0, len(spec.measures))),
            *(rows - rows.mean() for _, rows in by_buyer),
        ]
    )
    independent_cols = []
    for col_index in range(len(spec.numeric)):
        if len(centred) and np.linalg.matrix_rank(
            centred[:, [*independent_cols, col_index]]
        ) > len(independent_cols):
            independent_cols.append(col_index)
    slopes = dict(
        zip(
            independent_cols,
            np.linalg.lstsq(centred[:, independent_cols], centred[:, -1])[0].tolist(),
        )
    )
    expected = [
        {"byrno": int(buyer), "n": len(rows)}
        | {
            "intercept": float(
                rows["vehbcost"].mean()
                - sum(slope * rows.iloc[:, i].mean() for i, slope in slopes.items())
            )
        }
        | {name: slopes.get(i) for i, name in enumerate(buyers.COST_SLOPES)}
        for buyer, rows in by_buyer
    ]
    assert_same_rows(buyers.cost_effects(spark, data.dir), expected)


def test_approximate_summary_is_within_error_bounds(spark, data):
    groups = data.rows(
        """
        SELECT vnst, column_name, list(value) AS found
        FROM (SELECT vnst, vehodo::double AS vehodo, vehbcost, warrantycost::double AS warrantycost
              FROM auction_purchases)
        UNPIVOT (value FOR column_name IN (vehodo, vehbcost, warrantycost)) WHERE isfinite(value) GROUP BY ALL"""
    )
    summaries = {
        (row["vnst"], row["column_name"]): row
        for row in collect_rows(reports.state_summary(spark, data.dir))
    }
    assert len(summaries) == len(groups)
    for group in groups:
        summary = summaries[group["vnst"], group["column_name"]]
        values = np.array(group["found"])
        assert (summary["n"], summary["min_value"], summary["max_value"]) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert summary["mean_value"] == pytest.approx(values.mean())
        assert summary["approx_distinct"] == pytest.approx(
            len(set(values)), rel=0.1, abs=2
        )
        for name, quantile in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
            assert summary[name] in values
            assert (values < summary[name]).mean() <= quantile + 0.01
            assert (values <= summary[name]).mean() >= quantile - 0.01


def test_segments_match_totals_and_are_balanced_without_hot_keys(spark, data):
    purchases = data.rows("SELECT vnst, refid FROM auction_purchases")
    segments = collect_rows(reports.segment_balance(spark, data.dir))
    max_rows_per_key = max(
        Counter(row["refid"] for row in purchases).values(), default=0
    )
    for layout in ("vnst", "refid", "even"):
        layout_segments = [
            segment for segment in segments if segment["layout"] == layout
        ]
        n_keys = None if layout == "even" else len({row[layout] for row in purchases})
        assert sorted(segment["segment_no"] for segment in layout_segments) == list(
            range(96)
        )
        assert {
            (segment["total_rows"], segment["total_keys"])
            for segment in layout_segments
        } == {(len(purchases), n_keys)}
        assert sum(segment["n_rows"] for segment in layout_segments) == len(purchases)
        assert sum(segment["n_keys"] or 0 for segment in layout_segments) == (
            n_keys or 0
        )
        if layout != "vnst":
            assert (
                max(segment["n_rows"] for segment in layout_segments)
                <= 1.5 * len(purchases) / 96 + 20 + max_rows_per_key
            )


def test_export_is_globally_sorted_in_filename_order(
    spark, small_data, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    preparation.sorted_export(spark, small_data.dir, tmp_path)
    files = sorted(
        Path(
            Workspace(spark, tmp_path).folder("sorted_purchases").removeprefix("file:")
        ).glob("*.parquet")
    )
    assert len(files) > 1
    assert pq.read_schema(files[0]).names == list(PURCHASES.columns)
    exported_ids = [
        refid for file in files for refid in pq.read_table(file)["refid"].to_pylist()
    ]
    assert exported_ids == [
        row["refid"]
        for row in small_data.rows(f"FROM ({SORTED_POSITIONS}) ORDER BY row_no")
    ]


def test_apply_deliveries_is_idempotent(spark, small_data, tmp_path):
    preparation.apply_deliveries(spark, small_data.dir, tmp_path)
    assert_same_rows(
        preparation.apply_deliveries(spark, small_data.dir, tmp_path),
        small_data.rows(UPDATED_PURCHASES),
    )
