"""Tests for lookup joins, merges and upserts."""

import pytest

from fitloom.operators.joins import (
    drop_copies,
    find_large_groups,
    get_latest_per_key,
    lookup_join,
    merge,
    upsert,
)
from fitloom.plans.lineage import LOOKUP_ROWS_SETTING
from tests.support.executions import recorded
from tests.support.tables import assert_same_rows, get_physical_plan


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", {("a", 1), (None, 2)}),
        ("left", {("a", 1), (None, 2), ("A", None)}),
        ("left_semi", {("a",), (None,)}),
        ("left_anti", {("A",)}),
    ],
)
def test_lookup_join_is_null_safe(table, either_lookup, how, expected):
    df = table("g string", [("a",), ("A",), (None,)])
    lookup_df = table("g string, n int", [("a", 1), (None, 2), ("", 3)])
    assert set(map(tuple, lookup_join(df, lookup_df, ["g"], how).collect())) == expected


def test_lookup_join_without_keys_treats_table_as_one_group(spark, table):
    df = spark.range(2)
    assert_same_rows(
        lookup_join(df, table("n int", [(5,)]), []),
        [{"id": 0, "n": 5}, {"id": 1, "n": 5}],
    )
    assert_same_rows(
        lookup_join(df, table("n int", []), [], "left"),
        [{"id": 0, "n": None}, {"id": 1, "n": None}],
    )
    assert lookup_join(df, table("n int", []), []).isEmpty()


def test_lookup_join_broadcasts_only_within_row_limit(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(LOOKUP_ROWS_SETTING, 10)
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(spark.range(99), spark.range(10), ["id"])
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_join(spark.range(99), spark.range(11), ["id"])
    )


def test_large_group_threshold_is_exclusive(table):
    df = table("g string", [("at",)] * 3 + [("over",)] * 4)
    assert_same_rows(
        find_large_groups(df, ["g"], more_than=3), [{"g": "over", "group_rows": 4}]
    )


def test_merge_suffixes_overlapping_columns_keeps_duplicates_and_drops_null_keys(table):
    left = table("id int, state int, a int", [(1, 10, 0), (None, 11, 0), (2, 12, 0)])
    right = table("id int, STATE int", [(1, 20), (1, 20), (None, 21), (3, 22)])
    assert_same_rows(
        merge(left, right, ["id"]),
        [{"id": 1, "state_x": 10, "a": 0, "STATE_y": 20}] * 2,
    )


def test_upsert_replaces_entire_row_with_latest_change(table, either_lookup):
    target = table("id int, v string", [(1, "kept"), (2, "old")])
    changes = table(
        "id int, v string, file int, line int",
        [(2, "first", 1, 9), (2, None, 2, 1), (3, "new", 1, 1)],
    )
    merged = upsert(
        target, get_latest_per_key(changes, ["id"], ["file", "line"]), ["id"]
    )
    assert_same_rows(
        merged, [{"id": 1, "v": "kept"}, {"id": 2, "v": None}, {"id": 3, "v": "new"}]
    )


@pytest.mark.parametrize(
    ("target_key", "changed_key"),
    [
        ("int(id)", "id"),
        ("nullif(id, 0)", "nullif(id, 0)"),
        ("double(id)", "-double(-id)"),
        ("collate('a' || id, 'UTF8_LCASE')", "collate('A' || id, 'UTF8_LCASE')"),
    ],
)
def test_upsert_matches_equivalent_keys(spark, configure, target_key, changed_key):
    configure(LOOKUP_ROWS_SETTING, 0)
    target = spark.range(30).selectExpr(f"{target_key} AS key", "id", "'old' AS v")
    changes = spark.range(10).selectExpr(f"{changed_key} AS key", "id", "'new' AS v")
    expected = [
        {"id": row_id, "v": "new" if row_id < 10 else "old"} for row_id in range(30)
    ]
    assert_same_rows(upsert(target, changes, ["key"]).drop("key"), expected)


def test_removes_duplicates_including_null_keys(table):
    df = table("id int, v string", [(1, "a"), *[(2, "b")] * 5, *[(None, "c")] * 2])
    assert_same_rows(
        drop_copies(df, "id"),
        [{"id": 1, "v": "a"}, {"id": 2, "v": "b"}, {"id": None, "v": "c"}],
    )
    assert drop_copies(df.filter("id = 1"), "id").count() == 1
    assert drop_copies(df.filter("false"), "id").isEmpty()


@pytest.mark.parametrize(
    "combine",
    [
        lambda df, subset_df: drop_copies(df.union(subset_df), "id"),
        lambda df, subset_df: upsert(df, subset_df, ["id"]),
    ],
    ids=["drop_copies", "upsert"],
)
def test_deduplication_and_upsert_do_not_shuffle_unaffected_rows(
    spark, configure, combine
):
    configure(LOOKUP_ROWS_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(5_000).selectExpr(
        "id", "transform(sequence(1, 100), n -> xxhash64(id, n)) AS payload"
    )
    with recorded(spark) as stats:
        actual = combine(df, df.filter("id % 50 = 0")).toArrow()
    assert actual.sort_by("id").to_pylist() == df.toArrow().to_pylist()
    assert 0 < stats.shuffled_bytes < actual.nbytes / 5
