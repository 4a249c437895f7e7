"""Tests for stratified splits, bootstrap sampling, random neighbours and row replication."""

from collections import Counter

from fitloom.operators.sampling import (
    bootstrap,
    cross_join_variants,
    stratified_split,
    with_random_neighbour,
)
from tests.support import textbook
from tests.support.tables import assert_same_rows


def test_stratified_split_rounds_down_train_size_per_stratum(table):
    labels = [1] + [4] * 4 + [5] * 5 + [None] * 6
    split = stratified_split(
        table("id bigint, label int", enumerate(labels)), "id", ["label"], 0.8
    ).collect()
    assert len(split) == len(labels)
    assert Counter(row.label for row in split if row.split_name == "train") == {
        4: 3,
        5: 4,
        None: 4,
    }


def test_stratified_split_depends_on_seed_but_not_partitioning(spark):
    def get_train_ids(n_partitions, seed):
        df = (
            spark.range(300)
            .selectExpr("id", "id % 3 AS label")
            .repartition(n_partitions)
        )
        return {
            row.id
            for row in stratified_split(df, "id", ["label"], 0.5, seed).collect()
            if row.split_name == "train"
        }

    assert (
        get_train_ids(1, seed=1) == get_train_ids(7, seed=1) != get_train_ids(7, seed=2)
    )


def test_bootstrap_samples_do_not_depend_on_partitioning(spark):
    assert_same_rows(
        *(
            bootstrap(spark.range(200).repartition(n_partitions), "id", samples=3)
            for n_partitions in (1, 5)
        )
    )


def test_neighbours_form_single_cycle_in_random_draw_order(spark):
    ordered_ids = sorted(range(50), key=textbook.draw)
    actual = {
        row.id: row.neighbour.id
        for row in with_random_neighbour(spark.range(50), "id", ["id"]).collect()
    }
    assert actual == dict(zip(ordered_ids, ordered_ids[1:] + ordered_ids[:1]))


def test_rows_are_replicated_for_each_variant(table, either_lookup):
    variants = [(7, "a"), (-2, None), (40, "c")]
    actual = cross_join_variants(
        table("v int", [(1,), (1,), (None,)]),
        table("k int, note string", variants),
        ["k"],
    )
    assert_same_rows(
        actual,
        [{"v": v, "k": k, "note": note} for v in (1, 1, None) for k, note in variants],
    )
