"""Tests for SimHash groups, BK-trees and connected components against brute-force references."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm import bk_trees, queries
from fitloom.llm.batches import lengths_to_offsets
from fitloom.llm.components import connected_components
from fitloom.llm.simhash import (
    build_block_masks,
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.support.tables import get_physical_plan, collect_rows


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def clustered_fingerprints(rng, n_centres, cluster_size):
    centres = [rng.getrandbits(64) for _ in range(n_centres)]
    flips = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(n_centres * cluster_size)
    )
    return sorted(
        {
            to_signed_int64(centre ^ flip)
            for centre, flip in zip(centres * cluster_size, flips)
        }
    )


@settings(deadline=None, max_examples=40)
@given(st.randoms(use_true_random=True), st.integers(0, 8))
def test_bk_tree_radius_search_matches_brute_force(rng, radius):
    shards = [clustered_fingerprints(rng, 3, rng.randint(1, 20)) for _ in range(3)]
    nodes = np.concatenate(shards)
    offsets = lengths_to_offsets([*map(len, shards)])
    edges = bk_trees.build_trees(nodes, offsets)
    tree_ids = np.repeat(np.arange(3), np.diff(offsets))
    parents, distances = np.divmod(edges[edges >= 0], bk_trees.FAN_OUT)
    assert (
        bk_trees.hamming_distance(
            nodes[edges >= 0], nodes[offsets[tree_ids[edges >= 0]] + parents]
        )
        == distances
    ).all()
    actual = [
        pair
        for a, b in bk_trees.search(nodes, edges, offsets, nodes, tree_ids, radius)
        for pair in zip(a, b)
    ]
    assert sorted(actual) == sorted(
        pair for shard in shards for pair in brute_force.hamming_pairs(shard, radius)
    )


@given(
    st.sampled_from([0, 10**4, 10**9, 10**11]), st.sets(st.integers(0, 63), max_size=4)
)
def test_fingerprints_within_radius_match_under_at_least_one_mask(
    n_fingerprints, flipped_bits
):
    masks = build_block_masks(n_fingerprints, 4)
    assert any(mask & sum(1 << bit for bit in flipped_bits) == 0 for mask in masks)
    assert n_fingerprints / 2 ** min((mask % 2**64).bit_count() for mask in masks) < 100


@pytest.mark.parametrize("broadcast_nodes", [10**6, 0])
def test_hamming_edges_preserve_components_when_buckets_are_split(
    table, configure, broadcast_nodes
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    values = clustered_fingerprints(random.Random(1), 2, 200) + clustered_fingerprints(
        random.Random(2), 60, 3
    )
    edges_df = find_hamming_edges(
        table("fingerprint bigint", [(value,) for value in values * 2]),
        4,
        16,
        broadcast_nodes,
    )
    expected = brute_force.components(values, brute_force.hamming_pairs(values, 4))
    assert ("BroadcastHashJoin" in get_physical_plan(edges_df)) == bool(broadcast_nodes)
    assert brute_force.components(values, edges_df.collect()) == expected


@pytest.mark.parametrize("links_per_task", [10**6, 20])
def test_connected_components_of_chain_star_and_pair_graphs(table, links_per_task):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, n) for n in range(400, 900)]
        + [(1000, 1001), (1001, 1000), (7, 7)]
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    actual = dict(
        connected_components(
            table("a bigint, b bigint", edges), links_per_task
        ).collect()
    )
    assert all(actual.get(node, node) in expected[node] for node in expected)
    assert len({actual.get(node, node) for node in expected}) == 3


def test_groups_match_brute_force_on_edge_case_rows(documents, rows):
    actual = (
        find_near_duplicate_groups(documents(rows))
        .select("doc_id", "fingerprint", "component_id")
        .collect()
    )
    expected = [
        (doc_id, to_signed_int64(value), group_id)
        for doc_id, value, group_id in brute_force.simhash_groups(rows)
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(documents, rows):
    docs = documents(rows)
    deduped_df = drop_near_duplicates(docs)
    groups = {
        (group_id, value)
        for doc_id, value, group_id in brute_force.simhash_groups(rows)
        if doc_id == group_id
    }
    assert deduped_df.columns == docs.columns
    assert Counter(row["doc_id"] for row in collect_rows(deduped_df)) == Counter(
        group_id for group_id, _ in groups
    )


def test_corpus_report(spark, corpus_dir, corpus):
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in brute_force.simhash_groups(corpus)
    ]
    assert sorted(
        map(tuple, queries.simhash_groups(spark, corpus_dir).collect())
    ) == sorted(expected)
