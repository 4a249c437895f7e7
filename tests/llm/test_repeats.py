"""Tests for Burrows-Wheeler merging, fragment splitting and passage deduplication against brute-force references."""

import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm import bwt, queries, repeats
from fitloom.llm.batches import flat
from fitloom.llm.fragments import split_into_fragments
from tests.llm import brute_force
from tests.llm.samples import generate_text

STRINGS = st.lists(
    st.sampled_from([b"a", b"ab", b"\x00", b"\xff", b"a" * 9]), max_size=12
).map(b"".join)


def flatten_strings(strings):
    return flat(pa.array(strings, pa.binary()))


def assert_repeated_spans(result_df, rows, width):
    expected = brute_force.find_repeated_spans(rows, width)
    actual = result_df.select("doc_id", "text", "spans").collect()
    assert Counter(
        (n, text, *map(tuple, spans)) for n, text, spans in actual
    ) == Counter((*row, *expected[row]) for row in rows)


@settings(deadline=None)
@given(
    st.lists(st.lists(STRINGS, min_size=1, max_size=4), min_size=1, max_size=4),
    st.integers(1, 12),
)
def test_merged_shards_match_global_suffix_sort(shards, depth):
    strings = [string for shard in shards for string in shard]
    suffixes = sorted(
        (text[i:], n) for n, text in enumerate(strings) for i in range(len(text) + 1)
    )
    expected_lcp = [0] + [
        len(commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    merged = bwt.ShardedBWT(
        [bwt.transform(*flatten_strings(shard)) for shard in shards]
    )
    rows, actual_lcp = merged.merge(200)
    assert (
        merged.symbols[rows].tolist()
        == bwt.transform(*flatten_strings(strings)).tolist()
    )
    assert actual_lcp.tolist() == expected_lcp
    assert [*zip(*(values[rows] for values in merged.locate()))] == [
        (n, len(suffix)) for suffix, n in suffixes
    ]
    starts, sizes = bwt.find_repeated_intervals(merged.merge(depth)[1], depth)
    prefixes = Counter(suffix[:depth] for suffix, _ in suffixes if len(suffix) >= depth)
    assert {suffixes[i][0][:depth]: n for i, n in zip(starts, sizes)} == {
        p: n for p, n in prefixes.items() if n > 1
    }


@pytest.mark.parametrize("width", [8, 50, 100])
def test_each_window_belongs_to_one_fragment_and_equal_windows_share_an_anchor(width):
    texts = [
        generate_text(1, 6000).encode(),
        b"",
        b"short",
        b"ab" * 200,
        generate_text(1, 6000).encode()[777:],
        b"x" * width,
    ]
    data, offsets = flatten_strings(texts)
    fragments = split_into_fragments(data, offsets, width)
    anchors = {}
    starts = []
    for start, end, anchor in zip(fragments.start, fragments.end, fragments.anchor):
        for pos in range(start, end - width + 1):
            assert (
                anchors.setdefault(data[pos : pos + width].tobytes(), anchor) == anchor
            )
            starts.append(pos)
    assert starts == [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - width + 1)
    ]
    assert (
        fragments.number
        == np.arange(len(fragments.number))
        - np.searchsorted(fragments.text_no, fragments.text_no)
    ).all()


def test_handles_edge_case_rows(documents, rows):
    docs = documents(rows)
    result_df = repeats.find_repeats(docs)
    assert result_df.columns == [*docs.drop("spans").columns, "spans"]
    assert_repeated_spans(result_df, rows, 100)


@pytest.mark.parametrize("max_anchor_bytes", [10**6, 300])
def test_finds_shared_passages_with_many_buckets_and_skewed_anchors(
    documents, monkeypatch, max_anchor_bytes
):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 2000)
    rng = random.Random(1)
    passage = generate_text(9, 40)
    parts = (passage[rng.randrange(60) :][: rng.randrange(20, 90)] for _ in range(150))
    rows = [
        (rng.randrange(120), generate_text(n, 6) + part + "na" * rng.randrange(40))
        for n, part in enumerate(parts)
    ]
    assert_repeated_spans(
        repeats.find_repeats(documents(rows), 30, max_anchor_bytes=max_anchor_bytes),
        rows,
        30,
    )


def test_removal_respects_character_and_document_boundaries(documents):
    shared, other = "0123456789", "abcdefghij"
    rows = [
        (1, f"é{shared}è"),
        (2, f"<ĩ{shared}é>"),
        (3, other[:5]),
        (4, other[5:]),
        (5, other),
        (6, None),
    ]
    actual = dict(
        repeats.remove_repeats(documents(rows), 10).select("doc_id", "text").collect()
    )
    assert actual == dict(rows) | {2: "<ĩ>"}


def test_corpus_report(spark, corpus_dir, corpus):
    expected = []
    for (doc_id, text), spans in brute_force.find_repeated_spans(corpus, 100).items():
        data = text.encode()
        deduped = brute_force.remove_spans(text.encode(), spans)
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(deduped),
                len(spans),
                hashlib.sha256(deduped).hexdigest(),
            )
        )
    assert (
        sorted(map(tuple, queries.repeated_passages(spark, corpus_dir).collect()))
        == expected
    )
