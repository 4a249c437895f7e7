"""Tests for sequence packing: the sum-of-squares heuristic, and that every token is packed exactly once."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from fitloom.llm import packing, queries
from fitloom.llm.packing import Piece, SumOfSquaresPacker, pack_documents
from fitloom.llm.vocabularies import Tokenizer
from tests.llm.samples import generate_text
from tests.llm.test_tokens import load_reference_encoder, packed
from tests.support.tables import get_physical_plan, collect_rows


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous and non-empty."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    return [*lengths.values()]


def test_each_placement_minimises_the_sum_of_squares():
    capacity, rng = 30, random.Random(0)
    packer = SumOfSquaresPacker(capacity)

    def compute_placement_cost(level, size):
        counts = packer.level_counts.copy()
        counts[level] -= 1
        counts[level + size] += 1
        return (counts[1:capacity] ** 2).sum()

    for size in rng.choices(range(1, capacity), k=2_000):
        levels = [
            level
            for level in range(capacity - size + 1)
            if level == 0 or packer.level_counts[level]
        ]
        min_cost = min(compute_placement_cost(level, size) for level in levels)
        for window in packer.add(Piece(0, size, 0, np.zeros(size))):
            assert sum(len(piece.ids) for piece in window) == capacity
        assert (packer.level_counts**2).sum() == min_cost
    # For sizes that can be packed perfectly, the sum of squares grows by at most 2 per piece on average.
    assert (packer.level_counts**2).sum() <= 2 * 2_000


@pytest.mark.parametrize("top_up", [True, False])
def test_every_token_is_packed_exactly_once(
    spark, documents, rows, tokenizer_dir, top_up
):
    encode = load_reference_encoder(tokenizer_dir / "byte_bpe_50k.json")
    pieces = collect_rows(
        pack_documents(
            documents(rows), Tokenizer(spark, "byte_bpe_50k.json"), 128, 7, top_up
        )
    )
    actual = Counter(
        (piece["doc_id"], piece["doc_tokens"], piece["start"] + i, token)
        for piece in pieces
        for i, token in enumerate(np.frombuffer(piece["token_ids"], "<u4").tolist())
    )
    tokenized = [(doc_id, [*encode(text or ""), 7]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized
        for token in enumerate(ids)
    )
    lengths = sequence_lengths(pieces)
    assert all(length <= 128 for length in lengths)
    if top_up:
        assert sum(length < 128 for length in lengths) <= 3
    else:
        assert all(
            piece["length"] == piece["doc_tokens"]
            for piece in pieces
            if piece["doc_tokens"] <= 128
        )


def test_open_windows_are_bounded_when_no_two_documents_fit_together(
    spark, documents, monkeypatch
):
    monkeypatch.setattr(packing, "OPEN_TOKENS", 40)
    docs = documents([(doc_id, "a b c d e f") for doc_id in range(100)]).coalesce(1)
    pieces = collect_rows(
        pack_documents(docs, Tokenizer(spark, "byte_bpe_50k.json"), 10, 1)
    )
    assert sequence_lengths(pieces) == [10] * 70
    assert max(piece["doc_id"] for piece in pieces if piece["sequence_id"] == 0) <= 4


def test_packing_is_independent_of_input_order(spark, documents):
    docs = documents(
        [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(60)]
    ).coalesce(1)
    tokenizer = Tokenizer(spark, "piece_bpe_32k.model")
    reordered = spark.createDataFrame(
        docs.select("doc_id", "text").toArrow().sort_by("text")
    ).coalesce(1)
    assert collect_rows(pack_documents(docs, tokenizer, 64, 2)) == collect_rows(
        pack_documents(reordered, tokenizer, 64, 2)
    )


def test_corpus_is_packed_with_little_padding_and_no_shuffle(
    spark, corpus_dir, corpus, tokenizer_dir
):
    encode = load_reference_encoder(tokenizer_dir / queries.TOKENIZER_FILE)
    ids = {doc_id: [*encode(text), 1] for doc_id, text in corpus}
    report = queries.packed_sequences(spark, corpus_dir)
    pieces = collect_rows(report)
    for piece in pieces:
        expected_ids = ids[piece["doc_id"]][
            piece["start"] : piece["start"] + piece["length"]
        ]
        assert (piece["ids_crc32"], piece["doc_tokens"]) == (
            zlib.crc32(packed(expected_ids)),
            len(ids[piece["doc_id"]]),
        )
    lengths = sequence_lengths(pieces)
    assert sum(lengths) == sum(map(len, ids.values())) > 0.99 * 2048 * len(lengths)
    assert "Exchange" not in get_physical_plan(report)
