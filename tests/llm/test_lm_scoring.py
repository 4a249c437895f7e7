"""Tests for the context mixer as a probability model, and for the unigram baseline against a brute-force reference."""

import math
import random
import zlib
from collections import Counter
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from fitloom.llm import queries
from fitloom.llm.batches import flat
from fitloom.llm.context_mixing import (
    SLOT_CELLS,
    ContextMixer,
    SlotTable,
    counts_to_log_odds,
)
from fitloom.llm.hashing import GOLDEN_GAMMA
from fitloom.llm.lm_scoring import score_documents, train_predictors
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, generate_text
from tests.support.tables import assert_same_rows, collect_rows

MIXER = ContextMixer()
BASELINE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


def train_slot_table(texts):
    keys, nibbles = MIXER.cells(MIXER.grams(*flat(pa.array(texts, pa.binary()))))
    slots, slot_indices = np.unique(keys.ravel(), return_inverse=True)
    counts = np.zeros((len(slots), SLOT_CELLS), np.int64)
    np.add.at(counts, (slot_indices, nibbles.ravel()), 1)
    return SlotTable.of(slots, counts_to_log_odds(counts))


def train_with_slot_collisions(train_texts, texts):
    """Return noisy predictions for `texts` by hashing each predictor's contexts into 4,096 shared slots."""

    def hash_to_cells(batch):
        keys, nibbles = map(
            np.ravel, MIXER.cells(MIXER.grams(*flat(pa.array(batch, pa.binary()))))
        )
        buckets = ((keys >> 5 & 2**56 - 1).view(np.uint64) * GOLDEN_GAMMA >> 52).view(
            np.int64
        )
        return (
            keys,
            (keys >> 61 & 7) * 2**13 + buckets + np.maximum((keys & 31) - 15, 0),
            nibbles,
        )

    counts = np.zeros((2**16, SLOT_CELLS), np.int64)
    np.add.at(counts, hash_to_cells(train_texts)[1:], 1)
    keys, slot_indices, _ = hash_to_cells(texts)
    return SlotTable.of(keys, counts_to_log_odds(counts)[slot_indices])


def encode_with_end_marker(rows):
    return [(text or "").encode() + b"\xff" for _, text in rows]


def bits(texts, predictions):
    return MIXER.bits(*flat(pa.array(texts, pa.binary())), predictions)


def baseline(rows, train_rows):
    scores = brute_force.unigram_scores(
        [text for _, text in rows], [text for _, text in train_rows]
    )
    return [
        dict(zip(BASELINE_COLUMNS, (doc_id, *metrics)))
        for (doc_id, _), metrics in zip(rows, scores)
    ]


@pytest.mark.parametrize("length", [0, 3, 64, 128, 1000])
def test_next_byte_probabilities_sum_to_one(length):
    prefix = generate_text(2, 300).encode()[:length]
    costs = bits(
        [prefix, *(prefix + bytes([byte]) for byte in range(256))],
        train_slot_table([generate_text(1, 5000)]),
    )
    assert (2 ** (costs[0] - costs[1:])).sum() == pytest.approx(1, abs=1e-4)


def test_mixer_adapts_within_text_and_resets_between_texts():
    unseen_text = generate_text(3, 300)[::-1].encode()
    predictions = train_with_slot_collisions(
        [generate_text(1, 5000)], [unseen_text * 2]
    )
    cost_1x, cost_4x, cost_5x, rerun_cost = bits(
        [unseen_text, unseen_text * 4, unseen_text * 5, unseen_text], predictions
    )
    assert cost_5x - cost_4x < 0.97 * cost_1x
    assert rerun_cost == pytest.approx(cost_1x, rel=1e-6)


def test_each_repetition_costs_fewer_bits_with_exact_predictions():
    unseen_text = generate_text(3, 300)[::-1].encode()
    first, second, third = np.diff(
        bits(
            [unseen_text * n for n in range(4)],
            train_slot_table([generate_text(1, 5000)]),
        )
    )
    assert third < second < first


def test_distributed_training_matches_local_training(documents):
    expected = train_slot_table(encode_with_end_marker(EDGE_CASE_ROWS))
    actual = (
        train_predictors(documents(EDGE_CASE_ROWS), MIXER).toArrow().sort_by("slot")
    )
    assert actual["slot"].to_pylist() == expected.keys[:-1].tolist()
    assert (
        b"".join(actual["predictions"].to_pylist())
        == expected.predictions[:-1].tobytes()
    )


def test_each_context_has_separate_counters(documents):
    rows = EDGE_CASE_ROWS[:12] + [(0, generate_text(1, 2000))]
    orders = (1, 3, 4, 7)
    expected = Counter()
    for text in encode_with_end_marker(rows):
        padded = bytes(7) + text
        for pos in range(7, len(padded)):
            for high_nibble in (None, padded[pos] >> 4):
                expected.update(
                    (padded[pos - order : pos], high_nibble) for order in orders
                )
    actual = train_predictors(documents(rows), ContextMixer(orders)).toArrow()
    assert sorted(actual["n"].to_pylist()) == sorted(expected.values())


def test_unrelated_contexts_do_not_affect_score(documents):
    # Synthetic text of random letters. The noise has 400,000 contexts, none of which the scored text looks up.
    rng = random.Random(1)
    mixer = ContextMixer(orders=(5,))
    docs = documents([(1, "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=2000)))])
    noise = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=400_000))
    low_noise, high_noise = (
        score_documents(docs, documents([(2, text)]), mixer).first()
        for text in (noise[:5], noise)
    )
    assert high_noise["score"] == pytest.approx(low_noise["score"], rel=1e-9)


def test_non_broadcast_contexts_are_requested_once_per_text():
    train_text = b"the cat sat"
    texts = [
        b"the cat sat",
        b"the cat ran, the cat SAT",
        b"",
        generate_text(2, 300).encode(),
    ]

    def get_slots(text):
        padded = bytes(7) + text
        return {
            (padded[i - order : i], padded[i] >> 4)
            for i in range(7, len(padded))
            for order in MIXER.orders
        }

    expected = [
        len({context for context, _ in get_slots(text) - get_slots(train_text)})
        for text in texts
    ]
    costs, missing_keys, n_missing = MIXER.bits_or_missing(
        *flat(pa.array(texts)), train_slot_table([train_text])
    )
    assert n_missing.tolist() == expected and len(missing_keys) == sum(expected)
    assert np.isnan(costs).tolist() == [False, True, False, True]


@pytest.mark.parametrize("frequent_slots", [0, 5000, 10**6])
def test_scores_are_independent_of_broadcast_slot_count(documents, frequent_slots):
    rows = [*enumerate(text for _, text in EDGE_CASE_ROWS)]
    result_df = score_documents(
        documents(rows), documents(rows[1::2]), MIXER, frequent_slots=frequent_slots
    )
    expected = bits(
        encode_with_end_marker(rows),
        train_slot_table(encode_with_end_marker(rows[1::2])),
    ) * -math.log10(2)
    assert [
        row["score"] for row in result_df.orderBy("doc_id").collect()
    ] == pytest.approx(expected.tolist(), rel=1e-6)


@pytest.mark.parametrize("frequent_words", [5, 10**5])
def test_handles_edge_case_rows(documents, rows, frequent_words):
    result_df = score_documents(
        documents(rows), documents(rows[::2]), MIXER, frequent_words=frequent_words
    )
    assert_same_rows(result_df.select(*BASELINE_COLUMNS), baseline(rows, rows[::2]))
    assert all(
        -math.inf < row["score"] < 0 < row["bits_per_byte"] and row["a.b"] == "extra"
        for row in collect_rows(result_df)
    )


def test_untrained_model_scores_eight_bits_per_byte(documents):
    actual = (
        score_documents(documents([(1, "é b"), (2, None)]), documents([]), MIXER)
        .orderBy("doc_id")
        .collect()
    )
    assert [row["bits_per_byte"] for row in actual] == pytest.approx([8, 8])
    assert [row["score"] for row in actual] == pytest.approx(
        [5 * math.log10(1 / 256), math.log10(1 / 256)]
    )


def test_held_out_text_costs_fewer_bits_than_shuffled_text(documents, corpus):
    held_out = [text for _, text in corpus[900:] if len(text) > 500]
    shuffled = ["".join(random.Random(1).sample(text, len(text))) for text in held_out]
    rows = [(0, text) for text in held_out] + [(1, text) for text in shuffled]
    result_df = score_documents(documents(rows), documents(corpus[:900]))
    costs = dict(result_df.groupBy("doc_id").avg("bits_per_byte").collect())
    assert costs[0] < 2.8 and costs[1] > 5


def test_corpus_report(spark, corpus_dir, corpus):
    train_rows = [row for row in corpus if zlib.crc32(str(row[0]).encode()) % 10]
    actual = collect_rows(queries.language_model_scores(spark, corpus_dir))
    assert_same_rows(
        [{name: row[name] for name in BASELINE_COLUMNS} for row in actual],
        baseline(corpus, train_rows),
    )
    assert {row["doc_id"] for row in actual if not row["held_out"]} == {
        doc_id for doc_id, _ in train_rows
    }
    train_bpb, test_bpb = (
        mean(row["bits_per_byte"] for row in actual if row["held_out"] == flag)
        for flag in (False, True)
    )
    assert train_bpb < test_bpb < 3
