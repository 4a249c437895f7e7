"""Tests for one-permutation MinHash against exact Jaccard similarities."""

import numpy as np
import pytest

from fitloom.llm.minhash import MinHash, bin_minima, densify
from tests.llm.samples import generate_text
from tests.support.tables import collect_rows


def jaccard(text_a, text_b):
    a, b = (
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for words in (text_a.split(), text_b.split())
    )
    return len(a & b) / len(a | b)


def estimates(table, minhash, pairs):
    pairs_df = table(
        "n int, a string, b string", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    similarity = minhash.similarity(minhash.fingerprint("a"), minhash.fingerprint("b"))
    return np.array(
        [row[1] for row in sorted(pairs_df.select("n", similarity).collect())]
    )


@pytest.mark.parametrize(
    ("bits", "n_words"), [(1, 1_000), (4, 1_000), (4, 30), (8, 30)]
)
def test_estimates_are_unbiased_for_long_and_sparse_texts(table, bits, n_words):
    pairs = []
    for seed in range(200):
        words = generate_text(seed, n_words).split()
        n_shared = n_words * (4 + seed % 6) // 10
        pairs.append(
            (
                " ".join(words),
                " ".join(
                    words[:n_shared]
                    + generate_text(1_000 + seed, n_words - n_shared).split()
                ),
            )
        )
    errors = estimates(table, MinHash(bits=bits), pairs) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.012 and errors.std() < (0.07 if bits == 1 else 0.04)


def test_unrelated_texts_have_low_similarity_even_with_at_most_one_shingle(table):
    pairs = [(f"word{n}", f"other{n}") for n in range(200)] + [
        (None, "word"),
        (generate_text(1, 500), generate_text(2, 500)),
    ]
    assert estimates(table, MinHash(), pairs).max() < 0.1


def test_normalises_case_whitespace_and_null_text(table):
    pairs = [(None, ""), ("", " \n"), ("A b  C\nd e f", "a b c d e f")]
    assert estimates(table, MinHash(), pairs).tolist() == [1.0] * 3


def test_equal_texts_get_equal_packed_fingerprints(documents, rows):
    actual = collect_rows(
        documents(rows).select(
            "text", MinHash(bins=64, bits=2).fingerprint("text").alias("packed")
        )
    )
    assert len(actual) == len(rows) and all(len(row["packed"]) == 16 for row in actual)
    assert len({(row["text"], row["packed"]) for row in actual}) == len(
        {text for _, text in rows}
    )


def test_similarity_to_a_null_fingerprint_is_null(table):
    fingerprints = table("a binary, b binary", [(bytes(128), None)])
    assert fingerprints.select(MinHash().similarity("a", "b")).first()[0] is None


def test_densify_fills_empty_bins_using_per_bin_probe_order():
    minima = bin_minima(np.array([9, 5, 3 * 2**62], np.uint64), 4)
    probes = np.array([[3, 0, 1, 2], [2, 3, 0, 1], [1, 2, 0, 3], [0, 1, 2, 3]])
    assert densify(minima, probes).tolist() == [5, 3 * 2**62, 5, 3 * 2**62]


def test_rejects_invalid_bin_count():
    with pytest.raises(ValueError):
        MinHash(bins=100)
