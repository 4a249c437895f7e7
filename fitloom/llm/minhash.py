"""One-permutation MinHash fingerprints for estimating the Jaccard similarity of two texts.

Each shingle is hashed once and assigned to a bin, which keeps its minimum hash (Li, Owen and Zhang, 2012). An empty
bin copies the first non-empty bin in its own probe sequence (optimal densification: Shrivastava, 2017).
Only the lowest bits of each bin are stored, and the estimate corrects for random collisions (Li and König, 2010).
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    conv,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from fitloom.llm.batches import apply_text_udf
from fitloom.llm.hashing import GOLDEN_GAMMA, mix64, shingle_hashes
from fitloom.llm.tables import as_column

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHash:
    """Settings for fingerprints of `bins` * `bits` bits. Fingerprints are comparable only if their settings match."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            1 <= self.bits <= 8
            and self.bins > 0
            and self.bins % 32 == 0
            and self.shingle_words > 0
        ):
            raise ValueError(
                "need 1 to 8 bits, a positive multiple of 32 bins and at least one word per shingle"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the packed fingerprint of a text. Null, empty and blank texts share one, distinct from all others."""
        return apply_text_udf(text, self._start, "binary")

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two fingerprints' shingle sets; null if either input is null."""
        hex_pair = array(
            struct(
                F.hex(as_column(left)).alias("a"), F.hex(as_column(right)).alias("b")
            )
        )
        n_differing = transform(hex_pair, self._differing_bins)[0]
        collision_prob = 2.0**-self.bits
        estimate = 1 - n_differing / (self.bins * (1 - collision_prob))
        return when(estimate < 0, 0.0).otherwise(estimate)

    def _differing_bins(self, hex_pair: Column) -> Column:
        """Count differing bins, 32 at a time, by ORing the XORs of the two fingerprints' bit planes."""

        def read_word(hex_digits: Column, plane: int, word_index: Column) -> Column:
            return conv(
                hex_digits.substr(plane * self.bins // 4 + 8 * word_index + 1, lit(8)),
                16,
                10,
            ).cast("bigint")

        def add_mismatches(acc: Column, word_index: Column) -> Column:
            plane_diffs = (
                read_word(hex_pair.a, plane, word_index).bitwiseXOR(
                    read_word(hex_pair.b, plane, word_index)
                )
                for plane in range(self.bits)
            )
            return acc + bit_count(reduce(lambda a, b: a.bitwiseOR(b), plane_diffs))

        return aggregate(
            sequence(lit(0), lit(self.bins // 32 - 1)), lit(0), add_mismatches
        )

    def _start(self) -> Callable[[pa.Array], pa.Array]:
        random_values = mix64(
            np.arange(1, self.bins**2 + 1, dtype=np.uint64) * GOLDEN_GAMMA
            + np.uint64(self.seed)
        )
        probes = random_values.reshape(self.bins, self.bins).argsort(axis=1)
        salts = mix64(random_values[: self.bins])
        plane_masks = (1 << np.arange(self.bits, dtype=np.uint8))[:, None]

        def compute_fingerprint(text: bytes) -> bytes:
            min_hashes = densify(
                bin_minima(
                    shingle_hashes(text, self.shingle_words, self.seed), self.bins
                ),
                probes,
            )
            # Salt each bin; otherwise, bins densified from the same hash would all collide together.
            return np.packbits(
                mix64(min_hashes ^ salts).astype(np.uint8) & plane_masks
            ).tobytes()

        return lambda texts: pa.array(
            map(compute_fingerprint, texts.to_pylist()), pa.binary()
        )


def bin_minima(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the minimum hash in each of `n_bins` equal ranges of the 64-bit hash space."""
    min_hashes = np.full(n_bins, _EMPTY_BIN, np.uint64)
    np.minimum.at(
        min_hashes, ((hashes >> 32) * np.uint64(n_bins) >> 32).astype(np.intp), hashes
    )
    return min_hashes


def densify(min_hashes: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Fill each empty bin with the value of the first non-empty bin in its row of `probes`."""
    is_filled = min_hashes != _EMPTY_BIN
    empty_bins = np.flatnonzero(~is_filled)
    densified = min_hashes.copy()
    densified[empty_bins] = min_hashes[
        probes[empty_bins, is_filled.take(probes[empty_bins]).argmax(axis=1)]
    ]
    return densified
