"""Minimal perfect hashing of a fixed set of byte strings using hash-and-displace (Belazzougui et al., 2009)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from fitloom.llm.batches import lengths_to_offsets
from fitloom.llm.hashing import GOLDEN_GAMMA, mix64

_TRIALS_PER_BATCH = 32


class PerfectHash(NamedTuple):
    """Maps n distinct keys to slots 0 to n - 1, so a lookup takes two table reads and one comparison.

    Each key is hashed to a bucket. A multi-key bucket stores a displacement that maps all of its keys to
    free slots; a single-key bucket stores its slot directly, encoded as a negative number.
    """

    displacements: np.ndarray
    key_in_slot: pa.Array
    position_in_slot: np.ndarray

    @classmethod
    def of(cls, keys: Sequence[bytes]) -> "PerfectHash":
        """Build the lookup tables, placing the largest buckets first while most slots are still free."""
        hashes, n_keys = _hash_strings(keys), len(keys)
        if not n_keys or len(np.unique(hashes)) < n_keys:
            raise ValueError(
                "a perfect hash needs at least one key, and keys with distinct hashes"
            )
        buckets = (hashes % n_keys).astype(np.intp)
        bucket_sizes = np.bincount(buckets, minlength=n_keys)
        bucketed_hashes = hashes[np.argsort(buckets)]
        offsets = lengths_to_offsets(bucket_sizes)
        displacements = np.zeros(n_keys, np.int64)
        is_free = np.ones(n_keys, bool)
        for bucket in np.argsort(-bucket_sizes, kind="stable")[
            : np.count_nonzero(bucket_sizes > 1)
        ]:
            displacements[bucket] = _assign_slots(
                bucketed_hashes[offsets[bucket] : offsets[bucket + 1]], is_free
            )
        displacements[bucket_sizes == 1] = ~np.flatnonzero(is_free)
        positions = np.argsort(_slots(hashes, displacements))
        return cls(
            displacements, pa.array(keys, pa.binary()).take(positions), positions
        )

    def find(self, strings: Sequence[bytes]) -> np.ndarray:
        """Return each string's index in the original key sequence, or -1 if it is not a key."""
        slots = _slots(_hash_strings(strings), self.displacements)
        is_key = pc.equal(self.key_in_slot.take(slots), pa.array(strings, pa.binary()))
        return np.where(np.asarray(is_key), self.position_in_slot[slots], -1)


def _hash_strings(strings: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64, len(strings))


def _slots(hashes: np.ndarray, displacements: np.ndarray) -> np.ndarray:
    entries = displacements[hashes % len(displacements)]
    return np.where(
        entries < 0, ~entries, _displace(hashes, entries, len(displacements))
    )


def _displace(
    hashes: np.ndarray, displacements: np.ndarray, n_slots: int
) -> np.ndarray:
    return (
        mix64(hashes + displacements.astype(np.uint64) * GOLDEN_GAMMA) % n_slots
    ).astype(np.intp)


def _assign_slots(hashes: np.ndarray, is_free: np.ndarray) -> int:
    """Return the smallest displacement that maps the hashes to distinct free slots, and mark those slots as used."""
    candidates = np.arange(_TRIALS_PER_BATCH)
    while True:
        slots = np.sort(_displace(hashes, candidates[:, None], len(is_free)), axis=1)
        is_valid = is_free[slots].all(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(
            axis=1
        )
        if is_valid.any():
            is_free[slots[is_valid.argmax()]] = False
            return candidates[is_valid.argmax()]
        candidates += _TRIALS_PER_BATCH
