"""Hash functions for word shingles and integers."""

from itertools import repeat

import numpy as np
from xxhash import xxh64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def shingle_hashes(text: bytes, width: int, seed: int) -> np.ndarray:
    """Return the XXH64 hash of each `width`-word shingle, including duplicates.

    Words are split on ASCII whitespace, lowercased (A-Z only) and joined with spaces. A text with fewer than `width`
    words produces one shingle, and a text with no words produces none.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[shift:] for shift in range(min(width, len(words)))))
    )
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), np.uint64)
