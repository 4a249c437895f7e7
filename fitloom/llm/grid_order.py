"""Task-local epsilon grid order join (Böhm et al., 2001) of two sorted vector blocks.

Unit vectors with cosine similarity of at least t are at most sqrt(2 - 2t) apart, and projecting onto orthonormal axes
cannot increase that distance. An interval of the sorted sequence spans few grid cells on the leading axes, so its
bounding box is small. Interval pairs whose boxes are further apart than this bound are pruned; otherwise the longer
interval is split in half.
"""

import math
from collections.abc import Iterator

import numpy as np

TILE_ROWS = 512
_ROUNDING_TOLERANCE = 1e-9


def epsilon(threshold: float) -> float:
    """Return the grid cell size: the maximum distance between matching unit vectors, allowing for rounding error."""
    return math.sqrt(2 - 2 * (threshold - _ROUNDING_TOLERANCE))


def rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale each row by a power of two and return the scaled rows and their norms.

    The scaling is exact and prevents the squared norms from overflowing or underflowing.
    """
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled, np.linalg.norm(scaled, axis=1, keepdims=True)


class VectorBlock:
    """Consecutive vectors in grid order, with their coordinates on the leading axes."""

    def __init__(self, vectors: np.ndarray, coordinates: np.ndarray):
        self.vectors, self.norms = rescale_vectors(vectors)
        self.units = self.vectors / self.norms
        self.coordinates = np.ascontiguousarray(coordinates.T)

    def box(self, rows: range) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounding box of `rows` as the minimum and maximum coordinates on each axis."""
        coordinates = self.coordinates[:, rows.start : rows.stop]
        return coordinates.min(axis=1), coordinates.max(axis=1)


def join(
    left: VectorBlock, right: VectorBlock, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (`left` indices, `right` indices, mask) per tile, marking pairs with cosine similarity >= `threshold`.

    A self-join yields each pair of distinct rows once.
    """
    full_ranges = range(len(left.units)), range(len(right.units))
    for a, b in find_candidate_tile_pairs(
        left, right, *full_ranges, epsilon(threshold)
    ):
        is_candidate = (
            left.units[a.start : a.stop] @ right.units[b.start : b.stop].T
            >= threshold - _ROUNDING_TOLERANCE
        )
        if left is right and b.start < a.stop:
            is_candidate = np.triu(is_candidate, a.start - b.start + 1)
        if is_candidate.any():
            rows = np.flatnonzero(is_candidate.any(axis=1))
            columns = np.flatnonzero(is_candidate.any(axis=0))
            is_candidate = is_candidate[np.ix_(rows, columns)]
            rows = rows + a.start
            columns = columns + b.start
            similarities = (
                left.vectors[rows]
                @ right.vectors[columns].T
                / (left.norms[rows] * right.norms[columns].T)
            )
            yield rows, columns, is_candidate & (similarities >= threshold)


def find_candidate_tile_pairs(
    left: VectorBlock, right: VectorBlock, a: range, b: range, max_distance: float
) -> Iterator[tuple[range, range]]:
    """Yield the tile pairs in intervals `a` and `b` that may contain vectors at most `max_distance` apart."""
    if left is right and b.stop <= a.start:
        return
    (a_low, a_high), (b_low, b_high) = left.box(a), right.box(b)
    if (
        np.linalg.norm(np.maximum(np.maximum(a_low - b_high, b_low - a_high), 0))
        > max_distance
    ):
        return
    if max(len(a), len(b)) <= TILE_ROWS:
        yield a, b
    elif len(a) >= len(b):
        for half in (a[: len(a) // 2], a[len(a) // 2 :]):
            yield from find_candidate_tile_pairs(left, right, half, b, max_distance)
    else:
        for half in (b[: len(b) // 2], b[len(b) // 2 :]):
            yield from find_candidate_tile_pairs(left, right, a, half, max_distance)
