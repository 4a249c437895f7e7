"""Vectorised BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), processing many trees level by level.

A node's children are keyed by their Hamming distance to it. Each tree is stored as two parallel arrays: the
fingerprints, root first, and their incoming *edges*, encoded as `parent * FAN_OUT + distance` (-1 for the root).
"""

from collections.abc import Iterator

import numpy as np

from fitloom.llm.batches import concat_ranges

FAN_OUT = 65
_VISITS_PER_BATCH = 2**16


def build_trees(fingerprints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one tree per offset range and return the edges. Equivalent to inserting the fingerprints in order."""
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    edges = np.full(len(fingerprints), -1, np.int32)
    pending = np.flatnonzero(np.arange(len(fingerprints)) != roots)
    parents = roots[pending]
    while len(pending):
        edge_keys = parents * FAN_OUT + hamming_distance(
            fingerprints[pending], fingerprints[parents]
        )
        unique_keys, first_indices, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_indices]
        edges[children] = unique_keys - roots[children] * FAN_OUT
        is_pending = children[inverse] != pending
        pending = pending[is_pending]
        parents = children[inverse][is_pending]
    return edges


def search(
    fingerprints: np.ndarray,
    edges: np.ndarray,
    offsets: np.ndarray,
    probes: np.ndarray,
    tree_ids: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (probe, fingerprint) pairs within Hamming distance `radius`.

    `tree_ids` selects the tree to search for each probe. At a node at distance d from the probe, the triangle
    inequality restricts the search to edges from d - radius to d + radius.
    """
    edge_keys = np.where(
        edges < 0, -1, edges + np.repeat(offsets[:-1], np.diff(offsets)) * FAN_OUT
    )
    children = np.argsort(edge_keys)
    edge_keys = edge_keys[children]
    stack = [(probes, offsets[tree_ids])]
    while stack:
        probe_batch, nodes = stack.pop()
        if len(probe_batch) > _VISITS_PER_BATCH:
            stack += zip(np.array_split(probe_batch, 2), np.array_split(nodes, 2))
        elif len(probe_batch):
            distances = hamming_distance(probe_batch, fingerprints[nodes])
            yield probe_batch[distances <= radius], fingerprints[
                nodes[distances <= radius]
            ]
            starts = np.searchsorted(
                edge_keys, nodes * FAN_OUT + np.maximum(distances - radius, 0)
            )
            n_edges = (
                np.searchsorted(
                    edge_keys,
                    nodes * FAN_OUT + np.minimum(distances + radius, FAN_OUT - 1),
                    "right",
                )
                - starts
            )
            stack.append(
                (
                    np.repeat(probe_batch, n_edges),
                    children[concat_ranges(starts, n_edges)],
                )
            )


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits in each pair of fingerprints."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
