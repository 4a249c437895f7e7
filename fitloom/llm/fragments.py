"""Split texts into overlapping fragments so that identical substrings can be shuffled to the same task.

The *anchor* of a byte window is its minimizer (Roberts et al., 2004): the minimum hash of the shorter substrings in it,
which depends only on the window's contents. Consecutive windows that share an anchor form one *fragment*.
"""

from typing import NamedTuple

import numpy as np

from fitloom.llm.batches import run_start_mask, sliding_uint64_view, concat_ranges
from fitloom.llm.hashing import GOLDEN_GAMMA

MIN_WIDTH = 8
MAX_WIDTH = 2**20
_WINDOWS_PER_BATCH = 2**14
_POSITION_MASK = np.uint64(2**24 - 1)


class Fragments(NamedTuple):
    """Parallel arrays of each fragment's text index, index within that text, byte range in the batch, and anchor."""

    text_no: np.ndarray
    number: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray

    def take(self, selection: np.ndarray) -> "Fragments":
        """Return the fragments selected by an index array or boolean mask."""
        return Fragments(*(values[selection] for values in self))


def split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> Fragments:
    """Split the texts delimited by `offsets` so that each `width`-byte window of a text is in exactly one fragment."""
    starts, anchors = _find_anchor_runs(data, width)
    first_window = offsets[:-1]
    window_end = offsets[1:] - width + 1
    first_run = np.searchsorted(starts, first_window, "right") - 1
    n_runs = np.where(
        first_window < window_end, np.searchsorted(starts, window_end) - first_run, 0
    )
    run_ids = concat_ranges(first_run, n_runs)
    text_ids = np.repeat(np.arange(len(n_runs)), n_runs)
    return Fragments(
        text_ids,
        run_ids - first_run[text_ids],
        np.maximum(starts[run_ids], first_window[text_ids]),
        np.minimum(np.append(starts, len(data))[run_ids + 1], window_end[text_ids])
        + width
        - 1,
        anchors[run_ids].view(np.int64),
    )


def _find_anchor_runs(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each run of consecutive windows that share an anchor position."""
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for batch_start in range(0, len(data) - width + 1, _WINDOWS_PER_BATCH):
        overlap = min(batch_start, 1)
        hashes, hashed_bytes = _rolling_hashes(
            data[batch_start - overlap : batch_start + _WINDOWS_PER_BATCH + width - 1],
            width // 3,
        )
        indexed_hashes = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minima = _sliding_minima(indexed_hashes, width - hashed_bytes + 1)
        run_starts = np.flatnonzero(run_start_mask(minima))[overlap:]
        starts.append(run_starts + batch_start - overlap)
        anchors.append(hashes[minima[run_starts] & _POSITION_MASK])
    return np.concatenate(starts), np.concatenate(anchors)


def _rolling_hashes(data: np.ndarray, max_bytes: int) -> tuple[np.ndarray, int]:
    """Return the rolling hash at each offset and its window size: 8 bytes, doubled while it fits in `max_bytes`."""
    hashes = sliding_uint64_view(data) * GOLDEN_GAMMA
    n_bytes = MIN_WIDTH
    while 2 * n_bytes <= max_bytes:
        hashes = (hashes ^ hashes >> 32)[:-n_bytes] * GOLDEN_GAMMA + hashes[n_bytes:]
        n_bytes = 2 * n_bytes
    return hashes, n_bytes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while shift := min(current_width, width - current_width):
        values = np.minimum(values[:-shift], values[shift:])
        current_width = current_width + shift
    return values
