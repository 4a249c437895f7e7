"""Burrows-Wheeler transforms (BWTs) of string collections, merged by interleave refinement.

Each symbol is a byte value plus one. Every string ends in a distinct terminator, stored as `END`, so matches never
cross string boundaries. The merge follows Holt and McMillan (2014). As in Egidi and Manzini (2017), the pass that
separates two adjacent rows gives their longest common prefix (LCP) length, and each pass visits only the blocks
split by the previous pass.
"""

from collections.abc import Sequence

import numpy as np

from fitloom.llm.batches import run_start_mask, lengths_to_offsets, concat_ranges

SYMBOL = np.dtype("<u2")
END = 0
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 63 // _SYMBOL_BITS


def transform(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the BWT of the strings delimited by `offsets`: the symbol preceding each suffix, in suffix order."""
    symbols = np.insert(data.astype(SYMBOL) + 1, offsets[1:], END)
    return symbols[_build_suffix_array(symbols) - 1]


class ShardedBWT:
    """The concatenated BWTs of several shards. A *row* is an index into the concatenation and represents one suffix."""

    def __init__(self, transforms: Sequence[np.ndarray]):
        self.symbols = np.concatenate(transforms)
        offsets = lengths_to_offsets([*map(len, transforms)])
        inverse_lf = np.concatenate(
            [
                np.argsort(shard, kind="stable") + start
                for shard, start in zip(transforms, offsets)
            ]
        )
        self._first_symbols = self.symbols[inverse_lf]
        self._longer = _invert_permutation(inverse_lf)

    def merge(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows of all shards sorted by their first `depth` symbols, and the LCP array capped at `depth`.

        Rows with the same prefix so far form a *block*. Each pass prepends the preceding symbol to each suffix
        (LF mapping), which extends the ordering from h symbols to h + 1 without comparing suffixes.
        """
        active_rows = np.argsort(self._first_symbols, kind="stable")
        position_by_row = _invert_permutation(active_rows).astype(np.int32)
        first_symbols = self._first_symbols[active_rows]
        lcp = np.where(
            run_start_mask(first_symbols) | (first_symbols == END), 0, depth
        ).astype(np.min_scalar_type(depth))
        block_ids = np.cumsum(lcp == 0, dtype=np.int32)
        for prefix_len in range(1, depth):
            prev_symbols = self.symbols.take(active_rows)
            symbol_order = prev_symbols.argsort(kind="stable")[
                np.count_nonzero(prev_symbols == END) :
            ]
            mapped_rows = self._longer.take(active_rows.take(symbol_order))
            block_ids = block_ids.take(symbol_order)
            # Reorder the mapped rows within the positions they already occupy.
            position_by_row[mapped_rows] = positions = np.sort(
                position_by_row.take(mapped_rows)
            )
            was_block_start = lcp.take(positions) < depth
            new_starts = np.flatnonzero(run_start_mask(block_ids) & ~was_block_start)
            if not len(new_starts):
                break
            lcp[positions.take(new_starts)] = prefix_len
            old_starts = np.flatnonzero(np.append(was_block_start, True))
            next_blocks = np.searchsorted(old_starts, new_starts)
            next_blocks = next_blocks[run_start_mask(next_blocks)]
            active_indices = concat_ranges(
                old_starts[next_blocks - 1],
                old_starts[next_blocks] - old_starts[next_blocks - 1],
            )
            active_rows = mapped_rows.take(active_indices)
            block_ids = block_ids.take(active_indices)
        return _invert_permutation(position_by_row.astype(np.int64)), lcp

    def locate(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's string id, numbered across all shards, and its suffix length."""
        string_ids, suffix_lengths = np.empty((2, len(self.symbols)), np.int64)
        rows = np.flatnonzero(self._first_symbols == END)
        active_ids, length = np.arange(len(rows)), 0
        while len(rows):
            string_ids[rows], suffix_lengths[rows] = active_ids, length
            has_prev_symbol = self.symbols[rows] != END
            rows = self._longer[rows[has_prev_symbol]]
            active_ids = active_ids[has_prev_symbol]
            length = length + 1
        return string_ids, suffix_lengths


def find_repeated_intervals(
    lcp: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of each maximal run of two or more merged rows sharing a prefix of length `depth`."""
    boundaries = np.flatnonzero(np.diff(lcp >= depth, append=False))
    return boundaries[::2], boundaries[1::2] - boundaries[::2] + 1


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes (Larsson and Sadakane, 2007)."""
    size = len(symbols)
    terminators = np.flatnonzero(symbols == END)
    tied_positions = np.arange(size)
    suffix_ends = np.repeat(terminators, np.diff(terminators, prepend=-1))
    keys = np.zeros(size, np.int64)
    for offset in range(_SYMBOLS_PER_KEY):
        keys = (
            keys << _SYMBOL_BITS
            | symbols[np.minimum(tied_positions + offset, suffix_ends)]
        )
    keys[terminators] = terminators - size
    suffix_array = tied_positions.copy()
    ranks = np.empty(size, np.int64)
    prefix_len = _SYMBOLS_PER_KEY
    while len(tied_positions):
        key_order = np.argsort(keys)
        suffix_array[tied_positions] = suffixes = suffix_array[tied_positions][
            key_order
        ]
        is_run_start = run_start_mask(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(tied_positions * is_run_start)
        remaining_ties = np.flatnonzero(
            ~(is_run_start & np.append(is_run_start[1:], True))
        )
        tied_positions = tied_positions[remaining_ties]
        suffixes = suffixes[remaining_ties]
        keys = (
            ranks[suffixes] * size
            + ranks[np.minimum(suffixes + prefix_len, suffix_ends[suffixes])]
        )
        prefix_len *= 2
    return suffix_array


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse
