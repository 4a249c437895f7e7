"""Text chunking at guaranteed token boundaries, with a per-task cache to avoid re-tokenizing repeated chunks."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from fitloom.llm.batches import to_binary_array, flat, slices_by_bytes

CACHED_CHUNKS = 600_000
MAX_CACHE_BYTES = 16 * 2**20
COMPUTE_BATCH_BYTES = 128 * 2**10

# Final UTF-8 bytes of control characters and of all current or former Unicode whitespace characters.
_WHITESPACE_END_BYTE_MASK = np.isin(
    np.arange(256),
    [*range(0x21), *range(0x80, 0x8B), 0x8E, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF],
)


def cut_at_word_ends(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word ends and return the chunks with the offsets that delimit each text's chunks.

    A chunk ends where a space or line feed follows a character that is guaranteed not to be whitespace. Whitespace
    runs are therefore never split and stay attached to the next word.
    """
    data, offsets = flat(texts)
    space_positions = 1 + np.flatnonzero(
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    lead_bytes = data[np.maximum(space_positions - 2, 0)]
    after_two_byte_char = (lead_bytes > 0xC2) & (lead_bytes < 0xE0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        space_positions[
            ~_WHITESPACE_END_BYTE_MASK[data[space_positions - 1]] | after_two_byte_char
        ]
    ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class ChunkCache:
    """Bounded cache of `compute` results for the first distinct chunks seen, which tend to include the frequent ones.

    Cache misses are passed to `compute` in batches of similar byte size, so its memory usage does not depend on
    text length.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._known = pa.array([], pa.binary())
        self._results = compute(self._known)

    def __call__(self, chunks: pa.Array) -> pa.Array:
        n_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, chunks]).dictionary_encode()
        cache_misses = dict_encoded.dictionary[n_cached:]
        new_results = (
            self._compute(cache_misses[row_slice])
            for row_slice in slices_by_bytes(cache_misses, COMPUTE_BATCH_BYTES)
        )
        results = pa.concat_arrays([self._results, *new_results])
        n_retained = min(
            CACHED_CHUNKS,
            int(
                np.searchsorted(
                    flat(dict_encoded.dictionary)[1], MAX_CACHE_BYTES, "right"
                )
            )
            - 1,
        )
        self._known, self._results = (
            dict_encoded.dictionary[:n_retained],
            results[:n_retained],
        )
        return results.take(dict_encoded.indices[n_cached:])
