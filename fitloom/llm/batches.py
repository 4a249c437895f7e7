"""Helpers for Arrow binary arrays within a task: batching by byte size and flat NumPy views."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from fitloom.llm.tables import to_utf8_bytes

BATCH_BYTES = 4 * 2**20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 15 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size to reduce JVM and Python memory usage, unless a limit is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)


def apply_text_udf(
    text: Column | str,
    factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply an Arrow function to the UTF-8 bytes of a text column, in batches of about `batch_bytes`.

    Each task calls `factory` once to create the function, which returns one value of SQL type `return_type` per row.
    """

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = factory()
        for batch in batches:
            for row_slice in slices_by_bytes(batch, batch_bytes):
                yield compute(batch[row_slice])

    return process_batches(to_utf8_bytes(text))


def slices_by_bytes(strings: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of at most `max_bytes` bytes. A string over the limit gets its own slice."""
    offsets, start = flat(strings)[1], 0
    while start < len(strings):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def flat(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes, and the offsets that delimit each string."""
    if len(strings) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = strings.buffers()
    is_large = strings.type in (pa.large_binary(), pa.large_string())
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large else np.int32,
        strings.offset + len(strings) + 1,
    )
    offsets = offsets[strings.offset :].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the values between consecutive offsets. This is the inverse of `flat`."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def concat_by_offsets(strings: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the strings between each pair of consecutive offsets."""
    data, byte_offsets = flat(strings)
    return to_binary_array(data, byte_offsets[offsets])


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous row in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return changed


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of each 8-byte sliding window as a little-endian uint64.

    `data` must be contiguous and at least seven bytes long.
    """
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
