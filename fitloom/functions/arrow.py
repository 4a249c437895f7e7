"""Conversions between Arrow columns and the NumPy arrays used in Spark tasks."""

from collections.abc import Callable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def build_keyed_schema(df: DataFrame, keys: Sequence[str], columns: str) -> StructType:
    """Build a task's output schema from the `keys` fields of `df`, followed by the DDL-formatted `columns`."""
    return StructType([*(df.schema[key] for key in keys), *StructType.fromDDL(columns)])


def arrow_schema(columns: str | StructType) -> pa.Schema:
    """Convert a DDL string or StructType to the Arrow schema that Spark expects a task to return."""
    return to_arrow_schema(
        StructType.fromDDL(columns) if isinstance(columns, str) else columns
    )


def iter_key_groups(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, slice]]:
    """Iterate over (key values, row slice) pairs, one per run of consecutive rows with equal `keys`."""
    codes = [
        batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
        for key in keys
    ]
    starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
    key_values = zip(*(batch[key].take(starts).to_pylist() for key in keys))
    return zip(
        key_values, map(slice, starts.tolist(), [*starts[1:].tolist(), len(batch)])
    )


def group_indices_by_value(values: pa.Array) -> dict[object, np.ndarray]:
    """Map each distinct value, including null, to the indices where it occurs."""
    encoded = values.dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    return dict(
        zip(
            encoded.dictionary.to_pylist(),
            np.split(codes.argsort(kind="stable"), np.bincount(codes).cumsum()),
        )
    )


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix, one row per array. Null elements become NaN."""
    chunks = (
        list_array.chunks if isinstance(list_array, pa.ChunkedArray) else [list_array]
    )
    elements = np.concatenate(
        [chunk.flatten().to_numpy(zero_copy_only=False) for chunk in chunks]
    )
    return elements.reshape(len(list_array), len(list_array[0]))


def to_doubles(values: np.ndarray) -> pa.Array:
    """Convert `values` to an Arrow array of doubles, replacing NaN and infinities with null."""
    return pa.array(values, pa.float64(), mask=~np.isfinite(values))


def to_lists(elements: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `elements` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), elements
    )


def to_double_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list of doubles per row."""
    return to_lists(to_doubles(matrix.ravel()), np.full(len(matrix), matrix.shape[1]))


def tolerating_nan(function: Callable) -> Callable:
    """Suppress NumPy warnings in a task that expects NaN and infinities. Unlike `np.errstate`, this is picklable."""

    @wraps(function)
    def wrapper(*args):
        with np.errstate(all="ignore"):
            return function(*args)

    return wrapper
