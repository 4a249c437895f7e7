"""User-defined aggregations that depend on row order within a group."""

import itertools
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from fitloom.functions.arrow import arrow_schema, build_keyed_schema, iter_key_groups
from fitloom.operators.placement import sort_globally

_GROUPS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Fold:
    """Definition of an order-dependent aggregation.

    `start()` creates the initial state, `step(state, row)` returns the next state, and `finish(state)` returns
    the output values matching `schema`.

    The optional `merge(earlier, later)` combines the states of two consecutive ranges of rows.
    The optional `step_many(state, rows)` is a vectorised `step` that takes a named tuple of NumPy arrays.
    """

    start: Callable[[], Any]
    step: Callable[[Any, tuple], Any]
    finish: Callable[[Any], tuple]
    schema: str
    merge: Callable[[Any, Any], Any] | None = None
    step_many: Callable[[Any, tuple], Any] | None = None


def fold_by_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], fold: Fold
) -> DataFrame:
    """Fold each group's rows, sorted by `order_by`, into one output row.

    Rows are passed as named tuples of the columns other than `by`. Spark sorts the rows and streams them through
    the fold, so no group is ever held in memory. With `merge`, a large group is split into ranges that are folded
    in parallel; without it, each group is processed sequentially.
    """
    if not by:
        raise ValueError(
            "a fold needs a group key; add a constant column to fold a whole table"
        )
    reader = partial(
        _iter_keyed_arrays if fold.step_many else _iter_keyed_rows,
        columns=df.drop(*by).columns,
    )

    def fold_rows(rows: Iterable[tuple]) -> Any:
        return reduce(fold.step_many or fold.step, rows, fold.start())

    if fold.merge is None:
        sorted_df = df.repartition(*by).sortWithinPartitions(*by, *order_by)
        return _reduce_runs(
            sorted_df,
            by,
            reader,
            lambda rows: fold.finish(fold_rows(rows)),
            fold.schema,
        )

    def merge_states(state_rows: Iterable[tuple]) -> tuple:
        return fold.finish(
            reduce(fold.merge, (cloudpickle.loads(row.state) for row in state_rows))
        )

    ranges_df = sort_globally(df, [*by, *order_by])
    states_df = _reduce_runs(
        ranges_df,
        by,
        reader,
        lambda rows: (cloudpickle.dumps(fold_rows(rows)),),
        "state binary",
    )
    sorted_df = (
        states_df.withColumn("_run", spark_partition_id())
        .repartition(*by)
        .sortWithinPartitions(*by, "_run")
    )
    return _reduce_runs(
        sorted_df,
        by,
        partial(_iter_keyed_rows, columns=["state"]),
        merge_states,
        fold.schema,
    )


def _reduce_runs(
    df: DataFrame,
    by: Sequence[str],
    reader: Callable,
    reducer: Callable[[Iterable[tuple]], tuple],
    schema: str,
) -> DataFrame:
    """Reduce each run of consecutive rows with equal keys in a partition to one row."""
    output_schema = build_keyed_schema(df, by, schema)
    batch_schema = arrow_schema(output_schema)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = itertools.groupby(reader(batches, by), itemgetter(0))
        reduced = ((*key, *reducer(map(itemgetter(1), run))) for key, run in runs)
        while rows := list(itertools.islice(reduced, _GROUPS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=batch_schema
            )

    return df.mapInArrow(reduce_partition, output_schema)


def _iter_keyed_rows(
    batches: Iterator[pa.RecordBatch], by: Sequence[str], columns: Sequence[str]
) -> Iterator[tuple]:
    """Yield `(key, row)` pairs, where each row is a named tuple of `columns`."""
    make_row = namedtuple("Row", columns, rename=True)
    for batch in batches:
        keys = zip(*(_values(batch[key]) for key in by))
        yield from zip(keys, map(make_row, *(_values(batch[name]) for name in columns)))


def _iter_keyed_arrays(
    batches: Iterator[pa.RecordBatch], by: Sequence[str], columns: Sequence[str]
) -> Iterator[tuple]:
    """Yield `(key, arrays)` pairs for consecutive rows that share a key. Numeric nulls become NaN."""
    make_rows = namedtuple("Rows", columns, rename=True)
    for batch in batches:
        arrays = [batch[name].to_numpy(zero_copy_only=False) for name in columns]
        for key, row_slice in iter_key_groups(batch, by):
            yield key, make_rows(*(array[row_slice] for array in arrays))


def _values(column: pa.Array) -> list:
    """Convert a column to a Python list, using NumPy for numeric types to avoid an Arrow scalar per value."""
    is_numeric = pa.types.is_integer(column.type) or pa.types.is_floating(column.type)
    if not is_numeric:
        return column.to_pylist()
    values = column.fill_null(0).to_numpy().astype(object)
    values[column.is_null().to_numpy(zero_copy_only=False)] = None
    return values.tolist()
