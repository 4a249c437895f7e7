"""Apply user-defined Python routines to each group to fit models, score rows or generate rows.

The execution strategy depends on the type of routine, and results never depend on group size:

* A *whole-group* routine receives all rows of a group as one pandas DataFrame, so the group must fit in one task.
* A fit with a `merge` function runs on the existing partitions, and only the partial models are shuffled.
* A *row-wise* scorer receives arbitrary chunks of a group, so a large group is spread across many tasks.

Models are pickled. Unpickling can execute arbitrary code, so only use model tables that you trust.
"""

import itertools
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import itemgetter
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from fitloom.functions.arrow import arrow_schema, build_keyed_schema, iter_key_groups
from fitloom.functions.sql_text import column_list_sql
from fitloom.operators.joins import find_large_groups, lookup_join
from fitloom.plans.execution import get_parallelism
from fitloom.plans.lineage import materialise_small_result

CHUNK_ROWS = 125_000
_MODEL_SCHEMA = "model binary"

Scorer = Callable[[Any, pd.DataFrame], pd.DataFrame | dict]


def apply_by_group(
    df: DataFrame,
    by: Sequence[str],
    routine: Callable[[pd.DataFrame], pd.DataFrame | dict],
    schema: str,
) -> DataFrame:
    """Apply `routine` to each whole group and prepend the group keys to its output.

    The routine must return a pandas DataFrame or a dict of columns matching `schema`.
    """
    result_schema = arrow_schema(schema)

    def apply_routine(group: pa.Table) -> pa.Table:
        return _prepend_group_keys(
            group, by, routine(group.to_pandas(use_threads=False)), result_schema
        )

    # Pin the partition count: adaptive query execution would coalesce by data size, but this work is CPU-bound.
    grouped = df.repartition(get_parallelism(df.sparkSession), *by).groupBy(*by)
    return grouped.applyInArrow(apply_routine, build_keyed_schema(df, by, schema))


def fit_by_group(
    df: DataFrame,
    by: Sequence[str],
    routine: Callable[[pd.DataFrame], Any],
    merge: Callable[[Any, Any], Any] | None = None,
) -> DataFrame:
    """Fit one model per group, pickling the result of `routine` into the binary column `model`.

    `merge(a, b)` combines two partial models and must be commutative. If provided, no group is held in memory.
    """
    if merge is None:
        return apply_by_group(
            df,
            by,
            lambda group: {"model": [cloudpickle.dumps(routine(group))]},
            _MODEL_SCHEMA,
        )
    schema = build_keyed_schema(df, by, _MODEL_SCHEMA)
    batch_schema = arrow_schema(schema)

    def merge_models(
        input_df: DataFrame, to_model: Callable[[pa.RecordBatch], Any]
    ) -> DataFrame:
        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            models = (
                (key, to_model(batch[rows]))
                for batch in batches
                for key, rows in iter_key_groups(batch, by)
            )
            for key, group_models in itertools.groupby(models, itemgetter(0)):
                model_bytes = cloudpickle.dumps(
                    reduce(merge, map(itemgetter(1), group_models))
                )
                yield pa.record_batch(
                    [[value] for value in (*key, model_bytes)], schema=batch_schema
                )

        return input_df.sortWithinPartitions(*by).mapInArrow(merge_partition, schema)

    partial_models = merge_models(
        df, lambda rows: routine(rows.to_pandas(use_threads=False))
    ).repartition(*by)
    return merge_models(
        partial_models,
        lambda rows: reduce(merge, map(cloudpickle.loads, rows["model"].to_pylist())),
    )


def serialise_models(fitted: DataFrame, by: Sequence[str]) -> DataFrame:
    """Serialise models fitted with DataFrame operations, pickling each row's non-key columns as a dict in `model`."""

    def pickle_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        pickled = [
            cloudpickle.dumps(row) for row in batch.drop_columns(list(by)).to_pylist()
        ]
        return batch.select(by).append_column("model", pa.array(pickled, pa.binary()))

    return fitted.mapInArrow(
        lambda batches: map(pickle_rows, batches),
        build_keyed_schema(fitted, by, _MODEL_SCHEMA),
    )


def describe_models(
    models: DataFrame, routine: Callable[[Any], list[dict]], schema: str
) -> DataFrame:
    """Expand each `model` into the rows returned by `routine`, which must match `schema`."""
    result_schema = arrow_schema(schema)
    keys = [name for name in models.columns if name != "model"]

    def describe_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows_per_model = [
            routine(cloudpickle.loads(model)) for model in batch["model"].to_pylist()
        ]
        result_batch = pa.RecordBatch.from_pylist(
            [row for rows in rows_per_model for row in rows], result_schema
        )
        key_batch = batch.select(keys).take(
            np.repeat(np.arange(len(batch)), [len(rows) for rows in rows_per_model])
        )
        return pa.record_batch(
            [*key_batch.columns, *result_batch.columns], [*keys, *result_schema.names]
        )

    return models.mapInArrow(
        lambda batches: map(describe_batch, batches),
        build_keyed_schema(models, keys, schema),
    )


def score_by_group(
    df: DataFrame, models: DataFrame, by: Sequence[str], routine: Scorer, schema: str
) -> DataFrame:
    """Score each whole group with `routine(model, rows)`. Groups without a model are dropped."""
    chunked_df, models = (
        side.withColumn("_piece", lit(0)) for side in (df, models.select(*by, "model"))
    )
    return _score_chunks(chunked_df, models, by, routine, schema)


def score_rows(
    df: DataFrame,
    models: DataFrame,
    by: Sequence[str],
    routine: Scorer,
    schema: str,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Score like `score_by_group` with a row-wise routine, in chunks of up to roughly `chunk_rows` rows.

    Rows are assigned to chunks by hashing their values, and each model is replicated per chunk rather than per row.
    """
    large_groups = materialise_small_result(
        find_large_groups(df, by, chunk_rows, "_rows")
    )
    n_chunks = f"int(ceil(coalesce(_rows, 1) / {chunk_rows}))"
    chunk_id = f"if(_rows IS NULL, 0, pmod(hash(string(struct({column_list_sql(df.columns)}))), {n_chunks}))"
    chunked_df = lookup_join(df, large_groups, by, "left").withColumn(
        "_piece", expr(chunk_id)
    )
    replicated_models = lookup_join(
        models.select(*by, "model"), large_groups, by, "left"
    )
    replicated_models = replicated_models.withColumn(
        "_piece", expr(f"explode(sequence(0, {n_chunks} - 1))")
    )
    return _score_chunks(
        chunked_df.drop("_rows"), replicated_models.drop("_rows"), by, routine, schema
    )


def _score_chunks(
    df: DataFrame, models: DataFrame, by: Sequence[str], routine: Scorer, schema: str
) -> DataFrame:
    result_schema = arrow_schema(schema)
    n_partitions = get_parallelism(df.sparkSession)

    def score_chunk(chunk: pa.Table, model_table: pa.Table) -> pa.Table:
        if not len(chunk) or not len(model_table):
            return _prepend_group_keys(
                chunk, by, {name: [] for name in result_schema.names}, result_schema
            )
        model = cloudpickle.loads(model_table["model"][0].as_py())
        input_rows = chunk.drop_columns("_piece")
        return _prepend_group_keys(
            chunk,
            by,
            routine(model, input_rows.to_pandas(use_threads=False)),
            result_schema,
        )

    left, right = (
        side.repartition(n_partitions, *by, "_piece").groupBy(*by, "_piece")
        for side in (df, models)
    )
    return left.cogroup(right).applyInArrow(
        score_chunk, build_keyed_schema(df, by, schema)
    )


def _prepend_group_keys(
    group: pa.Table, by: Sequence[str], result: pd.DataFrame | dict, schema: pa.Schema
) -> pa.Table:
    columns = [
        pa.array(result[field.name], field.type, from_pandas=True) for field in schema
    ]
    keys = group.select(by).take(np.zeros(len(columns[0]), int))
    return pa.table([*keys.columns, *columns], [*by, *schema.names])
