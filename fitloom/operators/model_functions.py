"""SQL functions that apply user-defined Python routines to stored models, pickled as in `routines`."""

import functools
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, udtf
from pyspark.sql.types import StructType

from fitloom.functions.arrow import arrow_schema, group_indices_by_value
from fitloom.functions.sql_text import column_list_sql, quoted
from fitloom.plans.lineage import checkpoint_with_metrics, get_broadcast_row_limit

MAX_BROADCAST_BYTES = 256 * 2**20
_MODEL_CACHE_SIZE = 1_024


def register_model_function(
    name: str,
    models: DataFrame,
    key: str,
    routine: Callable[..., np.ndarray],
    arguments: Mapping[str, str],
    return_type: str = "double",
) -> None:
    """Register a temporary SQL function `name(key, <arguments>)` that scores rows with the `model` for `key`.

    `arguments` maps names to SQL types. `routine(model, *arguments)` receives NumPy arrays holding all rows in a
    batch that share a model. The result is null if the key has no model or the routine returns NaN.

    Models are broadcast and unpickled once per task, so rows only need the key. If they exceed the broadcast row
    limit or `MAX_BROADCAST_BYTES`, they are joined to the rows instead. In that case, prefer `routines.score_rows`
    if the individual models are large.
    """
    spark = models.sparkSession
    result_type = arrow_schema(f"result {return_type}").field(0).type
    keyed_df = models.selectExpr(f"{quoted(key)} AS _key", "model AS _model").dropna()
    model_df, metrics = checkpoint_with_metrics(
        keyed_df, n_rows="count(*)", n_bytes="coalesce(sum(length(_model)), 0)"
    )
    is_small = (
        metrics["n_rows"] <= get_broadcast_row_limit(spark)
        and metrics["n_bytes"] <= MAX_BROADCAST_BYTES
    )
    broadcast_models = spark.sparkContext.broadcast(
        dict(model_df.collect()) if is_small else {}
    )

    def score_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        load_model = functools.lru_cache(_MODEL_CACHE_SIZE)(cloudpickle.loads)
        for keys, joined_models, *columns in batches:
            arrays, results = [
                column.to_numpy(zero_copy_only=False) for column in columns
            ], np.full(len(keys), None)
            for model_key, indices in group_indices_by_value(keys).items():
                if (
                    model_bytes := broadcast_models.value.get(model_key)
                    or joined_models[indices[0]].as_py()
                ):
                    results[indices] = routine(
                        load_model(model_bytes), *(array[indices] for array in arrays)
                    )
            yield pa.array(results, result_type, from_pandas=True)

    spark.udf.register(f"{name}_in_batches", arrow_udf(score_batches, return_type))
    model_df.createOrReplaceTempView(f"{name}_models")
    model_expr = (
        "binary(NULL)"
        if is_small
        else f"(SELECT first(_model) FROM {name}_models WHERE _key = _wanted)"
    )
    parameters = ", ".join(
        f"{quoted(argument)} {data_type}" for argument, data_type in arguments.items()
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(_wanted {dict(model_df.dtypes)['_key']}, {parameters}) "
        f"RETURNS {return_type} RETURN {name}_in_batches(_wanted, {model_expr}, {column_list_sql(arguments)})"
    )


def register_model_table_function(
    spark: SparkSession, name: str, routine: Callable[[Any], list[dict]], schema: str
) -> None:
    """Register a UDTF that expands a model into the rows returned by `routine`, which must match `schema`.

    Call it from SQL as `FROM models, LATERAL name(model)`. A null model produces no rows.
    """
    columns = StructType.fromDDL(schema).names

    class ModelUDTF:
        def eval(self, model: bytes | None) -> Iterator[tuple]:
            for row in routine(cloudpickle.loads(model)) if model else ():
                yield tuple(map(row.get, columns))

    spark.udtf.register(name, udtf(ModelUDTF, returnType=schema))
