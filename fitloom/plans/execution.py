"""Helpers for tuning parallelism and avoiding repeated evaluation."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.sql_text import quoted, explode_rows_sql
from fitloom.sources.files import get_file_size

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SMALL_FILE_BYTES = 32 * 2**20


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting for the actions run inside the block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count for a shuffle stage. Local mode ignores Spark's cluster-sized default of 200."""
    num_partitions = (
        spark.conf.get(SHUFFLE_PARTITIONS_SETTING, "1")
        if is_local_mode(spark)
        else spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
    )
    return max(int(num_partitions), spark.sparkContext.defaultParallelism)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input read from a few small files, so that expensive per-row work uses all cores.

    Larger inputs already have enough parallelism and are not shuffled.
    """
    spark = df.sparkSession
    files = [] if df.isStreaming else df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if 0 < len(files) < num_cores and all(
        get_file_size(spark, file) < _SMALL_FILE_BYTES for file in files
    ):
        return df.repartition(num_cores)
    return df


def evaluate_once(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns, evaluating each expensive expression only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it. It does not inline
    through a generator, so the expressions are wrapped in one that yields exactly one row. Filters on other
    columns are still pushed down to the scan.
    """
    passthrough_cols = [quoted(name) for name in df.columns if name not in expressions]
    output_cols = dict.fromkeys([*df.columns, *expressions])
    return df.selectExpr(*passthrough_cols, explode_rows_sql([expressions])).selectExpr(
        *map(quoted, output_cols)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
