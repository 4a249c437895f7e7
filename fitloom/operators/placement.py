"""Partitioning and sorting of rows, which also determine the file layout of a saved table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id

from fitloom.plans.execution import get_parallelism

# Spark pads partition numbers in file names to five digits; beyond that, names no longer sort in partition order.
_MAX_ORDERED_FILES = 100_000


def cluster_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Cluster rows by key so that queries filtering on a key can skip unrelated files.

    A key with too many rows for one file is split across several instead of overloading one task.
    """
    return df.hint("rebalance", *keys).sortWithinPartitions(*keys)


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Rebalance rows into partitions of similar size, regardless of key."""
    return df.hint("rebalance")


def sort_globally(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort rows across all partitions.

    The source partition ID is the tiebreaker, so heavily duplicated sort keys are spread over several tasks and
    partition assignment stays deterministic when a task is retried.
    """
    range_keys = [*order_by, "_tie"]
    salted_df = df.withColumn("_tie", spark_partition_id())
    if get_parallelism(df.sparkSession) > _MAX_ORDERED_FILES:
        partitioned_df = salted_df.repartitionByRange(_MAX_ORDERED_FILES, *range_keys)
    else:
        partitioned_df = salted_df.repartitionByRange(*range_keys)
    return partitioned_df.drop("_tie").sortWithinPartitions(*order_by)
