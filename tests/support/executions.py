"""Capture Spark execution metrics for a block of code, including actions a job runs eagerly before returning."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ExecutionStats:
    """Concatenated physical plans, Spark job count and shuffle write bytes for the recorded queries."""

    plans: str = ""
    n_jobs: int = 0
    shuffled_bytes: int = 0


@contextmanager
def recorded(spark: SparkSession) -> Iterator[ExecutionStats]:
    """Record the queries run inside the block. The yielded stats are populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def run_marker_query() -> int:
        spark.sql("SELECT 1").collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    def get_shuffle_write_bytes() -> int:
        return (
            spark.sparkContext._jsc.sc()
            .statusStore()
            .executorSummary("driver")
            .totalShuffleWrite()
        )

    stats = ExecutionStats()
    start_id = run_marker_query()
    start_shuffle_bytes = get_shuffle_write_bytes()
    yield stats
    for execution in (
        status_store.execution(exec_id).get()
        for exec_id in range(start_id + 1, run_marker_query())
    ):
        stats.plans += execution.physicalPlanDescription()
        stats.n_jobs += execution.jobs().size()
    stats.shuffled_bytes = get_shuffle_write_bytes() - start_shuffle_bytes
