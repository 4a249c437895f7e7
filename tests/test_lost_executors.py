"""Tests that job results are unchanged when executors repeatedly lose all shuffle output and cached blocks."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from fitloom.jobs.auctions import bad_buys, preparation
from fitloom.jobs.census import reports, wage_models
from tests.support.tables import assert_same_rows, collect_rows


def simulate_executor_loss(spark) -> None:
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "job",
    [
        preparation.packed_matrices,
        bad_buys.tree_nodes,
        reports.summary,
        wage_models.professional_odds_by_state,
    ],
)
def test_results_are_unchanged_after_repeated_executor_loss(
    spark, open_data_set, many_partitions, monkeypatch, job
):
    def with_executor_loss(action):
        def wrapper(*args):
            result = action(*args)
            simulate_executor_loss(spark)
            return result

        return wrapper

    data_dir = open_data_set("sf0.01").dir
    expected_rows = collect_rows(job(spark, data_dir))
    for name in ("checkpoint", "toArrow"):
        monkeypatch.setattr(
            DataFrame, name, with_executor_loss(getattr(DataFrame, name))
        )
    result = job(spark, data_dir)
    for _ in range(2):
        assert_same_rows(result, expected_rows)
