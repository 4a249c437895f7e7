"""Tests for evaluation helpers and query plan properties that affect performance at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from fitloom.jobs.abalone.tables import RINGS_SPEC, SAMPLES
from fitloom.jobs.auctions import bad_buys
from fitloom.jobs.cars import fuel_economy
from fitloom.jobs.census import reports
from fitloom.jobs.patients import preparation, stored_models
from fitloom.models.least_squares import fit_least_squares
from fitloom.plans.execution import evaluate_once, run_concurrently
from fitloom.plans.lineage import (
    LOOKUP_ROWS_SETTING,
    cached,
    materialise_small_result,
    get_checkpoint_dir,
)
from tests.support.executions import recorded
from tests.support.tables import assert_same_rows, get_physical_plan


def make_fake_cluster_session(settings: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_cluster_session({}))


def test_only_results_within_row_limit_become_local_relations(spark, configure):
    configure(LOOKUP_ROWS_SETTING, 10)
    assert materialise_small_result(spark.range(10)).isLocal()
    over_limit_df = materialise_small_result(spark.range(11))
    assert not over_limit_df.isLocal()
    assert_same_rows(over_limit_df, spark.range(11))


def test_repeated_materialisation_evaluates_large_result_once(spark, configure):
    configure(LOOKUP_ROWS_SETTING, 10)
    with recorded(spark) as metrics:
        materialise_small_result(materialise_small_result(spark.range(11)))
    assert metrics.n_jobs == 1


@pytest.mark.parametrize(
    "value", ["text", "array(struct(array(text)))", "map(1, binary(text))"]
)
def test_size_of_wide_rows_is_checked_before_collecting(spark, monkeypatch, value):
    monkeypatch.setattr(DataFrame, "toArrow", None)
    assert not materialise_small_result(
        spark.range(40).selectExpr("repeat('x', 1000000) AS text").selectExpr(value)
    ).isLocal()


@pytest.mark.parametrize("by", [[], ["region_no"]])
def test_least_squares_fit_runs_at_most_three_spark_jobs(spark, open_data_set, by):
    samples = SAMPLES.read(spark, open_data_set("sf0.1").dir)
    with recorded(spark) as metrics:
        fit_least_squares(samples, RINGS_SPEC, by).collect()
    assert metrics.n_jobs <= 3


def test_cache_is_released_after_a_failure(spark):
    df = spark.range(5)
    with pytest.raises(ZeroDivisionError), cached(df):
        df.count() / 0
    assert not df.storageLevel.useMemory


def test_filter_does_not_duplicate_expensive_expression(spark):
    hashed_df = evaluate_once(spark.range(5), {"digest": "md5(string(id))"}).where(
        "digest > '5' AND digest < 'd'"
    )
    assert get_physical_plan(hashed_df).count("md5(") == 1


def test_concurrent_actions_return_in_order(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]


@pytest.mark.parametrize(
    "job", [fuel_economy.predictions, stored_models.scores, bad_buys.stored_confusion]
)
def test_scoring_avoids_python_udfs_and_sort_merge_joins(spark, small_data, job):
    assert not re.search(
        "Python|Pandas|Arrow|SortMergeJoin",
        get_physical_plan(job(spark, small_data.dir)),
    )


def test_global_row_numbering_avoids_single_partition(spark, small_data):
    assert "SinglePartition" not in get_physical_plan(
        preparation.shuffled_numbering(spark, small_data.dir)
    )


def test_scans_prune_unused_columns(spark, small_data):
    assert (
        "ReadSchema: struct<h_state:int,earns:double,hours:double>"
        in get_physical_plan(reports.state_wages(spark, small_data.dir))
    )
