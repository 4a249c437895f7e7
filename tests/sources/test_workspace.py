"""Tests for workspace table storage."""

import pytest
from pyspark.errors import SparkRuntimeException

from fitloom.sources import files
from fitloom.sources.workspace import Workspace


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace.for_job(spark, "trial", tmp_path / "with space", in_catalog=True)


def test_table_can_be_overwritten_by_query_on_itself(spark, workspace):
    original_df = workspace.save("numbers", spark.range(5))
    workspace.save(
        "numbers", original_df.filter("id < 2").selectExpr("id", "-id AS minus")
    )
    for current_df in (
        workspace.read("numbers"),
        spark.table(f"{workspace.schema}.numbers"),
    ):
        assert sorted(map(tuple, current_df.collect())) == [(0, 0), (1, -1)]
    assert original_df.count() == 5
    assert len(workspace.superseded("numbers")) == 1


def test_failed_write_preserves_previous_version(spark, workspace):
    workspace.save("numbers", spark.range(5))
    for table in ("numbers", "never"):
        with pytest.raises(SparkRuntimeException):
            workspace.save(
                table,
                spark.range(9).selectExpr(
                    "if(id < 8, id, raise_error('stopped')) AS id"
                ),
            )
    assert workspace.tables() == ["numbers"]
    assert Workspace(spark, workspace.location).read("numbers").count() == 5
    assert workspace.save("numbers", spark.range(2)).count() == 2


def test_versions_are_listed_only_when_pointer_is_corrupt(
    spark, workspace, monkeypatch
):
    for size in (1, 2):
        workspace.save("numbers", spark.range(size))
    patterns, original_find = [], files.find
    monkeypatch.setattr(
        files, "find", lambda *args: patterns.append(args[-1]) or original_find(*args)
    )
    workspace.save("numbers", spark.range(3))
    assert workspace.read("numbers").count() == 3
    assert "[0-9]" not in "".join(patterns)
    # Simulate a version pointer truncated by an interrupted write.
    files.write_text_file(spark, f"{workspace.location}/numbers/_CURRENT", "v000")
    assert workspace.read("numbers").count() == 3
    assert (
        workspace.save("numbers", spark.range(4)).count()
        == workspace.read("numbers").count()
        == 4
    )


def test_appends_match_columns_by_name(spark, workspace):
    workspace.save("pairs", spark.sql("SELECT 1 AS a, 2 AS b"))
    assert spark.table(f"{workspace.schema}.pairs").count() == 1
    workspace.append("pairs", spark.sql("SELECT 4 AS b, 3 AS a"))
    assert sorted(map(tuple, spark.table(f"{workspace.schema}.pairs").collect())) == [
        (1, 2),
        (3, 4),
    ]


def test_append_does_not_commit_orphaned_task_output(spark, workspace):
    workspace.save("numbers", spark.range(5))
    # Simulate output from a completed task whose job was killed before committing.
    spark.range(100).write.parquet(
        f"{workspace.folder('numbers')}/_temporary/0/task_0_0000_m_000000"
    )
    assert workspace.append("numbers", spark.range(2)).count() == 7


def test_drop_removes_table_and_allows_recreating_it(spark, workspace):
    workspace.save("numbers", spark.range(5))
    workspace.drop("numbers")
    workspace.drop("absent")
    assert workspace.tables() == []
    assert not spark.catalog.tableExists(f"{workspace.schema}.numbers")
    with pytest.raises(LookupError):
        workspace.read("numbers")
    assert workspace.save_once("numbers", lambda: spark.range(2)).count() == 2
    assert workspace.save_once("numbers", lambda: spark.range(9)).count() == 2


def test_rejects_path_traversal_in_table_name(spark, workspace):
    with pytest.raises(ValueError, match="not a table name"):
        workspace.save("../outside", spark.range(1))
