"""Tests for the model registry."""

import pytest
from pyspark.errors import SparkRuntimeException

from fitloom.models.least_squares import fit_least_squares
from fitloom.models.linear_scoring import predict
from fitloom.models.registry import create_registry, get_latest_model, register_model
from fitloom.models.spec import ModelSpec
from fitloom.sources.workspace import Workspace
from tests.support.tables import assert_same_rows

SPEC = ModelSpec("y", ("kind", "x"), ("kind",))


@pytest.fixture
def rows(table):
    return table(
        "kind string, x int, y int",
        [("a", 1, 3), ("a", 2, 4), ("b", 1, 7), ("b", 4, 9), ("unseen", 1, None)],
    )


@pytest.fixture
def workspace(spark, table, tmp_path):
    schema = "model_id bigint, term string, estimate double, std_error double, df_residual bigint"
    workspace = Workspace(spark, tmp_path)
    create_registry(
        workspace,
        "models",
        table(schema, [(1, "x", 1.0, None, None), (7, "x", 2.0, None, None)]),
    )
    return workspace


def test_registration_increments_max_id_and_is_idempotent(workspace, rows):
    model = fit_least_squares(rows, SPEC)
    assert [
        register_model(workspace, "models", model, run_key)
        for run_key in ("may", "june", "may")
    ] == [8, 9, 8]
    assert workspace.read("models").count() == 2 + 2 * 4
    assert_same_rows(
        predict(rows, get_latest_model(workspace.read("models")), SPEC),
        predict(rows, model, SPEC),
    )


def test_failed_write_leaves_registry_unchanged(workspace, rows):
    failing_expr = "transform(terms, entry -> if(entry.term = 'x', raise_error('stopped'), entry)) AS terms"
    with pytest.raises(SparkRuntimeException):
        register_model(
            workspace,
            "models",
            fit_least_squares(rows, SPEC).selectExpr("df_residual", failing_expr),
            "may",
        )
    assert workspace.read("models").count() == 2
