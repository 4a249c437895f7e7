"""Tests for per-group user-defined functions and ordered folds."""

import random
from dataclasses import replace

import numpy as np
import pandas as pd

from fitloom.jobs.auctions.buyers import HISTORY_AGGREGATOR
from fitloom.models.resistant_line import ResistantLine
from fitloom.operators.folding import Fold, fold_by_group
from fitloom.operators.model_functions import register_model_function
from fitloom.operators.routines import (
    apply_by_group,
    describe_models,
    fit_by_group,
    score_by_group,
    score_rows,
)
from tests.support.tables import assert_same_rows, get_physical_plan

ROWS = [("big", v) for v in range(60)] + [(None, 1), (None, 3), ("one", 9)]


def test_apply_by_group_can_return_any_number_of_rows(table):
    def select_large_values(group):
        return pd.DataFrame({"large": group["v"][group["v"] > 57], "size": len(group)})

    actual = apply_by_group(
        table("g string, v int", ROWS),
        ["g"],
        select_large_values,
        "large int, size bigint",
    )
    assert_same_rows(actual, [{"g": "big", "large": v, "size": 60} for v in (58, 59)])


def test_models_can_be_arbitrary_python_objects(table):
    models = fit_by_group(
        table("g string, v int", ROWS), ["g"], lambda group: frozenset(group["v"] % 2)
    )
    actual = describe_models(
        models, lambda model: [{"remainder": value} for value in model], "remainder int"
    )
    assert set(map(tuple, actual.collect())) == {
        ("big", 0),
        ("big", 1),
        (None, 1),
        ("one", 1),
    }


def test_fit_and_score_by_group_receive_all_rows_of_large_group(spark):
    df = spark.range(250_003).selectExpr("least(id, 2) AS g", "id AS v")
    models = fit_by_group(df, ["g"], len)
    row_counts = score_by_group(
        df,
        models,
        ["g"],
        lambda n, group: {"n": [n], "scored": [len(group)]},
        "n int, scored int",
    )
    assert set(map(tuple, row_counts.collect())) == {
        (0, 1, 1),
        (1, 1, 1),
        (2, 250_001, 250_001),
    }


def test_fit_with_merge_processes_groups_in_batches(table, configure):
    def fit(batch):
        return {"total": int(batch["v"].sum()), "most_rows": len(batch)}

    def merge(a, b):
        return {
            "total": a["total"] + b["total"],
            "most_rows": max(a["most_rows"], b["most_rows"]),
        }

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    models = fit_by_group(table("g string, v int", ROWS), ["g"], fit, merge)
    actual = describe_models(
        models, lambda model: [model], "total int, most_rows int"
    ).collect()
    assert {row.g: row.total for row in actual} == {"big": 1770, None: 4, "one": 9}
    assert max(row.most_rows for row in actual) == 7


def test_score_rows_scores_in_chunks_and_drops_groups_without_model(table):
    def centre(mean, group):
        return pd.DataFrame({"centred": group["v"] - mean, "piece_rows": len(group)})

    input_df = table("g string, v int", ROWS)
    models = fit_by_group(
        input_df.where("g IS DISTINCT FROM 'one'"),
        ["g"],
        lambda group: group["v"].mean(),
    )
    schema = "centred double, piece_rows int"
    scored, scored_repartitioned = (
        score_rows(df, models, ["g"], centre, schema, 20)
        for df in (input_df, input_df.repartition(5))
    )
    expected = [
        {"g": g, "centred": v - {"big": 29.5, None: 2.0}[g]}
        for g, v in ROWS
        if g != "one"
    ]
    assert_same_rows(scored.drop("piece_rows"), expected)
    assert scored.where("piece_rows > 40").isEmpty()
    assert_same_rows(scored, scored_repartitioned)


def test_large_model_is_not_joined_to_input_rows(spark):
    models = fit_by_group(spark.range(1), ["id"], lambda group: np.arange(650_000.0))
    register_model_function(
        "entry_of",
        models,
        "id",
        lambda model, at: model[at % len(model)],
        {"at": "bigint"},
    )
    total = spark.sql("SELECT sum(entry_of(id * 0, id)) FROM range(1000000)")
    assert "Join" not in get_physical_plan(total)
    assert total.first()[0] == sum(range(650_000)) + sum(range(350_000))


def test_sql_scoring_supports_broadcast_and_joined_models(table, either_lookup):
    df = table("g string, v int", ROWS)
    models = fit_by_group(
        df.where("g IS DISTINCT FROM 'one'"), ["g"], lambda group: group["v"].mean()
    )
    register_model_function(
        "centred", models, "g", lambda mean, v: v - mean, {"v": "double"}
    )
    expected = [{"g": g, "found": v - 29.5 if g == "big" else None} for g, v in ROWS]
    assert_same_rows(df.selectExpr("g", "centred(g, v) AS found"), expected)


def test_resistant_line_distributed_fit_matches_single_task_fit(table):
    rng = random.Random(5)
    group_sizes = {"one": 1, "two": 2, "three": 3, "even": 12, None: 31}
    points = [
        (site, float(rng.randint(0, 6)), rng.gauss(0, 5))
        for site, size in group_sizes.items()
        for _ in range(size)
    ]
    points += [("flat", 1.0, float(y)) for y in range(6)] + [
        ("even", None, 1.0),
        ("even", 1.0, float("nan")),
    ]
    df = table(
        "id int, site string, x double, y double",
        [(row_id, *point) for row_id, point in enumerate(points)],
    )

    def lines(max_rows):
        models = ResistantLine("x", "y", "id").fit(df, ["site"], max_rows)
        return describe_models(
            models, lambda model: [model], "n bigint, slope double, intercept double"
        )

    assert_same_rows(lines(max_rows=1), lines(max_rows=100))


def test_fold_processes_rows_in_order_across_batches(table, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    concat_fold = Fold(
        start=str,
        step=lambda acc, row: f"{acc}{row.v};",
        finish=lambda acc: (acc,),
        schema="text string",
    )
    actual = fold_by_group(
        table("g string, v int", ROWS[::-1]), ["g"], ["v"], concat_fold
    )
    expected = [
        {"g": group, "text": "".join(f"{v};" for g, v in ROWS if g == group)}
        for group in ("big", None, "one")
    ]
    assert_same_rows(actual, expected)


def test_merged_and_batched_folds_match_row_by_row_fold(
    table, many_partitions, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    rng = random.Random(3)
    labels = {
        1: [1] * 150,
        2: [0] * 20 + [1] * 130 + [None] + [1] * 50,
        3: rng.choices([0, 1, 1, None], k=90),
        4: [1],
    }
    purchases = [
        (buyer, refid, rng.uniform(1, 9), label)
        for buyer in labels
        for refid, label in enumerate(labels[buyer])
    ]
    df = table("byrno bigint, refid bigint, vehbcost double, isbadbuy int", purchases)
    row_by_row = fold_by_group(
        df,
        ["byrno"],
        ["refid"],
        replace(HISTORY_AGGREGATOR, merge=None, step_many=None),
    )
    for fold in (
        HISTORY_AGGREGATOR,
        replace(HISTORY_AGGREGATOR, merge=None),
        replace(HISTORY_AGGREGATOR, step_many=None),
    ):
        assert_same_rows(fold_by_group(df, ["byrno"], ["refid"], fold), row_by_row)
