"""Tests for scalar helper functions."""

import datetime
import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fitloom.functions.distributions import student_two_tailed_probability
from fitloom.functions.draws import fast_draw, poisson_inverse_cdf, portable_draw
from fitloom.functions.sql_text import literal, quoted
from fitloom.functions.values import (
    try_cast_strict,
    is_finite,
    safe_divide,
    round_to_int,
)
from tests.support import textbook

NAN, INF = math.nan, math.inf


@pytest.fixture
def evaluate(table):
    def evaluate_expression(expression, data_type, values):
        rows = (
            table(f"position int, v {data_type}", enumerate(values))
            .selectExpr("position", expression)
            .collect()
        )
        return [result for _, result in sorted(rows, key=lambda row: row.position)]

    return evaluate_expression


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "int",
            {" 12 ": 12, "+7": 7, "-0": 0, "0" * 30 + "1": 1, "-2147483648": -(2**31)},
            [
                None,
                "",
                " ",
                "NULL",
                "2147483648",
                "1.0",
                "1e3",
                "\t1",
                "1\n",
                "١٢",
                "- 1",
                "1 2",
            ],
        ),
        ("bigint", {"9223372036854775807": 2**63 - 1}, ["9223372036854775808"]),
        (
            "double",
            {" -1.50 ": -1.5, "3": 3.0, "1" + "0" * 30: 1e30},
            ["1.", ".5", "1e3", "NaN", "Infinity", "1d", "9" * 400],
        ),
        (
            "timestamp_ntz",
            {"2024-02-29": datetime.datetime(2024, 2, 29)},
            [
                "2023-02-29",
                "2023-2-1",
                "2023-02-01 ",
                "2023-02-01 10:00:00",
                "0000-01-01",
                "2023",
            ],
        ),
    ],
)
def test_try_cast_strict_parses_only_valid_strings(
    evaluate, data_type, readable, unreadable
):
    actual = evaluate(
        try_cast_strict("v", data_type), "string", [*readable, *unreadable]
    )
    assert actual == [*readable.values(), *[None] * len(unreadable)]


def test_is_finite_rejects_null_nan_and_infinity(evaluate):
    assert (
        evaluate(is_finite("v"), "double", [0.0, -1e308, None, NAN, INF, -INF])
        == [True, True] + [False] * 4
    )
    assert evaluate(is_finite("v"), "int", [-(2**31), 2**31 - 1, None]) == [
        True,
        True,
        False,
    ]


def test_safe_divide_returns_null_when_undefined(evaluate):
    assert (
        evaluate(
            safe_divide("6D", "v"), "double", [-3.0, 0.0, -0.0, None, NAN, INF, 1e-320]
        )
        == [-2.0] + [None] * 6
    )


def test_round_to_int_rounds_half_to_even(evaluate):
    values = [2.5, 2.7, 3.5, -2.5, -2147483648.5, 2147483647.5, NAN, INF, None]
    assert evaluate(round_to_int("v"), "double", values) == [
        2,
        3,
        4,
        -2,
        -(2**31),
        None,
        None,
        None,
        None,
    ]


def test_sql_literals_and_identifiers_escape_special_characters(spark):
    strings = [
        "",
        "plain",
        "it's",
        "back\\slash",
        "${spark.master}",
        "line\nbreak",
        "😀",
    ]
    row = (
        spark.range(1)
        .selectExpr(f"{literal(strings)} AS {quoted('odd `name`.')}")
        .first()
    )
    assert row.asDict() == {"odd `name`.": strings}


def test_portable_draw_uses_md5_of_seed_and_key(evaluate):
    keys = [7, -1, 2**63 - 1]
    assert evaluate(portable_draw("v"), "bigint", keys) == [
        0.3281620814660571,
        *map(textbook.draw, keys[1:]),
    ]


def test_poisson_sample_mean_and_variance_match_rate(spark):
    counts = (
        spark.range(200_000)
        .selectExpr(f"{fast_draw('id')} AS u")
        .selectExpr(f"{poisson_inverse_cdf('u', 0.63)} AS k")
    )
    assert tuple(counts.selectExpr("avg(k)", "var_pop(k)").first()) == pytest.approx(
        (0.63, 0.63), abs=0.015
    )


@given(
    st.floats(-6, 6),
    st.sampled_from(
        [1, 2, 3, 10, 42, 892, 11_981, 999_999, 1_000_000, 5_000_000, 10**12]
    ),
)
def test_student_p_value_matches_numerical_integration(t, df):
    assert student_two_tailed_probability(np.array([t]), np.array([df], float))[
        0
    ] == pytest.approx(textbook.two_sided_p_value(t, df), rel=1e-7)


def test_student_p_value_handles_edge_cases():
    p_values = student_two_tailed_probability(
        np.array([0, INF, 1e200, NAN, 1, 1]), np.array([5, 5, INF, 5, 0, NAN])
    )
    np.testing.assert_array_equal(p_values, [1, 0, 0, NAN, NAN, NAN])
