"""Helpers for comparing results row by row and inspecting query plans."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[dict],
    expected: DataFrame | Iterable[dict],
    tolerance: float = 1e-7,
):
    """Assert that rows and column order match, ignoring row order and comparing floats within the tolerance."""
    actual_rows, expected_rows = (
        sorted(collect_rows(t) if isinstance(t, DataFrame) else t, key=_order)
        for t in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert list(actual_row) == list(expected_row)
        if actual_row != expected_row:
            mismatched_columns = [
                name
                for name in actual_row
                if not _is_close(actual_row[name], expected_row[name], tolerance)
            ]
            assert (
                not mismatched_columns
            ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _order(row: dict) -> tuple:
    exact_fields = [
        (name, value)
        for name, value in row.items()
        if not isinstance(value, float | list | dict | None)
    ]
    return repr(exact_fields), [
        f"{value + 0.0:.6e}" for value in row.values() if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return list(actual) == list(expected) and _is_close(
            list(actual.values()), list(expected.values()), tolerance
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        ) or (math.isnan(actual) and math.isnan(expected))
    return actual == expected
