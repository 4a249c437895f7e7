"""Tests for packing rows into arrays and unpacking them."""

import pytest
from pyspark.errors import SparkRuntimeException

from fitloom.operators.packing import (
    pack_columns,
    pack_matrix,
    unpack_columns,
    unpack_matrix,
)
from tests.support.tables import assert_same_rows

SCHEMA = "g string, id bigint, a int, b int"
ROWS = [("x", 3, None, None), ("x", 1, 5, None), ("x", 2, 5, 6), (None, 1, 7, 8)]


@pytest.mark.parametrize("block_rows", [None, 2, 3])
def test_parallel_arrays_round_trip(table, block_rows):
    packed = pack_columns(
        table(SCHEMA, ROWS), ["g"], "id", {"a": "a", "b": "b"}, block_rows
    )
    assert_same_rows(
        unpack_columns(packed, ["g"], ["a", "b"]).withColumnRenamed("row_no", "id"),
        table(SCHEMA, ROWS),
    )


@pytest.mark.parametrize("block_rows", [None, 2, 3])
def test_matrices_round_trip(table, block_rows):
    packed = pack_matrix(table(SCHEMA, ROWS), ["g"], "id", "array(a, b)", block_rows)
    assert_same_rows(
        unpack_matrix(packed, ["g"], ["a", "b"]).withColumnRenamed("row_no", "id"),
        table(SCHEMA, ROWS),
    )


def test_blocks_respect_row_limit_and_cover_full_matrix(table):
    blocks = pack_matrix(
        table(SCHEMA, ROWS), ["g"], "id", "array(a, b)", block_rows=2
    ).filter("g = 'x'")
    expected = [
        {
            "block_no": 1,
            "rows_before": 0,
            "n_rows": 2,
            "first_key": 1,
            "width": 2,
            "matrix": [5, None, 5, 6],
        },
        {
            "block_no": 2,
            "rows_before": 2,
            "n_rows": 1,
            "first_key": 3,
            "width": 2,
            "matrix": [None, None],
        },
    ]
    assert_same_rows(blocks.drop("g"), expected)


@pytest.mark.parametrize(
    ("width", "matrix"), [(2, [1, 2, 3]), (4, [1, 2, 3, 4]), (None, [1, 2])]
)
def test_unpack_matrix_raises_on_shape_mismatch(table, width, matrix):
    with pytest.raises(SparkRuntimeException, match="do not make rows of 2 columns"):
        unpack_matrix(
            table("width int, matrix array<int>", [(width, matrix)]), [], ["a", "b"]
        ).collect()
