"""Pack rows into arrays for routines that take whole matrices, and unpack arrays back into rows.

Fitting and scoring in this package do not require packed data. A packed row holds a whole group unless
`block_rows` is set, so set it whenever a group may be too large for one task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, expr, posexplode

from fitloom.functions.sql_text import quoted, struct_of
from fitloom.operators.joins import find_large_groups, lookup_join
from fitloom.operators.ordering import number_rows
from fitloom.plans.lineage import checkpoint, materialise_small_result


def pack_columns(
    df: DataFrame,
    by: Sequence[str],
    order_by: str,
    columns: Mapping[str, str],
    block_rows: int | None = None,
) -> DataFrame:
    """Collect each named expression into an array per group and block, sorted by `order_by` and preserving nulls.

    Each group is split into consecutive blocks of at most `block_rows` rows, or forms a single block if that is
    unset. Each block has a 1-based `block_no`, its offset in the group (`rows_before`) and its row count (`n_rows`).
    """
    rows = df.selectExpr(
        *map(quoted, by),
        f"{quoted(order_by)} AS _order",
        f"{struct_of(columns)} AS _values",
    )
    blocks = (
        _assign_blocks(rows, by, block_rows)
        if block_rows
        else rows.selectExpr("*", "1L AS block_no")
    )
    sorted_values = expr(
        "sort_array(collect_list(struct(_order, _values)))._values AS _rows"
    )
    return (
        blocks.groupBy(*by, "block_no")
        .agg(sorted_values)
        .selectExpr(
            "* EXCEPT (_rows)",
            f"(block_no - 1) * {block_rows or 0} AS rows_before",
            "size(_rows) AS n_rows",
            *(f"_rows.{quoted(name)} AS {quoted(name)}" for name in columns),
        )
    )


def pack_matrix(
    df: DataFrame,
    by: Sequence[str],
    order_by: str,
    vector: str,
    block_rows: int | None = None,
) -> DataFrame:
    """Pack rows like `pack_columns`, concatenating each row's `vector` into a row-major `matrix`.

    `width` is the maximum vector length and `first_key` is the minimum value of `order_by`.
    """
    packed_df = pack_columns(
        df, by, order_by, {"_keys": quoted(order_by), "_vectors": vector}, block_rows
    )
    return packed_df.selectExpr(
        "* EXCEPT (_keys, _vectors)",
        "_keys[0] AS first_key",
        "array_max(transform(_vectors, vector -> array_size(vector))) AS width",
        "flatten(array_compact(_vectors)) AS matrix",
    )


def unpack_columns(
    packed_df: DataFrame, keep_columns: Sequence[str], array_columns: Sequence[str]
) -> DataFrame:
    """Zip and explode `array_columns` into rows, adding a 1-based `row_no` offset by `rows_before` if present."""
    rows = packed_df.select(
        "*", posexplode(arrays_zip(*array_columns)).alias("_position", "_row")
    )
    return rows.selectExpr(
        *map(quoted, keep_columns), _row_no_expr(packed_df), "_row.*"
    )


def unpack_matrix(
    packed_df: DataFrame, keep_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Explode each `matrix` into rows with the given `columns`, numbered as in `unpack_columns`.

    The job fails if a matrix's `width` differs from the number of columns or does not divide its length.
    """
    width = len(columns)
    error_msg = f"format_string('%s values of width %s do not make rows of {width} columns', size(matrix), width)"
    n_rows = f"if(width = {width} AND size(matrix) % {width} = 0, size(matrix) DIV {width}, raise_error({error_msg}))"
    rows = packed_df.filter("size(matrix) > 0").selectExpr(
        "*", f"explode(sequence(0, int({n_rows}) - 1)) AS _position"
    )
    value_exprs = (
        f"matrix[_position * {width} + {i}] AS {quoted(name)}"
        for i, name in enumerate(columns)
    )
    return rows.selectExpr(
        *map(quoted, keep_columns), _row_no_expr(packed_df), *value_exprs
    )


def _assign_blocks(df: DataFrame, by: Sequence[str], block_rows: int) -> DataFrame:
    """Add `block_no`. Only the groups that need several blocks are sorted and numbered."""
    df = checkpoint(df)
    large_groups = materialise_small_result(find_large_groups(df, by, block_rows))
    if large_groups.isEmpty():
        return df.selectExpr("*", "1L AS block_no")
    numbered_df = number_rows(
        lookup_join(df, large_groups, by, "left_semi"), ["_order"], by
    )
    all_rows = numbered_df.unionByName(
        lookup_join(df, large_groups, by, "left_anti"), allowMissingColumns=True
    )
    return all_rows.selectExpr(
        "*", f"coalesce((row_no - 1) DIV {block_rows}, 0) + 1 AS block_no"
    )


def _row_no_expr(packed_df: DataFrame) -> str:
    return f"{'rows_before' if 'rows_before' in packed_df.columns else '0L'} + _position + 1 AS row_no"
