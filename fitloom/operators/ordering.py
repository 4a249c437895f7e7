"""Row numbers and running totals for groups of any size.

A window over a whole group runs in a single task. To avoid that, each group is split into consecutive sorted
ranges, called *slices*. Each slice is processed independently, then offset by the totals of the preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.sql_text import column_list_sql, quoted
from fitloom.operators.joins import lookup_join
from fitloom.operators.placement import sort_globally
from fitloom.plans.lineage import checkpoint


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    slice_by: str | None = None,
) -> DataFrame:
    """Add a consecutive, 1-based `row_no` within each group, and the group's row count as `group_rows`.

    `slice_by` is an expression that must be non-decreasing in the sort order and split each group into slices that
    fit in one task. If omitted, the rows are range-partitioned and checkpointed, which works for any distribution.
    """
    if slice_by is None:
        return number_stored_rows(slice_by_range(df, [*by, *order_by]), by)
    numbered_df = add_running_totals(df, {"row_no": "1"}, order_by, by, slice_by)
    return numbered_df.withColumnRenamed("row_no_total", "group_rows").drop("_slice")


def number_stored_rows(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number materialised rows like `number_rows`, using their `_slice` and `_position` to avoid shuffling them."""
    slice_stats = df.groupBy(*by, "_slice").agg(
        F.expr("count(*) AS _rows"), F.expr("min(_position) AS _first")
    )
    offsets = slice_stats.selectExpr(
        *map(quoted, by),
        "_slice",
        f"sum(_rows) OVER ({_partition_by_clause(by)} ORDER BY _slice) - _rows - _first + 1 AS _offset",
        f"sum(_rows) OVER ({_partition_by_clause(by)}) AS group_rows",
    )
    return lookup_join(df, offsets, [*by, "_slice"]).selectExpr(
        "* EXCEPT (_slice, _position, _offset)", "_offset + _position AS row_no"
    )


def number_in_file_order(table: DataFrame) -> DataFrame:
    """Number the rows of a Parquet table by file name, then by row index within each file."""
    return number_stored_rows(
        table.selectExpr(
            "*", "_metadata.file_name AS _slice", "_metadata.row_index AS _position"
        )
    )


def add_running_totals(
    df: DataFrame,
    measures: Mapping[str, str],
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    slice_by: str | None = None,
) -> DataFrame:
    """For each measure, add its inclusive running total as `<name>` and its group total as `<name>_total`.

    See `number_rows` for `slice_by`. The `_slice` column is kept so that later windows over the same slices
    need no extra shuffle.
    """
    if slice_by is None:
        sliced_df = slice_by_range(df, [*by, *order_by]).drop("_position")
    else:
        sliced_df = df.withColumn("_slice", F.expr(slice_by))
    window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums = sliced_df.withColumns(
        {name: F.expr(f"sum({expr})").over(window) for name, expr in measures.items()}
    )
    temp_columns = [
        f"{name}{suffix}" for name in measures for suffix in ("", "_before", "_through")
    ]
    return lookup_join(
        partial_sums, compute_slice_offsets(sliced_df, measures, by), [*by, "_slice"]
    ).selectExpr(
        f"* EXCEPT ({column_list_sql(temp_columns)})",
        *(f"{name}_before + {name} AS {name}" for name in measures),
    )


def compute_slice_offsets(
    sliced_df: DataFrame, measures: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """Compute cumulative sums of each measure per group and `_slice`.

    `<name>_before` excludes the current slice, `<name>_through` includes it, and `<name>_total` covers the group.
    """
    slice_sums = sliced_df.groupBy(*by, "_slice").agg(
        *(F.expr(f"sum({expr})").alias(name) for name, expr in measures.items())
    )
    frames = {
        "before": "ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
        "through": "ORDER BY _slice",
        "total": "",
    }
    offset_exprs = (
        f"coalesce(sum({quoted(name)}) OVER ({_partition_by_clause(by)} {frame}), 0) AS {name}_{suffix}"
        for name in measures
        for suffix, frame in frames.items()
    )
    return slice_sums.selectExpr(*map(quoted, by), "_slice", *offset_exprs)


def slice_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows into sorted slices of similar size, adding `_slice` and `_position`.

    The range boundaries are sampled, so the result is checkpointed to keep the slices consistent across reads.
    """
    return checkpoint(
        sort_globally(df, order_by).selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _position",
        )
    )


def _partition_by_clause(by: Sequence[str]) -> str:
    return f"PARTITION BY {column_list_sql(by)}" if by else ""
