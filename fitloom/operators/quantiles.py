"""Exact quantiles for groups of any size.

Spark's `percentile` holds all of a group's distinct values in one task. This module instead range-partitions the
value counts into sorted slices and ranks only the few slices that contain a target rank.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fitloom.functions.sql_text import literal, quoted
from fitloom.operators.joins import lookup_join
from fitloom.operators.ordering import slice_by_range, compute_slice_offsets


def exact_quantiles(
    df: DataFrame, expr: str, probabilities: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with the named quantiles of `expr`, ignoring nulls."""
    values_df = df.selectExpr(*map(quoted, by), f"double({expr}) AS value").filter(
        "value IS NOT NULL"
    )
    counts = values_df.groupBy(*by, "value").agg(F.expr("count(*) AS n"))
    return quantiles_from_distribution(
        build_sorted_distribution(counts, by), probabilities, by
    )


def build_sorted_distribution(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sort value counts (`value`, `n`) into checkpointed slices for `quantiles_from_distribution`.

    Each row also gets its group's count of non-null values, `values_total`, and their sum, `mass_total`.
    """
    sliced_df = slice_by_range(counts, [*by, "value"])
    offsets = compute_slice_offsets(
        sliced_df, {"values": "nvl2(value, n, 0)", "mass": "n * value"}, by
    )
    return lookup_join(sliced_df, offsets, [*by, "_slice"])


def quantiles_from_distribution(
    distribution: DataFrame, probabilities: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    """Compute quantiles per group with non-null values, interpolating linearly at zero-based rank p * (count - 1)."""
    ranks = {
        name: f"({literal(float(p))} * (values_total - 1))"
        for name, p in probabilities.items()
    }
    has_target_rank = " OR ".join(
        f"{rank} BETWEEN values_before - 1 AND values_through"
        for rank in ranks.values()
    )
    window = (
        Window.partitionBy(*by, "_slice")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = distribution.filter(
        f"value IS NOT NULL AND ({has_target_rank})"
    ).withColumn("_last", col("values_before") + F.sum("n").over(window) - 1)
    return ranked.groupBy(*by).agg(
        *(
            F.expr(_interpolated_value_expr(rank)).alias(name)
            for name, rank in ranks.items()
        )
    )


def _interpolated_value_expr(rank: str) -> str:
    lower, upper = (
        f"max(if({round_fn}({rank}) BETWEEN _last - n + 1 AND _last, value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    fraction = f"max({rank} - floor({rank}))"
    return f"if({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"
