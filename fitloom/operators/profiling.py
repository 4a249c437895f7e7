"""Column profiling, key distribution metrics and data quality checks.

All exact profiles start from the same aggregation: value counts per column. It is partially aggregated before the
shuffle and partitioned by value, so neither a frequent value nor a high-cardinality column overloads a task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fitloom.functions.sql_text import (
    alias_expressions,
    array_sql,
    literal,
    quoted,
    explode_rows_sql,
)
from fitloom.functions.values import valid_label_or_null, finite_or_null, safe_divide
from fitloom.operators.quantiles import (
    quantiles_from_distribution,
    build_sorted_distribution,
)
from fitloom.sources.tables import create_local_dataframe

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
# Sketch sizes: rank error is at most 0.1%, and distinct counts have a standard error of 0.8%.
_QUANTILE_ACCURACY = 1_000
_DISTINCT_SKETCH_BITS = 14
_NULL_COUNT_EXPR = "coalesce(sum(if(value IS NULL, n, 0)), 0)"
_TABLE_SUMMARY_SCHEMA = (
    "column_no int, column_name string, data_type string, n_rows bigint, n_missing bigint, n_distinct bigint, "
    "min_text string, max_text string, most_frequent string, mean_value double, sample_variance double, "
    "min_value double, q1 double, q2 double, q3 double, max_value double"
)


def value_counts(df: DataFrame, exprs: Sequence[str]) -> DataFrame:
    """Return the count `n` of each distinct `value`, including null, for each `position` in `exprs`."""
    stacked_df = df.selectExpr(f"posexplode({array_sql(exprs)}) AS (position, value)")
    return stacked_df.groupBy("position", "value").agg(F.expr("count(*) AS n"))


def table_summary(df: DataFrame) -> DataFrame:
    """Return one row per column of any type, with its counts and its min, max and mode as strings.

    Numeric columns also get the statistics from `numeric_summary`. Other columns are compared as strings, and
    only their nulls count as missing.
    """
    types = {field.name: field.dataType for field in df.schema}
    numeric = [name for name in types if isinstance(types[name], NumericType)]
    summary = template_df = create_local_dataframe(
        df.sparkSession, [], _TABLE_SUMMARY_SCHEMA
    )
    if numeric:
        sources = {
            "min_text": "min_value",
            "max_text": "max_value",
            "most_frequent": "most_frequent",
        }
        formatted = {
            name: F.expr(f"regexp_replace(string({source}), '[.]0$', '')")
            for name, source in sources.items()
        }
        summary = summary.unionByName(
            numeric_summary(df.selectExpr(*map(quoted, numeric))).withColumns(
                formatted
            ),
            True,
        )
    if len(numeric) < len(types):
        count_exprs = {"n_rows": "coalesce(sum(n), 0)", "n_missing": _NULL_COUNT_EXPR}
        summary = summary.unionByName(
            _profile_text_columns(df.drop(*numeric), count_exprs), True
        )
    metadata_exprs = {
        "column_no": f"int(array_position({literal(types)}, column_name))",
        "data_type": f"{literal([data_type.simpleString() for data_type in types.values()])}[column_no - 1]",
    }
    return (
        summary.drop(*metadata_exprs)
        .selectExpr("*", *alias_expressions(metadata_exprs))
        .select(template_df.columns)
    )


def numeric_summary(df: DataFrame) -> DataFrame:
    """Compute counts, mean, sample variance, min, max, exact quartiles and mode for each numeric column."""
    entries = (
        # Doubles cannot represent every 64-bit integer, so bigint columns are also grouped by their exact value.
        {
            "position": str(i),
            "value": finite_or_null(f"double({quoted(name)})"),
            "exact": quoted(name) if dtype == "bigint" else "0L",
        }
        for i, (name, dtype) in enumerate(df.dtypes)
    )
    counts = (
        df.selectExpr(explode_rows_sql(entries))
        .groupBy("position", "value", "exact")
        .agg(F.expr("count(*) AS n"))
    )
    distribution = build_sorted_distribution(counts.drop("exact"), ["position"])
    mean = "try_divide(mass_total, values_total)"
    metrics = {
        "n_rows": "coalesce(sum(n), 0)",
        "n_missing": "coalesce(sum(if(value IS NULL, n, 0)), 0)",
        "n_distinct": "count(value)",
        "mean_value": f"max({mean})",
        "sample_variance": f"try_divide(sum(n * pow(value - {mean}, 2)), max(values_total) - 1)",
        "min_value": "min(value)",
        **{name: f"max({name})" for name in QUARTILES},
        "max_value": "max(value)",
        "most_frequent": "min(if(value IS NULL, NULL, struct(-n, value))).value",
    }
    quartiles = quantiles_from_distribution(distribution, QUARTILES, ["position"])
    summary = _aggregate_per_column(
        distribution.unionByName(quartiles, allowMissingColumns=True),
        df.columns,
        metrics,
    )
    return summary.selectExpr("position + 1 AS column_no", "* EXCEPT (position)")


def text_summary(df: DataFrame, sentinel: str) -> DataFrame:
    """Profile each column as strings: null, `sentinel` and distinct counts, min, max, mode and maximum length."""
    return _profile_text_columns(
        df,
        {
            "n_null": _NULL_COUNT_EXPR,
            "n_sentinel": f"sum(if(value = {literal(sentinel)}, n, 0))",
        },
    )


def approximate_summary(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Summarise numeric columns per group, omitting those with no values.

    Count, min, max and mean are exact; distinct counts and quartiles are approximate. Only fixed-size sketches
    are shuffled, which makes this much cheaper than `numeric_summary`.
    """
    # Adding 0 normalises -0.0 to 0.0.
    value_exprs = (
        finite_or_null(f"double({quoted(name)}) + 0D") + f" AS _v{i}"
        for i, name in enumerate(columns)
    )
    values_df = df.selectExpr(*map(quoted, by), *value_exprs)
    summaries = (
        {
            "column_name": literal(name),
            "n": f"count(_v{i})",
            "min_value": f"min(_v{i})",
            "max_value": f"max(_v{i})",
            "mean_value": f"avg(_v{i})",
            "approx_distinct": _approx_distinct_expr(f"_v{i}"),
            "_quartiles": f"percentile_approx(_v{i}, {literal(QUARTILES.values())}, {_QUANTILE_ACCURACY})",
        }
        for i, name in enumerate(columns)
    )
    rows = (
        values_df.groupBy(*by).agg(F.expr(explode_rows_sql(summaries))).filter("n > 0")
    )
    return rows.selectExpr(
        "* EXCEPT (_quartiles)",
        *(f"_quartiles[{i}] AS {name}" for i, name in enumerate(QUARTILES)),
    )


def measure_key_skew(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each candidate key's group count and ratio of largest to mean group size. Nulls form one group."""
    metrics = {
        "n_groups": "count(n)",
        "n_null": "coalesce(sum(if(value IS NULL, n, 0)), 0)",
        "top_value": "min(if(n IS NULL, NULL, struct(-n, value IS NULL, value))).value",
        "top_rows": "max(n)",
        "top_share": safe_divide("max(n)", "sum(n)"),
        "skew_ratio": safe_divide("max(n)", "avg(n)"),
    }
    key_stats = _aggregate_per_column(
        value_counts(df, _cast_to_string_exprs(keys)), keys, metrics
    )
    return key_stats.drop("position").withColumnRenamed("column_name", "key_column")


def measure_segment_balance(
    df: DataFrame, keys: Sequence[str], n_segments: int
) -> DataFrame:
    """Count rows and distinct keys per segment when hash-partitioning on each key, and for the 'even' layout.

    Segment numbers match Spark's hash partitioning and bucketing. The 'even' layout is round-robin, so its
    counts are derived from the total row count.
    """
    entries = (
        {
            "position": str(i),
            "segment_no": f"pmod(hash({quoted(key)}), {n_segments})",
            "value": f"string({quoted(key)})",
        }
        for i, key in enumerate(keys)
    )
    key_counts = (
        df.selectExpr(explode_rows_sql(entries))
        .groupBy("position", "segment_no", "value")
        .count()
    )
    all_segments = df.sparkSession.range(
        (len(keys) + 1) * n_segments, numPartitions=1
    ).selectExpr(
        f"int(id DIV {n_segments}) AS position", f"int(id % {n_segments}) AS segment_no"
    )
    grouped = key_counts.unionByName(all_segments, allowMissingColumns=True).groupBy(
        "position", "segment_no"
    )
    counts = grouped.agg(
        F.expr("coalesce(sum(count), 0) AS n_rows"), F.expr("count(count) AS n_keys")
    ).selectExpr(
        "*",
        "sum(if(position = 0, n_rows, 0)) OVER () AS total_rows",
        "sum(n_keys) OVER (PARTITION BY position) AS total_keys",
    )
    is_round_robin = f"position = {len(keys)}"
    return counts.selectExpr(
        f"{literal([*keys, 'even'])}[position] AS layout",
        "segment_no",
        f"if({is_round_robin}, (total_rows + {n_segments - 1} - segment_no) DIV {n_segments}, n_rows) AS n_rows",
        f"if({is_round_robin}, NULL, n_keys) AS n_keys",
        "total_rows",
        f"if({is_round_robin}, NULL, total_keys) AS total_keys",
    )


def measure_class_balance(
    df: DataFrame, label: str, classes: Sequence[int], is_complete: str
) -> DataFrame:
    """Compute `n`, `n_complete` and `row_share` for each declared class, grouping other rows under a null label."""
    labels_df = df.selectExpr(
        f"{valid_label_or_null(quoted(label), literal(classes))} AS {quoted(label)}",
        f"{is_complete} AS _complete",
    )
    all_classes = df.sparkSession.sql(
        f"SELECT explode(array_append({literal(classes)}, NULL)) AS {quoted(label)}"
    )
    grouped = labels_df.unionByName(all_classes, allowMissingColumns=True).groupBy(
        label
    )
    return grouped.agg(
        F.expr("count(_complete) AS n"), F.expr("count_if(_complete) AS n_complete")
    ).selectExpr("*", f"{safe_divide('n', 'sum(n) OVER ()')} AS row_share")


def check_rows(
    df: DataFrame, checks: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Report row, failure and unknown (null) counts per group and check, and whether all non-null results pass."""
    results = df.selectExpr(
        *map(quoted, by),
        *(f"{check} AS _check{i}" for i, check in enumerate(checks.values())),
    )
    check_metrics = (
        {
            "check_name": literal(name),
            "n": "count(*)",
            "n_failed": f"count_if(NOT _check{i})",
            "n_unknown": f"count_if(_check{i} IS NULL)",
            "all_true": f"bool_and(_check{i})",
        }
        for i, name in enumerate(checks)
    )
    return results.groupBy(*by).agg(F.expr(explode_rows_sql(check_metrics)))


def _profile_text_columns(df: DataFrame, count_exprs: Mapping[str, str]) -> DataFrame:
    mode_expr = "min(if(value IS NULL, NULL, struct(-n AS rarity, value)))"
    metrics = {
        **count_exprs,
        "n_distinct": "count(value)",
        "min_text": "min(value)",
        "max_text": "max(value)",
        "most_frequent": f"{mode_expr}.value",
        "n_most_frequent": f"-{mode_expr}.rarity",
        "max_length": "max(length(value))",
    }
    return _aggregate_per_column(
        value_counts(df, _cast_to_string_exprs(df.columns)), df.columns, metrics
    ).drop("position")


def _approx_distinct_expr(expr: str) -> str:
    """Build a HyperLogLog distinct count expression.

    Unlike `approx_count_distinct`, this sketch is exact for small counts and stays compact at high precision.
    """
    return f"hll_sketch_estimate(hll_sketch_agg(nvl2({expr}, xxhash64({expr}), NULL), {_DISTINCT_SKETCH_BITS}))"


def _cast_to_string_exprs(columns: Sequence[str]) -> list[str]:
    return [f"string({quoted(name)})" for name in columns]


def _aggregate_per_column(
    counts: DataFrame, columns: Sequence[str], metrics: Mapping[str, str]
) -> DataFrame:
    """Aggregate by `position`. A null placeholder row per column ensures that an empty table is also profiled."""
    all_positions = counts.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS position"
    )
    grouped = counts.unionByName(all_positions, allowMissingColumns=True).groupBy(
        "position"
    )
    return grouped.agg(*map(F.expr, alias_expressions(metrics))).selectExpr(
        f"{literal(columns)}[position] AS column_name", "*"
    )
