"""Feature preparation for tools that need explicit category levels, design matrices, scaling or class weights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from fitloom.functions.sql_text import array_sql, literal, quoted
from fitloom.functions.values import safe_divide
from fitloom.models.moments import scatter_index_pairs, compute_moments
from fitloom.models.spec import ModelSpec
from fitloom.operators.joins import count_rows_per_group, lookup_join
from fitloom.operators.ordering import number_rows
from fitloom.operators.profiling import value_counts
from fitloom.plans.lineage import materialise_small_result


def get_category_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per `column_name` and non-null `level_value`.

    Each row has the level's `level_no` in code point order, its row count `n` and an `is_baseline` flag.
    """
    counts = materialise_small_result(
        value_counts(df, [quoted(name) for name in columns]).filter("value IS NOT NULL")
    )
    if counts.isLocal():
        ranked_levels = counts.selectExpr(
            "*", "row_number() OVER (PARTITION BY position ORDER BY value) AS row_no"
        )
    else:
        ranked_levels = number_rows(counts, ["value"], ["position"])
    return ranked_levels.selectExpr(
        f"{literal(columns)}[position] AS column_name",
        "value AS level_value",
        "int(row_no) AS level_no",
        "n",
        "row_no = 1 AS is_baseline",
    )


def design_layout(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Return `term`, `column_name`, `level` and 1-based `position` for each design matrix term, using complete cases.

    Baseline levels have a null position. Save this table to encode new data consistently.
    """
    # Sort each category before casting to string so that numeric codes sort numerically.
    levels_expr = array_sql(
        f"cast(sort_array(collect_set({quoted(name)})) AS array<string>)"
        for name in spec.categories
    )
    levels = spec.complete_cases(df).agg(expr(f"{levels_expr} AS _levels"))
    return levels.selectExpr(f"posexplode({spec.terms('_levels')})").selectExpr(
        "col.term",
        "col.column_name",
        "col.level",
        "if(col.baseline, NULL, int(count_if(NOT col.baseline) OVER (ORDER BY pos))) AS position",
    )


def build_design_matrix(df: DataFrame, layout: DataFrame) -> DataFrame:
    """Add the `features` array defined by a `design_layout` table, and its length as `num_features`."""
    predictor_terms = layout.filter("position > 1")
    predictors = (
        predictor_terms.groupBy("column_name")
        .agg(F.min("position").alias("first"), count("level"))
        .orderBy("first")
    )
    feature_exprs = [
        (
            f"transform(slice(_levels, {first_position - 1}, {n_levels}), _level -> double(string({quoted(name)}) = _level))"
            if n_levels
            else f"array(double({quoted(name)}))"
        )
        for name, first_position, n_levels in predictors.collect()
    ]
    levels = predictor_terms.selectExpr(
        "sort_array(collect_list(struct(position, level))).level"
    )
    return df.withColumn("_levels", levels.scalar()).selectExpr(
        "* EXCEPT (_levels)",
        f"concat({', '.join(['array(1D)', *feature_exprs])}) AS features",
        "size(_levels) + 1 AS num_features",
    )


def scale_features(df: DataFrame, spec: ModelSpec, by: Sequence[str] = ()) -> DataFrame:
    """Return complete cases with `scaled_<predictor>`: the value divided by its group's population standard deviation.

    Values are not centred. The result is null for a predictor that is constant within the group.
    """
    index_pairs = scatter_index_pairs(len(spec.measures))
    stddevs_expr = array_sql(
        f"sqrt(scatter[{index_pairs.index((i, i))}] / n)"
        for i in range(len(spec.numeric))
    )
    scales = compute_moments(df, spec, by).selectExpr(
        *map(quoted, by), f"{stddevs_expr} AS _scales"
    )
    scaled_exprs = (
        f"{safe_divide(quoted(name), f'_scales[{i}]')} AS {quoted('scaled_' + name)}"
        for i, name in enumerate(spec.numeric)
    )
    return lookup_join(spec.complete_cases(df), scales, by).selectExpr(
        "* EXCEPT (_scales)", *scaled_exprs
    )


def add_balanced_weights(
    df: DataFrame, label: str, classes: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Add a `weight` column that sums to 1 / len(classes) for each class in a group. Other labels get weight 0."""
    class_counts = count_rows_per_group(
        df.filter(col(label).isin(*classes)), [*by, label], "_class_rows"
    )
    return lookup_join(df, class_counts, [*by, label], "left").selectExpr(
        "* EXCEPT (_class_rows)",
        f"coalesce(1D / {len(classes)} / _class_rows, 0D) AS weight",
    )
