"""Fixed-effects least squares with shared slopes and one intercept per group, for any number of groups.

By the Frisch-Waugh-Lovell theorem, the slopes can be estimated from the within-group scatter matrix. No dummy columns
are built, the linear system is the same size as without groups, and per-group statistics stay distributed.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from fitloom.functions.sql_text import (
    alias_expressions,
    array_sql,
    literal,
    quoted,
    struct_of,
)
from fitloom.models.moments import (
    merge_moments,
    unpack_scatter_matrices,
    scatter_index_pairs,
    compute_moments,
)
from fitloom.models.normal_equations import Solution, solve
from fitloom.models.spec import INTERCEPT, ModelSpec
from fitloom.operators.joins import lookup_join
from fitloom.plans.execution import run_concurrently
from fitloom.sources.tables import create_local_dataframe


class _FixedEffectsFit(NamedTuple):
    """Per-group moments, the solution for the slopes and overall fit statistics."""

    cells: DataFrame
    solution: Solution
    n: int
    df_residual: int
    residual_variance: float
    r_square: float


def fit_fixed_effects(df: DataFrame, spec: ModelSpec, group: str) -> DataFrame:
    """Return one row per non-null `group` with its complete-case count `n`, its `intercept` and the shared `slopes`.

    `slopes` is a struct with one field per predictor. A field is null if its predictor is collinear with the groups
    and earlier predictors.
    """
    fit = _fit_slopes(df, spec, group)
    means = [f"means[{i}]" for i in range(len(spec.measures))]
    slopes = map(
        _double_literal, np.where(fit.solution.kept, fit.solution.slopes, np.nan)
    )
    return fit.cells.selectExpr(
        quoted(group),
        "n",
        f"{_residual_expr(means, fit.solution)} AS intercept",
        f"{struct_of(dict(zip(spec.predictors, slopes)))} AS slopes",
    )


def compute_fixed_effects_terms(
    df: DataFrame, spec: ModelSpec, group: str
) -> DataFrame:
    """Return the fixed-effects coefficient table as if `group` were dummy-encoded.

    The columns are `term`, `estimate`, `std_error`, `n`, `df_residual` and `r_square`. The terms are the 'intercept'
    of the baseline (lowest) group, a '<group>=<level>' effect for every other group, and the slopes.
    """
    fit = _fit_slopes(df, spec, group)
    baseline = (
        fit.cells.orderBy(group)
        .limit(1)
        .selectExpr(f"struct({quoted(group)} AS level, n, means) AS _base")
    )
    is_baseline = f"{quoted(group)} = _base.level"
    contrasts = [
        f"(means[{i}] - if({is_baseline}, 0, _base.means[{i}]))"
        for i in range(len(spec.measures))
    ]
    slope_leverage = (
        f"{_double_literal(entry)} * {contrasts[i]} * {contrasts[j]}"
        for (i, j), entry in np.ndenumerate(fit.solution.inverse)
    )
    leverage = " + ".join(
        ["1 / n", f"if({is_baseline}, 0, 1 / _base.n)", *slope_leverage]
    )
    intercepts = lookup_join(fit.cells, baseline, []).selectExpr(
        f"if({is_baseline}, {literal(INTERCEPT)}, {literal(group + '=')} || string({quoted(group)})) AS term",
        f"{_residual_expr(contrasts, fit.solution)} AS estimate",
        f"sqrt({_double_literal(fit.residual_variance)} * ({leverage})) AS std_error",
    )
    fit_stats = {
        "n": f"{fit.n}L",
        "df_residual": f"{fit.df_residual}L",
        "r_square": _double_literal(fit.r_square),
    }
    return (
        intercepts.union(_build_slope_terms(fit, spec))
        .selectExpr("*", *alias_expressions(fit_stats))
        .filter("n > 0")
    )


def _fit_slopes(df: DataFrame, spec: ModelSpec, group: str) -> _FixedEffectsFit:
    if spec.categories:
        raise ValueError(
            "besides the group, fixed effects take numeric predictors only"
        )
    group_moments = compute_moments(
        df, ModelSpec(spec.label, (group, *spec.predictors), categories=(group,))
    )
    n_measures = len(spec.measures)
    scatter_sum_expr = array_sql(
        f"coalesce(sum(scatter[{index}]), 0D)"
        for index in range(len(scatter_index_pairs(n_measures)))
    )
    (within_scatter, n_groups), overall_moments = run_concurrently(
        df.sparkSession,
        group_moments.agg(expr(scatter_sum_expr), count("*")).first,
        lambda: merge_moments(group_moments, spec).first(),
    )
    n, total_scatter = (
        (overall_moments.n, overall_moments.scatter)
        if overall_moments
        else (0, within_scatter)
    )
    variances = np.diag(unpack_scatter_matrices(np.array(total_scatter), n_measures))
    with np.errstate(all="ignore"):
        batched_solution = solve(
            unpack_scatter_matrices(np.array([within_scatter]), n_measures),
            np.array([n - n_groups]),
            variances[None],
        )
        solution = Solution(*(field[0] for field in batched_solution))
        df_residual = n - n_groups - int(solution.kept.sum())
        rss = solution.residual_squares
        return _FixedEffectsFit(
            group_moments,
            solution,
            n,
            df_residual,
            rss / df_residual,
            1 - rss / variances[-1],
        )


def _build_slope_terms(fit: _FixedEffectsFit, spec: ModelSpec) -> DataFrame:
    rows = []
    for name, is_estimated, slope, leverage in zip(
        spec.predictors,
        fit.solution.kept,
        fit.solution.slopes,
        np.diag(fit.solution.inverse),
    ):
        std_error = (
            np.sqrt(fit.residual_variance * leverage)
            if is_estimated and fit.df_residual
            else None
        )
        rows.append((name, slope if is_estimated else None, std_error))
    return create_local_dataframe(
        fit.cells.sparkSession, rows, "term string, estimate double, std_error double"
    )


def _residual_expr(measures: Sequence[str], solution: Solution) -> str:
    """Build a SQL expression for the label (the last measure) minus each predictor times its slope."""
    return " - ".join(
        [
            measures[-1],
            *(
                f"{_double_literal(slope)} * {x}"
                for slope, x in zip(solution.slopes, measures)
            ),
        ]
    )


def _double_literal(value: float) -> str:
    return literal(float(value)) if np.isfinite(value) else "double(NULL)"
