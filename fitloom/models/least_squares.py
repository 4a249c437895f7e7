"""Ordinary least squares (equivalent to a Gaussian GLM), fitted per table or per group."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fitloom.functions.arrow import (
    build_keyed_schema,
    to_doubles,
    to_lists,
    to_matrix,
    tolerating_nan,
)
from fitloom.functions.distributions import student_p_value
from fitloom.functions.sql_text import array_sql, quoted, struct_of
from fitloom.functions.values import safe_divide, zero_below
from fitloom.models.absorption import solve_with_absorbed_category
from fitloom.models.moments import unpack_scatter_matrices, compute_moments
from fitloom.models.normal_equations import (
    Estimates,
    combine_cells,
    condition_number,
    estimate,
)
from fitloom.models.spec import ModelSpec

SUMMARY_COLUMNS = (
    "term",
    "estimate",
    "std_error",
    "t_value",
    "p_value",
    "n",
    "r_square",
)
MIN_P_VALUE = 1e-9
# Above this many levels, a model's largest category is absorbed, which gives the same results without a dense matrix.
DUMMY_CODED_LEVELS = 50
_MAX_MATRIX_ENTRIES_PER_BATCH = 2**22

_SOLUTION_SCHEMA = (
    "n bigint, n_estimated int, r_square double, rmse double, condition_no double, "
    "_estimates array<double>, _std_errors array<double>"
)


def fit_least_squares(
    df: DataFrame,
    spec: ModelSpec,
    by: Sequence[str] = (),
    *,
    need_spare_rows: bool = False,
    with_condition_no: bool = False,
) -> DataFrame:
    """Fit one model for each group that has complete rows, in a single pass over the data.

    The model table contains `by`, `status`, `n`, `n_terms`, `n_estimated`, `df_residual`, `r_square`, `rmse`,
    `condition_no` and `terms`, an array of (term, baseline, estimate, std_error). Terms are 'intercept',
    numeric predictors by name and '<column>=<level>' for each level in sort order; the first level is the
    baseline. Baselines and terms that are linearly dependent on earlier terms have a null estimate.

    With `need_spare_rows`, a group with no more rows than terms gets status 'too_few' and null fit statistics.
    """
    cells = compute_moments(
        df, spec, by, min_rows=len(spec.measures) + 1 if need_spare_rows else 0
    )
    return solve_least_squares(
        cells,
        spec,
        by,
        need_spare_rows=need_spare_rows,
        with_condition_no=with_condition_no,
    )


def solve_least_squares(
    cells: DataFrame,
    spec: ModelSpec,
    by: Sequence[str] = (),
    *,
    need_spare_rows: bool = False,
    with_condition_no: bool = False,
) -> DataFrame:
    """Fit models from pre-aggregated cells. See `fit_least_squares` for the options and output schema."""
    model_cells = _collect_cells_per_model(cells, spec, by)
    schema = build_keyed_schema(model_cells, [*by, "_levels"], _SOLUTION_SCHEMA)
    solutions = model_cells.mapInArrow(
        lambda batches: (
            _solve_batch(batch, spec, need_spare_rows, with_condition_no)
            for batch in batches
        ),
        schema,
    )
    flagged_solutions = solutions.selectExpr(
        "*",
        f"size(_estimates) - {len(spec.categories)} AS n_terms",
        f"{'n > n_terms' if need_spare_rows else 'true'} AS _ok",
    )
    stat_exprs = {
        "estimate": "if(_ok, _estimates[i], NULL)",
        "std_error": "if(_ok, _std_errors[i], NULL)",
    }
    term_expr = struct_of(
        {"term": "name.term", "baseline": "name.baseline", **stat_exprs}
    )
    return flagged_solutions.selectExpr(
        *map(quoted, by),
        "if(_ok, 'ok', 'too_few') AS status",
        "n",
        "n_terms",
        "if(_ok, n - n_estimated, NULL) AS df_residual",
        *(
            f"if(_ok, {name}, NULL) AS {name}"
            for name in ("n_estimated", "r_square", "rmse", "condition_no")
        ),
        f"transform({spec.terms('_levels')}, (name, i) -> {term_expr}) AS terms",
    )


def explode_terms(models: DataFrame) -> DataFrame:
    """Explode `terms` into one row per model and non-baseline term, keeping the model-level columns."""
    return (
        models.selectExpr("* EXCEPT (terms)", "inline(terms)")
        .filter("NOT baseline")
        .drop("baseline")
    )


def with_t_tests(terms: DataFrame) -> DataFrame:
    """Add `t_value` and the two-sided `p_value` to rows with `estimate`, `std_error` and `df_residual`."""
    t_tests = terms.withColumn(
        "t_value",
        expr(f"if(std_error > 0, {safe_divide('estimate', 'std_error')}, NULL)"),
    )
    t_tests = t_tests.withColumn("p_value", student_p_value("t_value", "df_residual"))
    return t_tests.withColumn("p_value", expr(zero_below("p_value", MIN_P_VALUE)))


def regression_summary(models: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the coefficient table with significance tests, including `n` and `r_square` on every row."""
    return with_t_tests(explode_terms(models)).select(*SUMMARY_COLUMNS, *extra_columns)


def _collect_cells_per_model(
    cells: DataFrame, spec: ModelSpec, by: Sequence[str]
) -> DataFrame:
    """Return one row per model with its `_cells` and each category's sorted `_levels` as strings."""
    level_fields = {
        f"level{index}": quoted(name) for index, name in enumerate(spec.categories)
    }
    cell_expr = struct_of(
        {name: name for name in ("n", "means", "scatter")} | level_fields
    )
    levels_expr = array_sql(
        f"cast(sort_array(array_distinct(_cells.{field})) AS array<string>)"
        for field in level_fields
    )
    return (
        cells.groupBy(*by)
        .agg(expr(f"collect_list({cell_expr}) AS _cells"))
        .filter("size(_cells) > 0")
        .selectExpr("*", f"cast({levels_expr} AS array<array<string>>) AS _levels")
    )


@tolerating_nan
def _solve_batch(
    batch: pa.RecordBatch,
    spec: ModelSpec,
    need_spare_rows: bool,
    with_condition_no: bool,
) -> pa.RecordBatch:
    n_measures = len(spec.measures)
    n_categories = len(spec.categories)
    cells = batch["_cells"].flatten()
    n_cells = batch["_cells"].value_lengths().to_numpy()
    counts = cells.field("n").to_numpy()
    ranks = _compute_level_ranks(cells, n_cells, n_categories)
    means, scatter = (to_matrix(cells.field(name)) for name in ("means", "scatter"))
    n_levels = (
        batch["_levels"]
        .flatten()
        .value_lengths()
        .to_numpy()
        .reshape(len(batch), n_categories)
    )
    n_coefs = n_measures + n_levels.sum(axis=1)
    cell_offsets = np.cumsum(n_cells) - n_cells
    coef_offsets = np.cumsum(n_coefs) - n_coefs
    n = np.add.reduceat(counts, cell_offsets)

    model_stats = np.zeros((4, len(batch)))
    term_stats = np.zeros((2, n_coefs.sum()))
    for model_idx in _batch_models_by_shape(
        n_cells, n_levels, n_coefs, n > need_spare_rows * (n_coefs - n_categories)
    ):
        cell_idx = cell_offsets[model_idx, None] + np.arange(n_cells[model_idx[0]])
        moments = (
            counts[cell_idx],
            means[cell_idx],
            unpack_scatter_matrices(scatter[cell_idx].sum(axis=1), n_measures),
        )
        fit, condition_no = _compute_estimates(
            spec, *moments, ranks[cell_idx], n_levels[model_idx[0]], with_condition_no
        )
        rss = fit.residual_squares
        df_residual = n[model_idx] - fit.n_estimated
        std_errors = np.sqrt(
            np.where(df_residual > 0, rss / df_residual, np.nan)[:, None]
            * fit.leverages
        )
        r_square = 1 - rss / fit.total_squares
        rmse = np.sqrt(rss / n[model_idx])
        model_stats[:, model_idx] = fit.n_estimated, r_square, rmse, condition_no
        term_stats[
            :, coef_offsets[model_idx, None] + np.arange(n_coefs[model_idx[0]])
        ] = (fit.values, std_errors)

    solution_columns = {
        "n": pa.array(n),
        "n_estimated": pa.array(model_stats[0].astype(np.int32)),
        **dict(
            zip(("r_square", "rmse", "condition_no"), map(to_doubles, model_stats[1:]))
        ),
        "_estimates": to_lists(to_doubles(term_stats[0]), n_coefs),
        "_std_errors": to_lists(to_doubles(term_stats[1]), n_coefs),
    }
    return pa.record_batch(
        {name: batch[name] for name in batch.schema.names if name != "_cells"}
        | solution_columns
    )


def _compute_level_ranks(
    cells: pa.StructArray, n_cells: np.ndarray, categories: int
) -> np.ndarray:
    """Return the zero-based dense rank of each cell's level within its model, for each category."""
    ranks = np.empty((len(cells), categories), int)
    model_idx = np.repeat(np.arange(len(n_cells)), n_cells)
    for category_idx in range(categories):
        batch_ranks = (
            pc.rank(cells.field(f"level{category_idx}"), tiebreaker="dense")
            .to_numpy()
            .astype(int)
            - 1
        )
        unique_keys, key_idx = np.unique(
            model_idx * len(cells) + batch_ranks, return_inverse=True
        )
        ranks[:, category_idx] = key_idx - np.searchsorted(
            unique_keys, model_idx * len(cells)
        )
    return ranks


def _batch_models_by_shape(
    n_cells: np.ndarray, n_levels: np.ndarray, n_coefs: np.ndarray, fit_mask: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield indices of the models selected by `fit_mask`, in memory-bounded batches with the same matrix shape."""
    shape_ids = np.unique(
        np.column_stack([n_cells, n_levels]), axis=0, return_inverse=True
    )[1]
    for shape_id in np.unique(shape_ids[fit_mask]):
        model_idx = np.flatnonzero(fit_mask & (shape_ids == shape_id))
        entries_per_model = int(n_coefs[model_idx[0]]) * int(
            max(n_coefs[model_idx[0]], n_cells[model_idx[0]])
        )
        is_high_cardinality = n_levels[model_idx[0]].max(initial=0) > DUMMY_CODED_LEVELS
        batch_size = (
            1
            if is_high_cardinality
            else max(1, _MAX_MATRIX_ENTRIES_PER_BATCH // entries_per_model)
        )
        yield from np.split(model_idx, range(batch_size, len(model_idx), batch_size))


def _compute_estimates(
    spec: ModelSpec,
    counts: np.ndarray,
    means: np.ndarray,
    within_scatter: np.ndarray,
    ranks: np.ndarray,
    n_levels: np.ndarray,
    with_condition_no: bool,
) -> tuple[Estimates, np.ndarray]:
    """Compute estimates and optional condition numbers for stacked models.

    Condition numbers need a dummy column for every level, so requesting them disables absorption.
    """
    n = counts.sum(axis=1)
    condition_no = np.full(len(counts), np.nan)
    if n_levels.max(initial=0) > DUMMY_CODED_LEVELS and not with_condition_no:
        absorbed_idx = n_levels.argmax()
        design, offsets = _build_design_matrix(
            spec, means, ranks, n_levels * (np.arange(len(n_levels)) != absorbed_idx)
        )
        measure_offsets = [offsets[name] for name in spec.measures]
        absorbed_offset = offsets[spec.categories[absorbed_idx]]
        return (
            solve_with_absorbed_category(
                counts[0],
                design[0],
                within_scatter[0],
                measure_offsets,
                ranks[0, :, absorbed_idx],
                absorbed_offset,
            ),
            condition_no,
        )
    design, offsets = _build_design_matrix(spec, means, ranks, n_levels)
    centre, scatter = combine_cells(
        counts, design, within_scatter, [offsets[name] for name in spec.measures]
    )
    fit = estimate(n, centre, scatter)
    for i in range(len(n) if with_condition_no else 0):
        term_idx = np.flatnonzero(~np.isnan(fit.values[i, 1:]))
        condition_no[i] = condition_number(
            n[i], centre[i, term_idx], scatter[i][np.ix_(term_idx, term_idx)]
        )
    return fit, condition_no


def _build_design_matrix(
    spec: ModelSpec, means: np.ndarray, ranks: np.ndarray, n_levels: np.ndarray
) -> tuple[np.ndarray, dict[str, int]]:
    """Return the design matrix of cell means, with the label last, and the offset of each spec column.

    Each baseline gets an all-zero column, so it is dropped like any other constant term.
    """
    blocks, offsets = [], {}
    for name in spec.columns:
        offsets[name] = sum(block.shape[2] for block in blocks)
        if name in spec.categories:
            category_idx = spec.categories.index(name)
            rank = ranks[:, :, category_idx, None]
            blocks.append((rank == np.arange(n_levels[category_idx])) & (rank > 0))
        else:
            blocks.append(means[:, :, spec.measures.index(name), None])
    return np.concatenate(blocks, axis=2), offsets
