"""Sufficient statistics for linear models, computed with a native Spark aggregation.

Rows are aggregated into *cells*, one per model and combination of category levels. A cell holds the row count `n`,
the `means` of the spec's measures and their `scatter` matrix: centred sums of products, stored as the upper triangle
in row-major order. Dummy columns are constant within a cell, so the cells determine the fit and individual rows
are never dummy-coded. Partial aggregation reduces the data before the shuffle, regardless of group size.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fitloom.functions.sql_text import alias_expressions, array_sql, literal, quoted
from fitloom.models.spec import ModelSpec
from fitloom.operators.joins import lookup_join
from fitloom.plans.lineage import (
    checkpoint_with_metrics,
    checkpoint,
    materialise_small_result,
)

# A model's rows are re-aggregated if the estimated relative rounding error of its variances exceeds this.
_MAX_ROUNDING_ERROR = 1e-10
# Rounding error grows with the square root of the rows summed per task, at most about a million. Small models
# are often ill-conditioned, so they are treated as having at least 10,000 rows.
_ERROR_GROWTH_EXPR = "sqrt(greatest(least(n, 1000000), 10000))"
# Up to this many cells are coalesced into one partition, so that grouping them by model avoids a shuffle.
_SMALL_CELL_COUNT = 2_000


def compute_moments(
    df: DataFrame,
    spec: ModelSpec,
    by: Sequence[str] = (),
    weight_col: str | None = None,
    min_rows: int = 0,
) -> DataFrame:
    """Aggregate complete rows into checkpointed cells. `weight_col` names an integer column of frequency weights.

    Raw sums of products are several times faster than `covar_pop`, but lose precision when a column's
    spread is tiny relative to its mean. Only the affected models get a second pass, centred on their
    cell means. Models with fewer than `min_rows` rows skip the second pass.
    """
    keys = [*by, *spec.categories]
    complete_df = spec.complete_cases(df)
    frequency = f"bigint({quoted(weight_col) if weight_col else 1})"
    # Values are never null here; coalesce marks them non-nullable, which removes null checks from the generated sums.
    values = [f"coalesce(double({quoted(name)}), 0D)" for name in spec.measures]
    initial_cells = _aggregate_moments(
        complete_df, keys, frequency, values, origin=["0D"] * len(values)
    )
    cells, metrics = checkpoint_with_metrics(
        initial_cells,
        n_cells="count(*)",
        n_doubtful="count_if(array_max(_excess_error) > 0)",
    )
    if metrics["n_cells"] <= _SMALL_CELL_COUNT:
        cells = cells.coalesce(1)

    imprecise_models = (
        _find_imprecise_models(cells, by, len(values), min_rows)
        if metrics["n_doubtful"]
        else None
    )
    if imprecise_models is not None:
        approx_means = lookup_join(cells, imprecise_models, by, "left_semi").selectExpr(
            *map(quoted, keys), "means AS _origin"
        )
        recomputed_cells = _aggregate_moments(
            lookup_join(complete_df, approx_means, keys),
            keys,
            frequency,
            values,
            _array_element_exprs("_origin", len(values)),
        )
        cells = checkpoint(
            lookup_join(cells, imprecise_models, by, "left_anti").unionByName(
                recomputed_cells
            )
        )
    return cells.drop("_excess_error")


def merge_moments(
    cells: DataFrame, spec: ModelSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Roll cells up to the `by` grouping, equivalent to running `compute_moments` on their underlying rows."""
    keys = [*by, *spec.categories]
    n_measures = len(spec.measures)
    means = _array_element_exprs("means", n_measures)
    scatter = _array_element_exprs("scatter", len(scatter_index_pairs(n_measures)))
    min_means = cells.groupBy(*keys).agg(
        expr(array_sql(f"min({mean})" for mean in means)).alias("_origin")
    )
    merged = _aggregate_moments(
        lookup_join(cells, min_means, keys),
        keys,
        "n",
        means,
        _array_element_exprs("_origin", n_measures),
        scatter,
    )
    return merged.drop("_excess_error")


def scatter_index_pairs(n_measures: int) -> list[tuple[int, int]]:
    """Return the pair of measure indices for each element of the packed `scatter` array."""
    return [(i, j) for i in range(n_measures) for j in range(i, n_measures)]


def unpack_scatter_matrices(packed_scatter: np.ndarray, n_measures: int) -> np.ndarray:
    """Expand stacked upper-triangle `scatter` arrays into stacked symmetric matrices."""
    packed_idx = np.empty((n_measures, n_measures), int)
    for index, (i, j) in enumerate(scatter_index_pairs(n_measures)):
        packed_idx[i, j] = packed_idx[j, i] = index
    return packed_scatter[..., packed_idx]


def _aggregate_moments(
    df: DataFrame,
    keys: Sequence[str],
    frequency: str,
    values: Sequence[str],
    origin: Sequence[str],
    within_scatter: Sequence[str] = (),
) -> DataFrame:
    """Aggregate rows or partial aggregates into cells.

    Each input row represents `frequency` observations with mean `values` and optional `within_scatter`.
    Sums are centred on `origin`, which must be constant within a cell. For each measure, `_excess_error` is
    the estimated rounding error of its scatter minus the tolerance.
    """
    pairs = scatter_index_pairs(len(values))
    offsets = [f"_offset{i}" for i in range(len(values))]
    products = [f"{frequency} * {offsets[i]} * {offsets[j]}" for i, j in pairs]
    if within_scatter:
        products = [
            f"{product} + {scatter}"
            for product, scatter in zip(products, within_scatter)
        ]
    agg_exprs = {
        "n": f"sum({frequency})",
        "_origins": array_sql(
            f"min({centre})" if centre != "0D" else centre for centre in origin
        ),
        "_sums": array_sql(f"sum({frequency} * {offset})" for offset in offsets),
        "_products": array_sql(f"sum({product})" for product in products),
        # Detect constant measures: their scatter must be exactly 0, but the sums would leave rounding error.
        "_lows": array_sql(f"min({offset})" for offset in offsets),
        "_varies": array_sql(
            "true" if within_scatter else f"min({offset}) < max({offset})"
            for offset in offsets
        ),
    }
    centred = df.selectExpr(
        "*",
        *(
            f"{value} - {centre} AS {name}"
            for value, centre, name in zip(values, origin, offsets)
        ),
    )
    sums = (
        centred.groupBy(*keys)
        .agg(*map(expr, alias_expressions(agg_exprs)))
        .filter("n > 0")
    )

    sums_of_squares = array_sql(
        f"_products[{pairs.index((i, i))}]" for i in range(len(values))
    )
    error = f"square * {2**-53}D * {_ERROR_GROWTH_EXPR}"
    tolerance = f"{_MAX_ROUNDING_ERROR}D * (square - _sums[i] / n * _sums[i])"
    return sums.selectExpr(
        *map(quoted, keys),
        "n",
        "transform(_origins, (origin, i) -> origin + if(_varies[i], _sums[i] / n, _lows[i])) AS means",
        f"""zip_with(_products, {literal(pairs)}, (product, pair) ->
            if(_varies[pair[0]] AND _varies[pair[1]], product - _sums[pair[0]] / n * _sums[pair[1]], 0D)
        ) AS scatter""",
        f"transform({sums_of_squares}, (square, i) -> if(_varies[i], {error} - {tolerance}, 0D)) AS _excess_error",
    )


def _find_imprecise_models(
    cells: DataFrame, by: Sequence[str], n_measures: int, min_rows: int
) -> DataFrame | None:
    """Return the keys of models whose total rounding error exceeds the tolerance, or None if there are none."""
    max_excess_error = f"array_max({array_sql(f'sum({excess})' for excess in _array_element_exprs('_excess_error', n_measures))})"
    models = cells.groupBy(*by).agg(
        expr(f"{max_excess_error} > 0 AND sum(n) >= {min_rows} AS _imprecise")
    )
    imprecise_models = models.filter("_imprecise")
    return (
        None
        if imprecise_models.isEmpty()
        else materialise_small_result(imprecise_models)
    )


def _array_element_exprs(array_expr: str, length: int) -> list[str]:
    return [f"{array_expr}[{index}]" for index in range(length)]
