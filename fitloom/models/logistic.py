"""Maximum-likelihood logistic regression, fitted per table or per group.

Each Newton step is one aggregation over the rows of all unconverged groups. Passes over the data dominate the cost,
so the solver is warm-started from a pilot fit on a bounded sample of each group, and each group's most extreme
outliers are split off for `newton` to evaluate exactly. Both only speed up convergence: estimates, standard errors
and likelihoods use all rows. As in least squares, rows are aggregated per combination of levels, not dummy-coded.
"""

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, rand, row_number

from fitloom.functions.arrow import arrow_schema, build_keyed_schema, to_matrix
from fitloom.functions.distributions import normal_p_value
from fitloom.functions.draws import DEFAULT_SEED
from fitloom.functions.sql_text import (
    alias_expressions,
    and_conditions,
    array_sql,
    literal,
    quoted,
    struct_of,
)
from fitloom.functions.values import finite_or_null, safe_divide, zero_below
from fitloom.models import newton
from fitloom.models.least_squares import MIN_P_VALUE, explode_terms
from fitloom.models.linear_scoring import predict
from fitloom.models.moments import unpack_scatter_matrices, scatter_index_pairs
from fitloom.models.spec import INTERCEPT, ModelSpec
from fitloom.operators.joins import join_per_group, lookup_join
from fitloom.plans.lineage import cached, materialise_small_result

PILOT_ROWS = 100_000
# Limit on distinct outlier rows per group. Any excess is aggregated with the inliers, which takes more passes.
MAX_OUTLIER_ROWS = 500
_IS_RUNNING_EXPR = "(_search.status = 'running')"
_OUTLIERS_TYPE = "array<struct<values array<double>, slots array<int>, y double, copies bigint, distance double>>"

_log = logging.getLogger(__name__)


def fit_logistic(
    df: DataFrame, spec: ModelSpec, by: Sequence[str] = (), pilot_rows: int = PILOT_ROWS
) -> DataFrame:
    """Fit one model per group, using its complete rows with label 0 or 1.

    The model table contains `by`, `n`, `status`, `log_likelihood` and `terms`, named as in least squares. Fit
    statistics are null unless the status is 'ok'. The status is 'no_fit' when there is no unique finite solution:
    a class is missing from the group or from any level, or the predictors separate the classes or are collinear.
    """
    columns = {"_y": f"double({quoted(spec.label)})"}
    columns |= {
        alias: f"double({quoted(name)})"
        for alias, name in zip(_values(spec), spec.numeric)
    }
    columns |= {f"_level{k}": quoted(name) for k, name in enumerate(spec.categories)}
    labelled = spec.complete_cases(df).filter(f"{quoted(spec.label)} IN (0, 1)")
    with cached(
        labelled.selectExpr(*map(quoted, by), *alias_expressions(columns))
    ) as training_df:
        group_stats = materialise_small_result(
            _compute_group_stats(training_df, spec, by)
        )
        states = _separate_outliers(
            training_df,
            materialise_small_result(
                _start(training_df, group_stats, spec, by, pilot_rows)
            ),
            spec,
            by,
        )
        while not states.filter(_IS_RUNNING_EXPR).isEmpty():
            _log.info("logistic regression of %s: Newton step", spec.label)
            states = materialise_small_result(
                _run_newton_step(training_df, states, spec, by).unionByName(
                    states.filter(f"NOT {_IS_RUNNING_EXPR}")
                )
            )
    return _build_model_table(
        states.unionByName(
            group_stats.filter("NOT _overlap"), allowMissingColumns=True
        ),
        spec,
        by,
    )


def compute_wald_tests(models: DataFrame) -> DataFrame:
    """Return one row per model and non-baseline term, with `z_value`, the two-sided `p_value` and `odds_ratio`."""
    terms = explode_terms(models).selectExpr(
        "*",
        f"{safe_divide('estimate', 'std_error')} AS z_value",
        f"{finite_or_null('exp(estimate)')} AS odds_ratio",
    )
    wald_tests = terms.withColumn("p_value", normal_p_value("z_value"))
    return wald_tests.withColumn("p_value", F.expr(zero_below("p_value", MIN_P_VALUE)))


def predict_probability(
    df: DataFrame, models: DataFrame, spec: ModelSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Add the `probability` of label 1 and the predicted label `pred_label`.

    Both are null if the row has no model, a missing predictor or an unseen level.
    """
    scored = predict(df, models, spec, by).withColumnRenamed("prediction", "_log_odds")
    return scored.selectExpr(
        "* EXCEPT (_log_odds)",
        "1 / (1 + exp(-_log_odds)) AS probability",
        "int(probability > 0.5D) AS pred_label",
    )


def _values(spec: ModelSpec) -> list[str]:
    return [f"_x{i}" for i in range(len(spec.numeric))]


def _category_offset_expr(spec: ModelSpec, category_idx: int) -> str:
    """Build SQL for the coefficient index of a category's first non-baseline level.

    An index one past the last category gives the total number of terms.
    """
    return " + ".join(
        [
            str(1 + len(spec.numeric)),
            *(f"size(_levels{k}) - 1" for k in range(category_idx)),
        ]
    )


def _slots(spec: ModelSpec) -> list[str]:
    """Build SQL for the coefficient index (slot) of each of a row's levels, or -1 for a baseline."""
    return [
        f"if(_level{k} = _levels{k}[0], -1, {_category_offset_expr(spec, k)} + int(array_position(_levels{k}, _level{k})) - 2)"
        for k in range(len(spec.categories))
    ]


def _distance(values: Sequence[str]) -> str:
    """Build SQL for the largest absolute deviation of any value from its median, in units of `_spread`."""
    deviations = (
        f"abs({value} - _median[{i}]) / _spread[{i}]" for i, value in enumerate(values)
    )
    return f"least(greatest({', '.join(['0D', '0D', *deviations])}), 1e300D)"


def _typed_array(elements: Sequence[str], element_type: str = "double") -> str:
    return f"cast({array_sql(elements)} AS array<{element_type}>)"


def _compute_group_stats(
    df: DataFrame, spec: ModelSpec, by: Sequence[str]
) -> DataFrame:
    """Compute each group's row count `n`, positive-label `_rate`, category levels and numeric ranges.

    `_overlap` is true if both classes are present and their ranges overlap on every numeric predictor.
    """
    overlap_conditions = (
        f"max(if(_y = {y}, {x}, NULL)) > min(if(_y != {y}, {x}, NULL))"
        for x in _values(spec)
        for y in (0, 1)
    )
    agg_exprs = {
        "n": "count(*)",
        "_rate": "avg(_y)",
        "_overlap": f"coalesce({and_conditions(['min(_y) < max(_y)', *overlap_conditions])}, false)",
        "_lows": _typed_array([f"min({x})" for x in _values(spec)]),
        "_highs": _typed_array([f"max({x})" for x in _values(spec)]),
        **{
            f"_levels{k}": f"sort_array(collect_set(_level{k}))"
            for k in range(len(spec.categories))
        },
    }
    return df.groupBy(*by).agg(*map(F.expr, alias_expressions(agg_exprs)))


def _start(
    df: DataFrame,
    group_stats: DataFrame,
    spec: ModelSpec,
    by: Sequence[str],
    pilot_rows: int,
) -> DataFrame:
    """Return the groups whose classes overlap, with starting values estimated from a sample of each.

    These are the sample's `_median` and `_spread` and, if the pilot fit converges, its `_pilot` coefficients
    relative to `_centre`.
    """
    pilot_columns = ("_median", "_spread", "_centre", "_pilot")
    schema = build_keyed_schema(
        df, by, ", ".join(f"{name} array<double>" for name in pilot_columns)
    )

    def fit_pilot(sample: pa.Table) -> pa.Table:
        x = to_matrix(sample["_values"])
        n_terms = sample["_n_terms"][0].as_py()
        median, spread = newton.estimate_location_and_scale(x)
        clipped = np.clip(x - median, -newton.REACH * spread, newton.REACH * spread)
        design = _build_design_matrix(clipped, to_matrix(sample["_slots"]), n_terms)
        shift, coefs = newton.pilot(
            newton.Rows(design, 2 * sample["_y"].to_numpy() - 1, np.ones(len(x))),
            len(median),
        )
        pilot_arrays = [
            pa.array([values], pa.list_(pa.float64()))
            for values in (median, spread, median + shift, coefs)
        ]
        return pa.table([*(sample[key][:1] for key in by), *pilot_arrays], schema.names)

    # Generate the random values before the join, where a retried task still reads the same rows in the same order.
    joined = lookup_join(df.withColumn("_draw", rand(DEFAULT_SEED)), group_stats, by)
    sample = joined.filter(f"_overlap AND _draw * n < {pilot_rows}").selectExpr(
        *map(quoted, by),
        "_y",
        f"{_typed_array(_values(spec))} AS _values",
        f"{_typed_array(_slots(spec), 'int')} AS _slots",
        f"{_category_offset_expr(spec, len(spec.categories))} AS _n_terms",
    )
    pilot_fits = sample.groupBy(*by).applyInArrow(fit_pilot, schema)
    initial_states = join_per_group(
        group_stats.filter("_overlap"), pilot_fits, by, "left"
    )
    defaults = {
        "_median": f"array_repeat(0D, {len(spec.numeric)})",
        "_spread": f"array_repeat(1D, {len(spec.numeric)})",
    }
    return initial_states.withColumns(
        {name: coalesce(name, F.expr(default)) for name, default in defaults.items()}
    )


def _separate_outliers(
    df: DataFrame, initial_states: DataFrame, spec: ModelSpec, by: Sequence[str]
) -> DataFrame:
    """Collect each group's outliers (distance above `_cutoff`) into `_extreme` and initialise its `_search` state.

    Also add `_scale`, the power of two that inlier values are divided by to keep their squares within double range.
    """
    bounds = (
        [f"{column}[{i}]" for i in range(len(spec.numeric))]
        for column in ("_lows", "_highs")
    )
    if initial_states.filter(
        f"greatest({', '.join(map(_distance, bounds))}) > {newton.REACH}"
    ).isEmpty():
        initial_states = initial_states.selectExpr(
            "*", "NULL AS _cutoff", "NULL AS _extreme"
        )
    else:
        initial_states = join_per_group(
            initial_states,
            _find_outlier_rows(lookup_join(df, initial_states, by), spec, by),
            by,
            "left",
        )
    n_slopes_expr = f"{_category_offset_expr(spec, len(spec.categories))} - 1"
    intercept_only = (
        f"array_prepend(array_repeat(0D, {n_slopes_expr}), ln(_rate / (1 - _rate)))"
    )
    scale_expr = "greatest(spread * sqrt(coalesce(_cutoff, 1)), -_lows[i] / 1e300, _highs[i] / 1e300)"
    search_fields = {
        "status": "'running'",
        "centre": "zip_with(coalesce(_centre, _median), _scale, (centre, scale) -> centre / scale)",
        "point": f"coalesce(transform(_pilot, (b, i) -> b * coalesce(get(_scale, i - 1), 1)), {intercept_only})",
        "accepted": intercept_only,
        "log_likelihood": "n * (_rate * ln(_rate) + (1 - _rate) * ln(1 - _rate))",
        "std_errors": "cast(NULL AS array<double>)",
    }
    state_exprs = {
        "_search": f"cast({struct_of(search_fields)} AS {newton.SEARCH_STATE_TYPE})",
        "_extreme": f"cast(coalesce(_extreme, array()) AS {_OUTLIERS_TYPE})",
        "_cutoff": f"coalesce(_cutoff, {literal(newton.REACH)})",
    }
    with_scale = initial_states.withColumn(
        "_scale",
        F.expr(f"transform(_spread, (spread, i) -> pow(2, floor(log2({scale_expr}))))"),
    )
    return materialise_small_result(
        with_scale.withColumns(
            {name: F.expr(expr) for name, expr in state_exprs.items()}
        )
    )


def _find_outlier_rows(df: DataFrame, spec: ModelSpec, by: Sequence[str]) -> DataFrame:
    row_fields = {
        "values": _typed_array(_values(spec)),
        "slots": _typed_array(_slots(spec), "int"),
        "y": "_y",
    }
    distance = F.expr(_distance(_values(spec))).alias("_distance")
    grouped_outliers = df.filter(distance > newton.REACH).groupBy(
        *by, F.expr(struct_of(row_fields)).alias("_row"), distance
    )
    distance_rank = row_number().over(
        Window.partitionBy(*by).orderBy(desc("_distance"))
    )
    ranked_outliers = grouped_outliers.agg(F.expr("count(*) AS _copies")).withColumn(
        "_place", distance_rank
    )
    cutoff_expr = f"max(if(_place > {MAX_OUTLIER_ROWS}, _distance, {literal(newton.REACH)})) AS _cutoff"
    return (
        ranked_outliers.filter(f"_place <= {MAX_OUTLIER_ROWS + 1}")
        .groupBy(*by)
        .agg(
            F.expr(cutoff_expr),
            F.expr("collect_list(struct(_row.*, _copies, _distance)) AS _extreme"),
        )
        .withColumn(
            "_extreme", F.expr("filter(_extreme, row -> row._distance > _cutoff)")
        )
    )


def _run_newton_step(
    df: DataFrame, states: DataFrame, spec: ModelSpec, by: Sequence[str]
) -> DataFrame:
    """Evaluate each running group's current coefficients on its inliers and update its search state."""
    term_idx = range(1 + len(spec.numeric))
    slot_exprs = {f"_slot{k}": expr for k, expr in enumerate(_slots(spec))}
    effects = [f"_search.point[{i}] * _z{i}" for i in term_idx] + [
        f"nvl(get(_search.point, {k}), 0)" for k in slot_exprs
    ]
    inliers = lookup_join(df, states, by).filter(
        f"{_IS_RUNNING_EXPR} AND {_distance(_values(spec))} <= _cutoff"
    )
    scored = inliers.selectExpr(
        *map(quoted, by),
        "_y",
        *alias_expressions(slot_exprs),
        "1D AS _z0",
        *(
            f"{x} / _scale[{i}] - _search.centre[{i}] AS _z{i + 1}"
            for i, x in enumerate(_values(spec))
        ),
        f"(2 * _y - 1) * ({' + '.join(effects)}) AS _margin",
        "exp(-abs(_margin)) AS _odds",
        "(2 * _y - 1) * if(_margin > 0, _odds, 1) / (1 + _odds) AS _residual",
        "_odds / (1 + _odds) / (1 + _odds) AS _weight",
    )
    agg_exprs = {
        "slots": _typed_array([*slot_exprs], "int"),
        "classes": "array(count_if(_y = 0), count_if(_y = 1))",
        "log_likelihood": "sum(least(_margin, 0) - log1p(_odds))",
        "gradient": array_sql(f"sum(_residual * _z{i})" for i in term_idx),
        "information": array_sql(
            f"sum(_weight * _z{i} * _z{j})"
            for i, j in scatter_index_pairs(len(term_idx))
        ),
        "extents": array_sql(f"max(if(_weight > 0, abs(_z{i}), 0))" for i in term_idx),
    }
    cells = scored.groupBy(*by, *slot_exprs).agg(
        F.expr(f"if(count(*) > 0, array({struct_of(agg_exprs)}), NULL) AS _cells")
    )
    if slot_exprs:
        cells = cells.groupBy(*by).agg(
            F.expr("flatten(collect_list(_cells)) AS _cells")
        )
    search_type = arrow_schema(f"_search {newton.SEARCH_STATE_TYPE}").field(0).type

    def advance_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        groups = zip(
            *(
                batch[name].to_pylist()
                for name in ("_search", "_cells", "_extreme", "_scale")
            )
        )
        updated_states = pa.array(
            [
                asdict(_advance_search(newton.SearchState(**search), *args))
                for search, *args in groups
            ],
            search_type,
        )
        return batch.drop_columns(["_search", "_cells"]).append_column(
            "_search", updated_states
        )

    schema = build_keyed_schema(
        states, states.drop("_search").columns, f"_search {newton.SEARCH_STATE_TYPE}"
    )
    states_with_cells = join_per_group(
        states.filter(_IS_RUNNING_EXPR), cells, by, "left"
    )
    return states_with_cells.mapInArrow(
        lambda batches: map(advance_batch, batches), schema
    )


def _advance_search(
    search: newton.SearchState,
    cells: list[dict] | None,
    outliers: list[dict],
    scale: list[float],
) -> newton.SearchState:
    n_terms = len(search.point)
    n_dense_terms = 1 + len(scale)
    log_likelihood = 0.0
    gradient = np.zeros(n_terms)
    information = np.zeros((n_terms, n_terms))
    extents = np.append(np.zeros(n_dense_terms), np.ones(n_terms - n_dense_terms))
    labels_by_level = defaultdict(set)
    for cell in cells or ():
        # Within a cell, the dummy column for each of its levels equals the intercept column.
        term_idx = [
            *range(n_dense_terms),
            *(slot for slot in cell["slots"] if slot >= 0),
        ]
        source_idx = [i if i < n_dense_terms else 0 for i in term_idx]
        log_likelihood += cell["log_likelihood"]
        gradient[term_idx] += np.take(cell["gradient"], source_idx)
        information[np.ix_(term_idx, term_idx)] += unpack_scatter_matrices(
            np.array(cell["information"]), n_dense_terms
        )[source_idx][:, source_idx]
        extents[:n_dense_terms] = np.maximum(extents[:n_dense_terms], cell["extents"])
        for level in enumerate(cell["slots"]):
            labels_by_level[level].update(np.flatnonzero(cell["classes"]))
    design = np.zeros((len(outliers), n_terms))
    for row_idx, row in enumerate(outliers):
        values = np.divide([row["values"]], scale) - search.centre
        design[row_idx] = _build_design_matrix(
            values, np.array([row["slots"]], int), n_terms
        )
        for level in enumerate(row["slots"]):
            labels_by_level[level].add(row["y"])
    if any(len(labels) < 2 for labels in labels_by_level.values()):
        return replace(search, status="no_fit")
    y, counts = (np.array([row[name] for row in outliers]) for name in ("y", "copies"))
    totals = newton.LikelihoodTotals(log_likelihood, gradient, information, extents)
    return newton.advance(search, totals, newton.Rows(design, 2 * y - 1, counts))


def _build_design_matrix(
    values: np.ndarray, slots: np.ndarray, n_terms: int
) -> np.ndarray:
    """Build a dummy-coded design matrix. Baselines (slot -1) write to an extra last column, which is dropped."""
    design = np.zeros((len(values), n_terms + 1), order="F")
    design[:, 0], design[:, 1 : 1 + values.shape[1]] = 1, values
    np.put_along_axis(design, slots, 1, axis=1)
    return design[:, :-1]


def _build_model_table(
    states: DataFrame, spec: ModelSpec, by: Sequence[str]
) -> DataFrame:
    def build_term_expr(
        name: str, slot: str, scale: str = "1", shift: str = "0"
    ) -> str:
        stat_exprs = {
            "estimate": f"get(_search.point, {slot}) - {shift}",
            "std_error": f"get(_search.std_errors, {slot})",
        }
        unscaled = {
            key: f"if(_search.status = 'ok', ({expr}) / {scale}, NULL)"
            for key, expr in stat_exprs.items()
        }
        return struct_of({"term": name, "baseline": f"{slot} < 0", **unscaled})

    intercept_shift = " + ".join(
        [
            "0",
            *(
                f"_search.point[{i + 1}] * _search.centre[{i}]"
                for i in range(len(spec.numeric))
            ),
        ]
    )
    term_exprs = {
        INTERCEPT: f"array({build_term_expr(literal(INTERCEPT), '0', shift=f'({intercept_shift})')})"
    }
    for i, name in enumerate(spec.numeric):
        term_exprs[name] = (
            f"array({build_term_expr(literal(name), str(i + 1), scale=f'_scale[{i}]')})"
        )
    for k, name in enumerate(spec.categories):
        level_expr = build_term_expr(
            f"{literal(name + '=')} || string(level)",
            f"if(rank = 0, -1, {_category_offset_expr(spec, k)} + rank - 1)",
        )
        term_exprs[name] = f"transform(_levels{k}, (level, rank) -> {level_expr})"
    return states.selectExpr(
        *map(quoted, by),
        "n",
        "coalesce(_search.status, 'no_fit') AS status",
        "if(_search.status = 'ok', _search.log_likelihood, NULL) AS log_likelihood",
        f"concat({', '.join(term_exprs[name] for name in (INTERCEPT, *spec.predictors))}) AS terms",
    )
