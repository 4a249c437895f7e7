"""Ridge regression with the penalty chosen by generalized cross-validation (Golub, Heath and Wahba 1979)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fitloom.functions.arrow import (
    build_keyed_schema,
    to_double_lists,
    to_doubles,
    to_lists,
    to_matrix,
)
from fitloom.functions.sql_text import array_sql, literal, quoted, struct_of
from fitloom.functions.values import finite_or_null
from fitloom.models.linear_scoring import register_sql_scorer
from fitloom.models.moments import unpack_scatter_matrices, compute_moments
from fitloom.models.spec import INTERCEPT, ModelSpec
from fitloom.operators.joins import lookup_join

DEFAULT_PENALTIES = tuple(step / 100 for step in range(51))
# An eigenvalue below this fraction of the largest makes the matrix near-singular, so penalty 0 is skipped.
_SINGULARITY_TOLERANCE = 1e-9
# A residual sum of squares below this fraction of the total sum of squares is treated as an exact fit.
_EXACT_FIT_TOLERANCE = 1e-9

_SLOPES_EXPR = (
    "zip_with(best.coefficients, scales, (coefficient, scale) -> coefficient / scale)"
)
_STEP_TYPE = "struct<step_no int, penalty double, df double, gcv double, r_square double, coefficients array<double>>"
_MODEL_SCHEMA = (
    "n bigint, status string, label_mean double, means array<double>, scales array<double>, "
    f"best {_STEP_TYPE}, path array<{_STEP_TYPE}>"
)


def fit_ridge(
    df: DataFrame,
    spec: ModelSpec,
    by: Sequence[str] = (),
    penalties: Sequence[float] = DEFAULT_PENALTIES,
) -> DataFrame:
    """Fit one model per group that has complete rows, using a single pass over the data for all penalties.

    Features are centred and divided by their population standard deviations, and `coefficients` are on
    that scale. Each model stores its `means` and `scales`, the full regularisation `path` and the `best` step
    (lowest GCV score, with ties broken by the smaller penalty). A group with a constant label or feature has
    status 'degenerate', an empty path and a null best step.
    """
    return solve_ridge(compute_moments(df, spec, by), spec, by, penalties)


def solve_ridge(
    cells: DataFrame,
    spec: ModelSpec,
    by: Sequence[str] = (),
    penalties: Sequence[float] = DEFAULT_PENALTIES,
) -> DataFrame:
    """Fit the same models as `fit_ridge` from pre-aggregated cells, one cell per group."""
    if spec.categories:
        raise ValueError("ridge regression takes numeric predictors only")
    if not penalties or min(penalties) < 0:
        raise ValueError("give at least one penalty, and none below 0")
    grid = np.sort(np.array(penalties, float))
    schema = build_keyed_schema(cells, by, _MODEL_SCHEMA)
    return cells.mapInArrow(
        lambda batches: (_fit_batch(b, by, len(spec.measures), grid) for b in batches),
        schema,
    )


def predict_ridge(
    df: DataFrame,
    models: DataFrame,
    spec: ModelSpec,
    by: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Add a `prediction` column using each group's best step. It is null for rows with a missing feature.

    Rows in groups without a valid model are dropped, or get a null prediction with `how='left'`.
    """
    model_struct = struct_of(
        {"label_mean": "label_mean", "means": "means", "slopes": _SLOPES_EXPR}
    )
    valid_models = models.filter("status = 'ok'").selectExpr(
        *map(quoted, by), f"{model_struct} AS _model"
    )
    effects = (
        f"_model.slopes[{i}] * ({quoted(name)} - _model.means[{i}])"
        for i, name in enumerate(spec.predictors)
    )
    prediction = finite_or_null(" + ".join(["_model.label_mean", *effects]))
    return lookup_join(df, valid_models, by, how).selectExpr(
        "* EXCEPT (_model)", f"{prediction} AS prediction"
    )


def register_ridge_scorer(
    name: str, models: DataFrame, spec: ModelSpec, key: str
) -> None:
    """Register the session SQL function `name(key, <predictors in order>)`. Keys without a valid model yield null."""
    mean_effects = (f"_slopes[{i}] * means[{i}]" for i in range(len(spec.predictors)))
    estimates = {INTERCEPT: " - ".join(["label_mean", *mean_effects])}
    estimates |= {
        predictor: f"_slopes[{i}]" for i, predictor in enumerate(spec.predictors)
    }
    terms = array_sql(
        struct_of({"term": literal(term), "estimate": value})
        for term, value in estimates.items()
    )
    valid_models = models.filter("status = 'ok'").dropna(subset=key)
    linear_models = valid_models.selectExpr(
        quoted(key), f"{_SLOPES_EXPR} AS _slopes", f"{terms} AS terms"
    )
    register_sql_scorer(
        name, linear_models, spec, dict.fromkeys(spec.predictors, "double"), key
    )


def _fit_batch(
    cells: pa.RecordBatch, by: Sequence[str], n_measures: int, penalties: np.ndarray
) -> pa.RecordBatch:
    n = cells["n"].to_numpy()
    means = to_matrix(cells["means"])
    scatter = unpack_scatter_matrices(to_matrix(cells["scatter"]), n_measures)
    with np.errstate(all="ignore"):
        std_devs = np.sqrt(np.einsum("mii->mi", scatter) / n[:, None])
        has_variance = (std_devs > 0).all(axis=1) & np.isfinite(scatter).all(
            axis=(1, 2)
        )
        metrics, coefficients, valid_steps = _compute_ridge_paths(
            n,
            np.where(has_variance[:, None, None], scatter, np.eye(n_measures)),
            penalties,
        )
    valid_steps &= has_variance[:, None]
    is_fitted = valid_steps.any(axis=1)
    step_no = np.tile(np.arange(len(penalties), dtype=np.int32), len(n))
    fields = {
        "step_no": pa.array(step_no),
        "penalty": pa.array(penalties[step_no]),
        **{name: to_doubles(values.ravel()) for name, values in metrics.items()},
        "coefficients": to_double_lists(coefficients.reshape(-1, n_measures - 1)),
    }
    steps = pa.record_batch(fields).to_struct_array()
    best_step = np.where(valid_steps, metrics["gcv"], np.inf).argmin(axis=1)
    model_columns = {
        "n": cells["n"],
        "status": pa.array(np.where(is_fitted, "ok", "degenerate")),
        "label_mean": to_doubles(means[:, -1]),
        "means": to_double_lists(means[:, :-1]),
        "scales": to_double_lists(std_devs[:, :-1]),
        "best": steps.take(
            pa.array(np.arange(len(n)) * len(penalties) + best_step, mask=~is_fitted)
        ),
        "path": to_lists(steps.filter(valid_steps.ravel()), valid_steps.sum(axis=1)),
    }
    return pa.record_batch({key: cells[key] for key in by} | model_columns)


def _compute_ridge_paths(
    n: np.ndarray, scatter: np.ndarray, penalties: np.ndarray
) -> tuple[dict, np.ndarray, np.ndarray]:
    """Return metrics, coefficients and a validity mask by model and penalty, using one eigendecomposition per model."""
    scales = np.sqrt(np.einsum("mii->mi", scatter)[:, :-1] / n[:, None])
    total_ss = scatter[:, -1, -1, None]
    n_features = scales.shape[1]
    eigenvalues, eigenvectors = np.linalg.eigh(
        scatter[:, :-1, :-1] / scales[:, :, None] / scales[:, None, :]
    )
    # Eigenvalues are in ascending order, and n centred rows have rank at most n - 1.
    within_rank = np.arange(n_features, 0, -1) < n[:, None]
    eigenvalues = np.where(within_rank, np.maximum(eigenvalues, 0), 0)[:, None, :]
    loadings = np.where(
        within_rank,
        np.einsum("mfa,mf->ma", eigenvectors, scatter[:, :-1, -1] / scales),
        0,
    )[:, None, :]
    ridge_eigenvalues = eigenvalues + penalties[:, None]
    rotated_coefs = loadings / ridge_eigenvalues

    # The residual sum of squares is the unpenalised residual from the well-conditioned components, plus their
    # shrinkage loss, minus what the near-singular components explain. This order preserves precision in near-exact fits.
    well_conditioned = eigenvalues >= _SINGULARITY_TOLERANCE * eigenvalues[:, :, -1:]
    explained_ss = np.where(well_conditioned, loadings**2 / eigenvalues, 0)
    has_residual_dof = well_conditioned.sum(axis=2) < n[:, None] - 1
    unexplained_ss = np.where(has_residual_dof, total_ss - explained_ss.sum(axis=2), 0)
    shrinkage_loss = (explained_ss * (penalties[:, None] / ridge_eigenvalues) ** 2).sum(
        axis=2
    )
    near_singular_ss = np.where(
        well_conditioned, 0, rotated_coefs**2 * (ridge_eigenvalues + penalties[:, None])
    ).sum(axis=2)
    residual_ss = unexplained_ss + shrinkage_loss - near_singular_ss
    residual_ss[residual_ss < _EXACT_FIT_TOLERANCE * total_ss] = 0

    effective_dof = (eigenvalues / ridge_eigenvalues).sum(axis=2)
    metrics = {
        "df": effective_dof,
        "gcv": residual_ss / (n[:, None] - effective_dof) ** 2,
        "r_square": (rotated_coefs * loadings).sum(axis=2) ** 2
        / (total_ss * (rotated_coefs**2 * eigenvalues).sum(axis=2)),
    }
    return (
        metrics,
        rotated_coefs @ eigenvectors.transpose(0, 2, 1),
        well_conditioned.all(axis=2) | (penalties > 0),
    )
