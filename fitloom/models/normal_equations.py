"""Dense solver that computes least-squares estimates from aggregated cells.

Arrays are batched along a leading model axis, so a task solves thousands of models without a Python loop.
"""

from typing import NamedTuple

import numpy as np

# A term is dropped as collinear if the earlier terms leave less than this fraction of its variance unexplained.
DEPENDENCE_TOLERANCE = 1e-9
# Below this fraction of unexplained label variance, a fit is indistinguishable from exact in double precision.
_EXACT_FIT_TOLERANCE = 1e-14


class Solution(NamedTuple):
    """Slopes and inverse scatter matrix (both 0 for terms that are not `kept`), and the residual sum of squares."""

    slopes: np.ndarray
    inverse: np.ndarray
    kept: np.ndarray
    residual_squares: np.ndarray


class Estimates(NamedTuple):
    """Coefficients (intercept first) and their variances divided by the residual variance; NaN for dropped terms."""

    values: np.ndarray
    leverages: np.ndarray
    n_estimated: np.ndarray
    residual_squares: np.ndarray
    total_squares: np.ndarray


def combine_cells(
    counts: np.ndarray,
    cell_means: np.ndarray,
    within_scatter: np.ndarray,
    numeric_indices: list[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each model's means and total scatter matrix (between-cell plus within-cell scatter).

    `numeric_indices` lists the design columns that vary within a cell. Means are shifted by those of the
    first cell so that the scatter of a constant column is exactly 0.
    """
    offsets = cell_means - cell_means[:, :1]
    mean_offset = np.einsum("mc,mcp->mp", counts, offsets) / counts.sum(
        axis=1, keepdims=True
    )
    deviations = offsets - mean_offset[:, None]
    scatter = (deviations * counts[:, :, None]).transpose(0, 2, 1) @ deviations
    scatter[:, np.array(numeric_indices)[:, None], numeric_indices] += within_scatter
    return cell_means[:, 0] + mean_offset, scatter


def solve(
    scatter: np.ndarray, max_terms: np.ndarray, variances: np.ndarray | None = None
) -> Solution:
    """Regress the last column on the others with the sweep operator (Goodnight 1979), on the correlation scale.

    Terms are swept in order, so the later of two collinear terms is dropped. If other effects have already
    been partialled out of `scatter`, pass its original diagonal as `variances`.
    """
    n_terms = scatter.shape[1] - 1
    if variances is None:
        variances = np.einsum("mii->mi", scatter)
    scale = np.sqrt(np.where(variances > 0, variances, 1))
    swept = scatter / scale[:, :, None] / scale[:, None, :]
    kept = np.zeros((len(scatter), n_terms), bool)
    for term in range(n_terms):
        kept[:, term] = (swept[:, term, term] >= DEPENDENCE_TOLERANCE) & (
            kept.sum(axis=1) < max_terms
        )
        # An infinite pivot zeroes the term's row and column and leaves the other entries unchanged.
        pivot = np.where(kept[:, term], swept[:, term, term], np.inf)
        ratios = swept[:, term] / pivot[:, None]
        swept -= ratios[:, :, None] * swept[:, None, term]
        swept[:, term, :] = swept[:, :, term] = ratios
        swept[:, term, term] = -1 / pivot
    term_scale = scale[:, :n_terms]
    unexplained = swept[:, n_terms, n_terms]
    return Solution(
        slopes=swept[:, n_terms, :n_terms] * scale[:, n_terms:] / term_scale,
        inverse=-swept[:, :n_terms, :n_terms]
        / term_scale[:, :, None]
        / term_scale[:, None, :],
        kept=kept,
        residual_squares=np.where(unexplained < _EXACT_FIT_TOLERANCE, 0, unexplained)
        * variances[:, n_terms],
    )


def estimate(n: np.ndarray, means: np.ndarray, scatter: np.ndarray) -> Estimates:
    """Estimate the slopes with `solve` and add the intercept."""
    fit = solve(scatter, max_terms=n - 1)
    x_means = means[:, :-1]
    intercept = means[:, -1] - (x_means * fit.slopes).sum(axis=1)
    intercept_leverage = 1 / n + np.einsum(
        "mi,mij,mj->m", x_means, fit.inverse, x_means
    )
    return Estimates(
        values=np.column_stack([intercept, np.where(fit.kept, fit.slopes, np.nan)]),
        leverages=np.column_stack(
            [
                intercept_leverage,
                np.where(fit.kept, np.einsum("mii->mi", fit.inverse), np.nan),
            ]
        ),
        n_estimated=1 + fit.kept.sum(axis=1),
        residual_squares=fit.residual_squares,
        total_squares=scatter[:, -1, -1],
    )


def condition_number(n: float, means: np.ndarray, scatter: np.ndarray) -> float:
    """Return the 2-norm condition number of one model's unscaled design matrix, including the intercept.

    Uses the matrix's triangular factor, because the eigenvalues of X'X would lose half the significant digits.
    """
    factor = np.zeros((len(means) + 1, len(means) + 1))
    factor[0] = np.sqrt(n) * np.concatenate([[1], means])
    try:
        factor[1:, 1:] = np.linalg.cholesky(scatter).T
        return np.linalg.cond(factor)
    except np.linalg.LinAlgError:
        return np.nan
