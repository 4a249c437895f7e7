"""Newton updates for a single maximum-likelihood logistic regression, run between passes over its data.

Each pass aggregates the inliers into a quadratic approximation of the log-likelihood. That approximation is poor for
outliers: Newton's method would move their log-odds by about one per pass, when they may need to move by hundreds.
Outliers are therefore evaluated exactly in every step, and the many small iterations they need run in memory here
instead of as distributed passes.
"""

import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from fitloom.functions.arrow import tolerating_nan

# Outlier threshold: distance from the median, in units of the scale from `estimate_location_and_scale`.
REACH = 1e4
# Convergence tolerance on the largest change in log-odds per step, over rows with nonzero weight.
_TOLERANCE = 1e-7
# Steps below this size that have stopped shrinking are treated as rounding error.
_STALL_TOLERANCE = 1e-4
# Predictors are considered collinear if the condition number of the scaled information matrix exceeds this.
_MAX_CONDITION = 1e10
# Decreases in log-likelihood within this relative tolerance are treated as rounding error.
_LIKELIHOOD_TOLERANCE = 1e-9
# Enough iterations to cover the full range of doubles, first by halving and then by unit steps in log-odds.
_MAX_EXACT_STEPS = 5_000
_MAX_PILOT_STEPS = 60

SEARCH_STATE_TYPE = (
    "struct<status string, centre array<double>, point array<double>, accepted array<double>, "
    "log_likelihood double, std_errors array<double>>"
)


@dataclass(frozen=True)
class SearchState:
    """Solver state carried between passes.

    `point` is the next coefficient vector to evaluate, and `accepted` is the best so far, stored with its
    log-likelihood and standard errors. Coefficients are ordered as the intercept, the numeric predictors
    (scaled, then centred on `centre`) and the category levels.
    """

    status: str
    centre: list[float]
    point: list[float]
    accepted: list[float]
    log_likelihood: float
    std_errors: list[float] | None = None


class LikelihoodTotals(NamedTuple):
    """The log-likelihood, gradient and information matrix of the inliers at one coefficient vector.

    `extents` holds each term's maximum absolute value over rows with nonzero weight.
    """

    log_likelihood: float
    gradient: np.ndarray
    information: np.ndarray
    extents: np.ndarray


class Rows(NamedTuple):
    """Design matrix rows, with labels encoded as 1 or -1 in `sign` and frequency weights in `copies`."""

    design: np.ndarray
    sign: np.ndarray
    copies: np.ndarray

    def margins(self, coefs: np.ndarray) -> np.ndarray:
        """Return the log-odds of each row's observed label."""
        return self.sign * (self.design @ coefs)

    def log_likelihood(self, coefs: np.ndarray) -> float:
        """Return the total frequency-weighted log-likelihood of the rows."""
        margins = self.margins(coefs)
        return self.copies @ (
            np.minimum(margins, 0) - np.log1p(np.exp(-np.abs(margins)))
        )


class _Maximum(NamedTuple):
    """Optimisation result. The covariance of `point` is `factor.T @ factor`, kept factored because it may underflow."""

    point: np.ndarray
    log_likelihood: float
    factor: np.ndarray


@tolerating_nan
def advance(
    search: SearchState, totals: LikelihoodTotals, extreme: Rows
) -> SearchState:
    """Take one safeguarded Newton step from `search.point` and return the updated state."""
    coefs = np.array(search.point)
    accepted_coefs = np.array(search.accepted)
    log_likelihood = totals.log_likelihood + extreme.log_likelihood(coefs)
    if _is_worse(log_likelihood, search.log_likelihood):
        # Discard a pilot fit that is worse than the intercept-only model; halve a later step that overshot.
        backtracked = (
            accepted_coefs
            if search.std_errors is None
            else (coefs + accepted_coefs) / 2
        ).tolist()
        can_backtrack = backtracked != search.point and np.isfinite(backtracked).all()
        return (
            replace(search, point=backtracked)
            if can_backtrack
            else replace(search, status="no_fit")
        )
    optimum = _maximise_likelihood(coefs, totals, extreme, _MAX_EXACT_STEPS)
    # A likelihood above 0.5 means every row is classified correctly, which implies complete separation.
    if optimum is None or log_likelihood > -math.log(2):
        return replace(search, status="no_fit")
    change, previous_change = (
        np.abs([optimum.point - coefs, coefs - accepted_coefs]) @ totals.extents
    )
    has_converged = (
        change < _TOLERANCE or 0 < previous_change <= change < _STALL_TOLERANCE
    )
    # Recentre on the weighted mean of the predictors to keep the information matrix well conditioned.
    centre_shift = np.nan_to_num(
        totals.information[0, 1 : 1 + len(search.centre)] / totals.information[0, 0]
    )
    recentre, uncentre = (
        _recentring_matrix(shift, len(coefs))
        for shift in (centre_shift, np.negative(search.centre))
    )
    return SearchState(
        status="ok" if has_converged else "running",
        centre=(search.centre + centre_shift).tolist(),
        point=(recentre @ optimum.point).tolist(),
        accepted=(recentre @ coefs).tolist(),
        log_likelihood=optimum.log_likelihood if has_converged else log_likelihood,
        std_errors=np.hypot.reduce(
            np.abs(optimum.factor @ uncentre.T), axis=0
        ).tolist(),
    )


def estimate_location_and_scale(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's median and the median of its nonzero absolute deviations (1 for a constant column)."""
    median = np.quantile(x, 0.5, axis=0, method="lower")
    abs_deviations = np.abs(x - median).T
    return median, np.array(
        [
            np.quantile(col[col > 0], 0.5, method="lower") if col.any() else 1.0
            for col in abs_deviations
        ]
    )


@tolerating_nan
def pilot(sample: Rows, n_numeric: int) -> tuple[np.ndarray, np.ndarray | None]:
    """Fit the sample and return the weighted mean of its numeric predictors and the coefficients centred on it.

    If the fit fails or does not converge within `_MAX_PILOT_STEPS`, return a zero centre and None.
    """
    zeros = np.zeros(sample.design.shape[1])
    optimum = _maximise_likelihood(
        zeros,
        LikelihoodTotals(0.0, zeros, np.diag(zeros), zeros),
        sample,
        _MAX_PILOT_STEPS,
    )
    if optimum is None:
        return np.zeros(n_numeric), None
    weights = 1 / np.cosh(sample.margins(optimum.point) / 2) ** 2
    centre = weights @ sample.design[:, 1 : 1 + n_numeric] / weights.sum()
    return centre, _recentring_matrix(centre, len(zeros)) @ optimum.point


def _maximise_likelihood(
    start: np.ndarray, totals: LikelihoodTotals, rows: Rows, max_steps: int
) -> _Maximum | None:
    """Maximise the exact log-likelihood of `rows` plus the quadratic approximation from `totals` around `start`.

    Return None if the terms are collinear or the solver does not converge within `max_steps`.
    """

    def evaluate_objective(candidate: np.ndarray) -> float:
        quadratic = (candidate - start) @ (
            totals.gradient - totals.information @ (candidate - start) / 2
        )
        return totals.log_likelihood + quadratic + rows.log_likelihood(candidate)

    coefs = start
    objective = evaluate_objective(start)
    step_size = 1.0
    for _ in range(max_steps):
        margins = rows.margins(coefs)
        odds = np.exp(-np.abs(margins))
        factor = _inverse_factor(
            totals.information,
            rows.design.T * (np.sqrt(rows.copies * odds) / (1 + odds)),
        )
        if factor is None:
            return None
        residuals = (
            rows.copies * rows.sign * np.where(margins > 0, odds, 1) / (1 + odds)
        )
        step = (
            factor
            @ (
                totals.gradient
                - totals.information @ (coefs - start)
                + residuals @ rows.design
            )
            @ factor
        )
        change = max(
            np.abs(step) @ totals.extents,
            np.abs(rows.design @ step).max(where=odds > 0, initial=0),
        )
        step_size = min(1.0, 4 * step_size)
        while (
            _is_worse(
                trial_objective := evaluate_objective(coefs + step_size * step),
                objective,
            )
            and step_size
        ):
            step_size /= 2
        coefs = coefs + step_size * step
        objective = trial_objective
        if change < _TOLERANCE:
            return _Maximum(coefs, objective, factor)
    return None


def _inverse_factor(
    information: np.ndarray, weighted_design: np.ndarray
) -> np.ndarray | None:
    """Compute F such that F'F is the inverse of `information + weighted_design @ weighted_design.T`.

    The inputs are rescaled to avoid overflow. Return None if the terms are collinear.
    """
    scale = np.maximum(
        np.sqrt(np.diag(information)), np.abs(weighted_design).max(axis=1, initial=0)
    )
    information = information / scale / scale[:, None]
    weighted_design = weighted_design / scale[:, None]
    intercept_row = information[0] + weighted_design @ weighted_design[0]
    centring = _recentring_matrix(-intercept_row[1:] / intercept_row[0], len(scale)).T
    weighted_design = centring @ weighted_design
    centred_information = (
        centring @ information @ centring.T + weighted_design @ weighted_design.T
    )
    norms = np.sqrt(np.diag(centred_information))
    correlations = centred_information / norms / norms[:, None]
    if (
        not np.isfinite(correlations).all()
        or np.linalg.cond(correlations) > _MAX_CONDITION
    ):
        return None
    return np.linalg.inv(np.linalg.cholesky(correlations)) @ (
        centring / norms[:, None] / scale
    )


def _is_worse(log_likelihood: float, reference: float) -> bool:
    return not log_likelihood >= reference - _LIKELIHOOD_TOLERANCE * abs(reference)


def _recentring_matrix(shift: np.ndarray, n_terms: int) -> np.ndarray:
    """Build the matrix that transforms coefficients when the centre moves by `shift`."""
    matrix = np.eye(n_terms)
    matrix[0, 1 : 1 + len(shift)] = shift
    return matrix
