"""Two-sided p-values for t and z statistics. Spark SQL has no built-in equivalent."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, pandas_udf
from pyspark.sql.types import DoubleType

# At or above this threshold, a corrected normal approximation is more accurate than the continued fraction in float64.
_NORMAL_APPROX_MIN_DOF = 1e6
_CONTINUED_FRACTION_DEPTH = 300

_erfc = np.vectorize(math.erfc, otypes=[float])
_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def student_p_value(
    statistic: Column | str, degrees_of_freedom: Column | str
) -> Column:
    """Return P(|T| > |statistic|), or null if the statistic is null or the degrees of freedom are below 1."""

    @pandas_udf(DoubleType())
    def p_value(t: pd.Series, dof: pd.Series) -> pd.Series:
        return pd.Series(
            student_two_tailed_probability(t.to_numpy(float), dof.to_numpy(float))
        )

    return p_value(statistic, degrees_of_freedom)


def normal_p_value(statistic: Column | str) -> Column:
    """Return P(|Z| > |statistic|), or null if the statistic is null."""
    return student_p_value(statistic, lit(math.inf))


def student_two_tailed_probability(t: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Return the two-tailed probability of `t` under Student's t-distribution, or NaN where undefined."""
    p_values = np.full(len(t), np.nan)
    t = np.minimum(np.abs(t), 1e150)
    use_normal = (dof >= _NORMAL_APPROX_MIN_DOF) & ~np.isnan(t)
    z = (
        t[use_normal]
        * (1 - 0.25 / dof[use_normal])
        / np.sqrt(1 + 0.5 * t[use_normal] ** 2 / dof[use_normal])
    )
    p_values[use_normal] = _erfc(z / math.sqrt(2))
    use_beta = (dof >= 1) & (dof < _NORMAL_APPROX_MIN_DOF) & ~np.isnan(t)
    t_sq, dof = t[use_beta] ** 2, dof[use_beta]
    p_values[use_beta] = _incomplete_beta(
        dof / 2, np.full(len(dof), 0.5), dof / (dof + t_sq), t_sq / (dof + t_sq)
    )
    return p_values


def _incomplete_beta(
    a: np.ndarray, b: np.ndarray, x: np.ndarray, one_minus_x: np.ndarray
) -> np.ndarray:
    """Evaluate the regularised incomplete beta function I_x(a, b) using the continued fraction in DLMF 8.17.22."""
    use_symmetry = x > (a + 1) / (a + b + 2)
    a, b = np.where(use_symmetry, b, a), np.where(use_symmetry, a, b)
    x, one_minus_x = np.where(use_symmetry, one_minus_x, x), np.where(
        use_symmetry, x, one_minus_x
    )
    fraction = np.ones(len(x))
    for m in range(_CONTINUED_FRACTION_DEPTH, -1, -1):
        fraction = (
            1 - (a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)) / fraction
        )
        if m:
            fraction = 1 + m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)) / fraction
    with np.errstate(divide="ignore"):
        log_prefactor = (
            a * np.log(x)
            + b * np.log(one_minus_x)
            + _log_gamma(a + b)
            - _log_gamma(a)
            - _log_gamma(b)
        )
    value = np.exp(log_prefactor) / (a * fraction)
    return np.where(use_symmetry, 1 - value, value)
