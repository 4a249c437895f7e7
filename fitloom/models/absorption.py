"""Least squares for a single model with a high-cardinality category, in time and memory linear in the level count.

The category is absorbed rather than dummy-encoded. The other slopes are estimated from the within-level scatter matrix
(Frisch-Waugh-Lovell), and each level's effect from that level's means. The results match those of dummy encoding.
"""

from typing import NamedTuple

import numpy as np

from fitloom.models.normal_equations import (
    DEPENDENCE_TOLERANCE,
    Estimates,
    combine_cells,
    solve,
)


class _LevelStats(NamedTuple):
    """Per-level row counts and means, and the pooled within-level scatter matrix."""

    sizes: np.ndarray
    means: np.ndarray
    scatter: np.ndarray


def solve_with_absorbed_category(
    counts: np.ndarray,
    design: np.ndarray,
    within_scatter: np.ndarray,
    numeric_indices: list[int],
    cell_levels: np.ndarray,
    insert_index: int,
) -> Estimates:
    """Estimate one model from cell statistics in the `combine_cells` input format, with `design` omitting the category.

    `cell_levels` holds each cell's level index. The category's terms are inserted before design column `insert_index`.
    """
    n = counts.sum(keepdims=True)
    n_levels = cell_levels.max() + 1
    total_scatter = combine_cells(
        counts[None], design[None], within_scatter[None], numeric_indices
    )[1]
    variances = np.diag(total_scatter[0])
    preceding_columns = np.flatnonzero(
        solve(total_scatter, n - 1).kept[0, :insert_index]
    )

    def compute_level_stats(level_indices: np.ndarray) -> _LevelStats:
        sizes, origins, mean_offsets = np.bincount(
            level_indices, counts, n_levels
        ), *np.zeros((2, n_levels, design.shape[1]))
        origins[level_indices] = design
        np.add.at(
            mean_offsets,
            level_indices,
            (design - origins[level_indices])
            * (counts / sizes[level_indices])[:, None],
        )
        deviations = design - origins[level_indices] - mean_offsets[level_indices]
        scatter = deviations.T * counts @ deviations
        scatter[np.ix_(numeric_indices, numeric_indices)] += within_scatter
        return _LevelStats(sizes, origins + mean_offsets, scatter)

    # Collinear levels get no coefficient, so merge them into the baseline.
    level_stats = compute_level_stats(
        np.where(
            _find_collinear_levels(
                compute_level_stats(cell_levels), variances, preceding_columns
            )[cell_levels],
            0,
            cell_levels,
        )
    )
    fit = solve(
        level_stats.scatter[None],
        n - np.count_nonzero(level_stats.sizes),
        variances[None],
    )
    contrasts = np.vstack(
        [level_stats.means[0], level_stats.means - level_stats.means[0]]
    )
    contrasts[1:][(level_stats.sizes == 0) | (np.arange(n_levels) == 0)] = np.nan
    level_effects = contrasts[:, -1] - contrasts[:, :-1] @ fit.slopes[0]
    leverages = (contrasts[:, :-1] @ fit.inverse[0] * contrasts[:, :-1]).sum(axis=1)
    leverages += np.where(
        np.isnan(level_effects),
        np.nan,
        1 / level_stats.sizes[0] + np.append(0, 1 / level_stats.sizes),
    )

    def arrange_terms(level_values: np.ndarray, slope_values: np.ndarray) -> np.ndarray:
        return np.append(
            level_values[0],
            np.insert(
                np.where(fit.kept[0], slope_values, np.nan),
                insert_index,
                level_values[1:],
            ),
        )[None]

    return Estimates(
        values=arrange_terms(level_effects, fit.slopes[0]),
        leverages=arrange_terms(leverages, np.diag(fit.inverse[0])),
        n_estimated=np.count_nonzero(level_stats.sizes) + fit.kept.sum(axis=1),
        residual_squares=fit.residual_squares,
        total_squares=variances[-1:],
    )


def _find_collinear_levels(
    level_stats: _LevelStats, variances: np.ndarray, preceding_columns: np.ndarray
) -> np.ndarray:
    """Return a mask of the levels whose dummies are linearly dependent on `preceding_columns` and earlier dummies.

    Each linear combination of those columns that is constant within levels makes one dummy redundant: the dummy for
    the last level where the combination differs from the baseline.
    """
    scale = np.sqrt(variances[preceding_columns])
    eigenvalues, eigenvectors = np.linalg.eigh(
        level_stats.scatter[np.ix_(preceding_columns, preceding_columns)]
        / scale
        / scale[:, None]
    )
    contrasts = (
        (level_stats.means - level_stats.means[0])[:, preceding_columns]
        / scale
        * np.sqrt(level_stats.sizes.sum())
    )
    contrasts, is_collinear = contrasts @ eigenvectors[
        :, eigenvalues < DEPENDENCE_TOLERANCE
    ], np.zeros(len(contrasts), bool)
    while len(
        differing_levels := np.flatnonzero(
            (contrasts**2).sum(axis=1) > DEPENDENCE_TOLERANCE
        )
    ):
        is_collinear[differing_levels[-1]], pivot_row = (
            True,
            contrasts[differing_levels[-1]],
        )
        contrasts = contrasts - np.outer(contrasts @ pivot_row, pivot_row) / (
            pivot_row @ pivot_row
        )
    return is_collinear
