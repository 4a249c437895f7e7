"""Simple, unoptimised in-memory reference models that use different algorithms from the library's."""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd

from fitloom.models.spec import ModelSpec


def number(value) -> float | None:
    """Convert a value to a Python float, or return None if it is null or non-finite."""
    return float(value) if value is not None and np.isfinite(value) else None


def draw(*keys) -> float:
    hash_input = ":".join(map(str, (42, *keys)))
    return int(hashlib.md5(hash_input.encode()).hexdigest()[:13], 16) / 2**52


def complete(rows: pd.DataFrame, spec: ModelSpec) -> pd.DataFrame:
    is_finite = np.isfinite(rows[list(spec.measures)].to_numpy(float)).all(axis=1)
    return rows[is_finite & rows[list(spec.categories)].notna().all(axis=1).to_numpy()]


def two_sided_p_value(t: float, df: float) -> float:
    """Compute the two-sided p-value by numerically integrating the Student's t density."""
    if df > 1e7:
        return math.erfc(abs(t) / math.sqrt(2))
    start = math.atan(abs(t) / math.sqrt(df))
    end = min(math.pi / 2, start + 40 / math.sqrt(df))
    points, weights = np.polynomial.legendre.leggauss(200)
    area = (
        (weights * np.cos(start + (points + 1) * (end - start) / 2) ** (df - 1)).sum()
        * (end - start)
        / 2
    )
    return float(
        2
        * area
        * math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2))
        / math.sqrt(math.pi)
    )


def t_test(estimate: float | None, std_error: float | None, df: int | None) -> dict:
    is_defined = (
        number(estimate) is not None and number(std_error) is not None and std_error > 0
    )
    t = estimate / std_error if is_defined else None
    p = two_sided_p_value(t, df) if is_defined and df and df >= 1 else None
    return {"t_value": t, "p_value": 0.0 if p is not None and p < 1e-9 else p}


class LeastSquaresModel:
    """Least squares fitted by QR decomposition of the dummy-coded design matrix, using complete cases only."""

    def __init__(self, rows: pd.DataFrame, spec: ModelSpec, levels: dict | None = None):
        rows = complete(rows, spec)
        self.spec, self.n = spec, len(rows)
        self.levels = levels or {
            name: sorted(set(rows[name])) for name in spec.categories
        }
        design = self.design(rows)
        y = rows[spec.label].to_numpy(float)
        self.terms = list(design)
        self.kept = ["intercept"]
        for term in self.terms[1:]:
            centred = design[term].to_numpy() - design[term].mean()
            selected_columns = design[self.kept[1:]]
            basis = np.linalg.qr(
                (selected_columns - selected_columns.mean()).to_numpy(float)
            )[0]
            residual = centred - basis @ (basis.T @ centred)
            if design[term].nunique() > 1 and residual @ residual >= 1e-9 * (
                centred @ centred
            ):
                self.kept.append(term)
        q, r = np.linalg.qr(design[self.kept].to_numpy())
        estimates = np.linalg.solve(r, q.T @ y)
        rss = ((y - q @ (q.T @ y)) ** 2).sum()
        tss = ((y - y.mean()) ** 2).sum()
        self.df = self.n - len(self.kept)
        variances = (np.linalg.inv(r) ** 2).sum(axis=1) * (
            rss / self.df if self.df else np.nan
        )
        self.estimates = dict(zip(self.kept, map(number, estimates)))
        self.std_errors = dict(zip(self.kept, map(number, np.sqrt(variances))))
        self.r_square = number(1 - rss / tss) if len(set(y)) > 1 else None
        self.rmse = math.sqrt(rss / self.n)
        self.condition_no = number(np.linalg.cond(r))

    def design(self, rows: pd.DataFrame) -> pd.DataFrame:
        columns = {"intercept": np.ones(len(rows))}
        for name in self.spec.predictors:
            if name in self.levels:
                columns |= {
                    f"{name}={_format_level(level)}": (rows[name] == level).to_numpy(
                        float
                    )
                    for level in self.levels[name][1:]
                }
            else:
                columns[name] = rows[name].to_numpy(float)
        return pd.DataFrame(columns)

    def scorable(self, rows: pd.DataFrame) -> pd.DataFrame:
        rows = complete(rows, self.spec)
        return rows[
            np.all(
                [rows[name].isin(levels) for name, levels in self.levels.items()],
                axis=0,
            )
        ]

    def errors(self, rows: pd.DataFrame) -> np.ndarray:
        return rows[self.spec.label].to_numpy(float) - self.design(rows)[
            self.kept
        ].to_numpy() @ list(self.estimates.values())

    def summary(self) -> list[dict]:
        return [
            {
                "term": term,
                "estimate": self.estimates.get(term),
                "std_error": self.std_errors.get(term),
            }
            | t_test(self.estimates.get(term), self.std_errors.get(term), self.df)
            | {"n": self.n, "r_square": self.r_square}
            for term in self.terms
        ]


def fit_least_squares(rows: pd.DataFrame, spec: ModelSpec) -> LeastSquaresModel | None:
    return LeastSquaresModel(rows, spec) if len(complete(rows, spec)) else None


class RidgeModel:
    """Ridge regularisation path computed by singular value decomposition of the standardised predictors."""

    def __init__(self, rows: pd.DataFrame, spec: ModelSpec):
        x = rows[list(spec.predictors)].to_numpy(float)
        y = rows[spec.label].to_numpy(float)
        self.spec = spec
        self.n = len(rows)
        self.path = []
        self.best = None
        if (rows[list(spec.columns)].nunique() == 1).any():
            return
        self.means = x.mean(axis=0)
        self.scales = x.std(axis=0)
        self.label_mean = y.mean()
        z = (x - self.means) / self.scales
        y = y - y.mean()
        u, d, vt = np.linalg.svd(z, full_matrices=False)
        is_singular = len(d) < x.shape[1] or d[-1] ** 2 < 1e-9 * d[0] ** 2
        for step_no in range(int(is_singular), 51):
            b = vt.T @ (d / (d**2 + step_no / 100) * (u.T @ y))
            df = (d**2 / (d**2 + step_no / 100)).sum()
            rss = ((y - z @ b) ** 2).sum()
            gcv = (0 if rss < 1e-9 * (y @ y) else rss) / (self.n - df) ** 2
            r_square = number(np.corrcoef(y, z @ b)[0, 1] ** 2)
            self.path.append(
                {
                    "step_no": step_no,
                    "df": float(df),
                    "gcv": float(gcv),
                    "b": b,
                    "r_square": r_square,
                }
            )
        self.best = min(self.path, key=lambda step: step["gcv"])

    def predict(self, row: dict) -> float | None:
        x = np.array([row[name] for name in self.spec.predictors], float)
        return (
            number(self.label_mean + self.best["b"] @ ((x - self.means) / self.scales))
            if self.best
            else None
        )


def logistic(
    x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float] | None:
    """Fit a logistic regression by iteratively reweighted least squares.

    Return the estimates, standard errors and log-likelihood, or None if there are fewer than two classes or a
    predictor separates them.
    """
    x = x[:, None] if x.ndim == 1 else x
    if len(set(y)) < 2 or any(
        (x[y == k].max(axis=0) <= x[y != k].min(axis=0)).any() for k in (0, 1)
    ):
        return None
    design, estimates = np.column_stack([np.ones(len(y)), x]), np.zeros(x.shape[1] + 1)

    def log_likelihood(coefficients):
        return -np.logaddexp(0, (1 - 2 * y) * (design @ coefficients)).sum()

    for _ in range(200):
        p, q = (
            np.exp(-np.logaddexp(0, sign * (design @ estimates))) for sign in (-1, 1)
        )
        covariance = np.linalg.inv((design.T * (p * q)) @ design)
        step = covariance @ design.T @ np.where(y == 1, q, -p)
        while log_likelihood(estimates + step) < log_likelihood(estimates) - 1e-9:
            step /= 2
        estimates += step
    return estimates, np.sqrt(np.diag(covariance)), float(log_likelihood(estimates))


@dataclass
class TreeNode:
    counts: tuple[int, int]
    node_class: int
    feature: int | None = None
    threshold: float | None = None


def fit_balanced_tree(
    x: np.ndarray, y: np.ndarray, min_split=20, min_leaf=7, max_depth=30
) -> dict[int, TreeNode]:
    """Fit a class-balanced binary classification tree using the entropy criterion.

    The full tree is grown recursively, then pruned with a 1% cost-complexity penalty using exact fractions.
    """
    class_sizes = [max(int((y == k).sum()), 1) for k in (0, 1)]
    split_cost = Fraction(1, 100) if len(set(y)) == 2 else 0

    def weighted_entropy(n_negative, n_positive):
        weights = np.array([n_negative / class_sizes[0], n_positive / class_sizes[1]])
        with np.errstate(all="ignore"):
            return -np.nansum(weights * np.log2(weights / weights.sum(axis=0)), axis=0)

    def find_best_split(row_indices, counts):
        candidates = []
        for feature in range(x.shape[1]):
            order = row_indices[np.argsort(x[row_indices, feature])]
            values, n_left_pos, n_left = (
                x[order, feature],
                np.cumsum(y[order])[:-1],
                np.arange(1, len(row_indices)),
            )
            child_entropy = weighted_entropy(
                n_left - n_left_pos, n_left_pos
            ) + weighted_entropy(
                counts[0] - n_left + n_left_pos, counts[1] - n_left_pos
            )
            gains = (weighted_entropy(*counts) - child_entropy) / (
                counts[0] / class_sizes[0] + counts[1] / class_sizes[1]
            )
            split_indices = np.flatnonzero(
                (values[:-1] < values[1:])
                & (n_left >= min_leaf)
                & (len(row_indices) - n_left >= min_leaf)
            )
            split_indices = split_indices[
                gains[split_indices] >= gains[split_indices].max(initial=0) - 1e-12
            ]
            candidates += [
                (gains[i], feature, float(values[i] + values[i + 1]) / 2)
                for i in split_indices
            ]
        max_gain = max((gain for gain, _, _ in candidates), default=0)
        return (
            min(split for gain, *split in candidates if gain >= max_gain - 1e-12)
            if max_gain > 1e-12
            else None
        )

    def build_subtree(node_no, row_indices):
        counts = (int((y[row_indices] == 0).sum()), int((y[row_indices] == 1).sum()))
        neg_weight, pos_weight = (
            Fraction(count, size) for count, size in zip(counts, class_sizes)
        )
        split = (
            find_best_split(row_indices, counts)
            if len(row_indices) >= min_split and node_no < 2**max_depth
            else None
        )
        if split:
            is_left = x[row_indices, split[0]] <= split[1]
            (left_cost, left_nodes), (right_cost, right_nodes) = build_subtree(
                2 * node_no, row_indices[is_left]
            ), build_subtree(2 * node_no + 1, row_indices[~is_left])
            if (cost := split_cost + left_cost + right_cost) < min(
                neg_weight, pos_weight
            ):
                return (
                    cost,
                    {node_no: TreeNode(counts, int(pos_weight > neg_weight), *split)}
                    | left_nodes
                    | right_nodes,
                )
        return min(neg_weight, pos_weight), {
            node_no: TreeNode(counts, int(pos_weight > neg_weight))
        }

    return build_subtree(1, np.arange(len(y)))[1]


def get_decision_path(tree: dict[int, dict], row: dict) -> list[int]:
    """Return the node numbers on a row's decision path, starting at the root."""
    path = [1]
    while True:
        node = tree[path[-1]]
        value = number(row.get(node["feature"]))
        threshold = number(node["threshold"])
        if (
            value is None
            or threshold is None
            or 2 * path[-1] + (value > threshold) not in tree
        ):
            return path
        path.append(2 * path[-1] + (value > threshold))


def group_nodes_by_tree(nodes: list[dict], key: str) -> dict[object, dict[int, dict]]:
    trees = {}
    for node in nodes:
        trees.setdefault(node[key], {})[node["node_no"]] = node
    return trees


def predict_majority_vote(trees, row: dict) -> int | None:
    votes = [tree[get_decision_path(tree, row)[-1]]["node_class"] for tree in trees]
    return min(set(votes), key=lambda label: (-votes.count(label), label), default=None)


def _format_level(level) -> str:
    return str(int(level)) if isinstance(level, float) else str(level)
