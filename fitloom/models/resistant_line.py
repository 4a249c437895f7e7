"""Tukey's three-group resistant line, which is robust to outliers. Also an example of adding a custom model.

Points are sorted by x, with ties broken by key. The slope is computed from the medians of the lower and upper
thirds, and the intercept is the median of `y - slope * x` over all points.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fitloom.functions.sql_text import and_conditions, literal, quoted
from fitloom.functions.values import is_finite, safe_divide
from fitloom.operators.joins import (
    HOT_GROUP_ROWS,
    count_rows_per_group,
    dispatch_by_group_size,
    lookup_join,
)
from fitloom.operators.ordering import number_rows
from fitloom.operators.quantiles import exact_quantiles
from fitloom.operators.routines import serialise_models, fit_by_group
from fitloom.plans.lineage import materialise_small_result


@dataclass(frozen=True)
class ResistantLine:
    """Robust regression of column `y` on column `x`. A model is a dict of `n`, `slope` and `intercept`.

    Slope and intercept are None for fewer than three points, or when the outer thirds have the same median x.
    """

    x: str
    y: str
    key: str

    def fit(
        self, df: DataFrame, by: Sequence[str], max_rows: int = HOT_GROUP_ROWS
    ) -> DataFrame:
        """Return one pickled model per group that has at least one point with finite x and y.

        Medians cannot be merged across partitions, so groups above `max_rows` use an equivalent distributed fit.
        """
        is_complete = and_conditions(
            is_finite(quoted(name)) for name in (self.x, self.y)
        )
        points = df.where(is_complete).select(*by, self.key, self.x, self.y)
        return dispatch_by_group_size(
            points,
            by,
            max_rows,
            partial(fit_by_group, routine=self.fit_points),
            self._fit_by_ranks,
        )

    def fit_points(self, points: pd.DataFrame) -> dict:
        """Fit the model for a single group in memory."""
        x = points[self.x].to_numpy(float)
        y = points[self.y].to_numpy(float)
        order = np.lexsort((points[self.key].to_numpy(), x))
        third_size = len(x) // 3
        low = order[:third_size]
        high = order[len(x) - third_size :]
        delta_x = np.median(x[high]) - np.median(x[low]) if third_size else 0
        if not delta_x:
            return {"n": len(x), "slope": None, "intercept": None}
        slope = (np.median(y[high]) - np.median(y[low])) / delta_x
        return {
            "n": len(x),
            "slope": float(slope),
            "intercept": float(np.median(y - slope * x)),
        }

    def _fit_by_ranks(self, points: DataFrame, by: Sequence[str]) -> DataFrame:
        x, y = quoted(self.x), quoted(self.y)
        # The lower third has side -1 and the upper third 1, so sum(side * median) is the difference of their medians.
        side_expr = "CASE WHEN row_no <= group_rows DIV 3 THEN -1 WHEN row_no > group_rows - group_rows DIV 3 THEN 1 END"
        outer_thirds = (
            number_rows(points, [self.x, self.key], by)
            .withColumn("_side", expr(side_expr))
            .dropna(subset="_side")
        )
        coordinates = outer_thirds.unpivot(
            [*by, "_side"], [self.x, self.y], "_axis", "_coordinate"
        )
        medians = exact_quantiles(
            coordinates, "_coordinate", {"_median": 0.5}, [*by, "_side", "_axis"]
        )
        delta_y, delta_x = (
            f"sum(if(_axis = {literal(axis)}, _side * _median, 0))"
            for axis in (self.y, self.x)
        )
        slopes = materialise_small_result(
            medians.groupBy(*by).agg(expr(f"{safe_divide(delta_y, delta_x)} AS slope"))
        )
        intercepts = exact_quantiles(
            lookup_join(points, slopes, by),
            f"{y} - slope * {x}",
            {"intercept": 0.5},
            by,
        )
        return serialise_models(
            lookup_join(
                lookup_join(count_rows_per_group(points, by, "n"), slopes, by, "left"),
                intercepts,
                by,
                "left",
            ),
            by,
        )

    def score_points(self, model: dict, points: pd.DataFrame) -> dict:
        """Return each point's key, `prediction` and absolute `error`, or no rows if the slope is undefined."""
        if model["slope"] is None:
            return {self.key: [], "prediction": [], "error": []}
        prediction = self.predict(model, points[self.x].to_numpy(float))
        error = abs(_non_finite_to_nan(points[self.y].to_numpy(float)) - prediction)
        return {
            self.key: points[self.key].to_numpy(),
            "prediction": prediction,
            "error": error,
        }

    @staticmethod
    def terms(model: dict) -> list[dict]:
        """Return the `term` and `estimate` of the intercept and slope, or an empty list if they are undefined."""
        return [
            {"term": term, "estimate": model[term]}
            for term in ("intercept", "slope")
            if model[term] is not None
        ]

    @staticmethod
    def predict(model: dict, x: np.ndarray) -> np.ndarray:
        """Predict y for each x, returning NaN where x is not finite or the slope is undefined."""
        if model["slope"] is None:
            return np.full(len(x), np.nan)
        return model["intercept"] + model["slope"] * _non_finite_to_nan(x)


def _non_finite_to_nan(values: np.ndarray) -> np.ndarray:
    return np.where(np.isfinite(values), values, np.nan)
