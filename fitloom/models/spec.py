"""Model specification: the label and predictor columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fitloom.functions.sql_text import and_conditions, literal, quoted, struct_of
from fitloom.functions.values import is_finite

INTERCEPT = "intercept"


@dataclass(frozen=True)
class ModelSpec:
    """A label and its predictors in term order. Predictors in `categories` are dummy-coded; the rest are numeric."""

    label: str
    predictors: tuple[str, ...]
    categories: tuple[str, ...] = ()

    def __post_init__(self):
        if not self.predictors or len(set(self.columns)) < len(self.columns):
            raise ValueError(
                "a model needs at least one predictor and may use each column once"
            )
        if list(self.categories) != [
            name for name in self.predictors if name in self.categories
        ]:
            raise ValueError("categories must be predictors, listed in the same order")

    @classmethod
    def on_all_others(
        cls, label: str, columns: Sequence[str], exclude: Sequence[str] = ()
    ) -> "ModelSpec":
        """Build a spec that predicts `label` from all other `columns`, except those in `exclude`."""
        return cls(
            label,
            tuple(name for name in columns if name != label and name not in exclude),
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """The predictor columns followed by the label."""
        return (*self.predictors, self.label)

    @property
    def numeric(self) -> tuple[str, ...]:
        """The non-categorical predictor columns."""
        return tuple(name for name in self.predictors if name not in self.categories)

    @property
    def measures(self) -> tuple[str, ...]:
        """The numeric predictor columns followed by the label."""
        return (*self.numeric, self.label)

    @property
    def is_complete(self) -> str:
        """SQL predicate requiring non-null categories and finite values for the numeric predictors and label."""
        not_null_checks = (f"{quoted(name)} IS NOT NULL" for name in self.categories)
        return and_conditions(
            [*not_null_checks, *(is_finite(quoted(name)) for name in self.measures)]
        )

    def terms(self, levels: str) -> str:
        """Build a SQL array of (term, column_name, level, baseline) structs in term order.

        `levels` is a SQL expression for the sorted levels of each categorical predictor.
        """

        def build_struct(
            term: str,
            column_name: str,
            level: str = "string(NULL)",
            baseline: str = "false",
        ) -> str:
            return struct_of(
                {
                    "term": term,
                    "column_name": column_name,
                    "level": level,
                    "baseline": baseline,
                }
            )

        terms = {
            name: f"array({build_struct(literal(name), literal(name))})"
            for name in self.predictors
        }
        for position, name in enumerate(self.categories):
            term = build_struct(
                f"{literal(name + '=')} || level", literal(name), "level", "rank = 0"
            )
            terms[name] = f"transform({levels}[{position}], (level, rank) -> {term})"
        return f"concat(array({build_struct(literal(INTERCEPT), 'string(NULL)')}), {', '.join(terms.values())})"

    def complete_cases(self, df: DataFrame) -> DataFrame:
        """Drop rows with a null or non-finite label or predictor."""
        return df.filter(self.is_complete)
