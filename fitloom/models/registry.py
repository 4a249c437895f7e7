"""A registry of linear models: a table with one row per `model_id` and `term`.

Baseline levels and dropped terms are stored with estimate 0 and a null standard error, so a model retains
its category levels without storing any training rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, when

from fitloom.models.least_squares import with_t_tests
from fitloom.sources.workspace import Workspace

TERM_COLUMNS = {
    "model_id": "bigint",
    "term": "string",
    "estimate": "double",
    "std_error": "double",
    "df_residual": "bigint",
}


def create_registry(
    workspace: Workspace, table: str, terms: DataFrame | None = None
) -> DataFrame:
    """Overwrite `table` with a registry containing `terms`, or an empty registry if none are given."""
    if terms is None:
        terms = workspace.spark.range(0).selectExpr(
            *(f"{dtype}(NULL) AS {name}" for name, dtype in TERM_COLUMNS.items())
        )
    return workspace.save(
        table, terms.selectExpr(*TERM_COLUMNS, "string(NULL) AS run_key")
    )


def compute_run_key(training_df: DataFrame) -> str:
    """Return a content hash of the training data that is independent of row order and file layout."""
    n_rows, digest = training_df.selectExpr(
        "count(*)", "sum(cast(xxhash64(*) AS decimal(38)))"
    ).first()
    return f"{n_rows} rows with digest {digest}"


def register_model(
    workspace: Workspace, table: str, model: DataFrame, run_key: str
) -> int:
    """Append one fitted model with the next id (max + 1) and return that id. An empty `model` adds no rows.

    Retries are idempotent: if `run_key` is already registered, its existing id is returned without writing.
    The model's terms are written to a single file so that the append is atomic.
    """
    matching_id = when(col("run_key") == run_key, col("model_id"))
    max_id, existing_id = (
        workspace.read(table).agg(F.max("model_id"), F.max(matching_id)).first()
    )
    if existing_id is not None:
        return existing_id
    model_id = 1 if max_id is None else max_id + 1
    terms = model.selectExpr("df_residual", "inline(terms)").withColumns(
        {
            "model_id": lit(model_id),
            "estimate": expr("coalesce(estimate, 0D)"),
            "run_key": lit(run_key),
        }
    )
    workspace.append(table, terms.coalesce(1))
    return model_id


def terms_to_models(terms: DataFrame) -> DataFrame:
    """Aggregate registry terms into one row per model, the format that the scorers expect."""
    return terms.groupBy("model_id").agg(
        expr("collect_list(struct(term, estimate)) AS terms")
    )


def get_latest_model(terms: DataFrame) -> DataFrame:
    """Return the registered model with the highest id."""
    return terms_to_models(terms).orderBy(desc("model_id")).limit(1)


def build_coefficient_table(terms: DataFrame) -> DataFrame:
    """Return the estimated terms of every registered model, with t statistics and two-sided p-values."""
    coefficients = with_t_tests(terms.filter("std_error IS NOT NULL"))
    return coefficients.select(
        "model_id", "term", "estimate", "std_error", "t_value", "p_value"
    )
