"""Linear model scoring with native Spark expressions, for both batch and streaming DataFrames.

A prediction is the sum of the intercept, each numeric coefficient times the row's value, and the coefficient of
each of the row's category levels. It is null if a predictor used by the model is missing or has an unseen level.
Predictors that are not in the model are ignored, as are terms that match no predictor.
Each model is a row with a `terms` array of (term, estimate), produced by fitting or by `registry.terms_to_models`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fitloom.functions.sql_text import literal, column_list_sql, quoted, struct_of
from fitloom.functions.values import finite_or_null
from fitloom.models.moments import scatter_index_pairs
from fitloom.models.spec import INTERCEPT, ModelSpec
from fitloom.operators.joins import lookup_join
from fitloom.operators.sampling import cross_join_variants
from fitloom.plans.lineage import materialise_small_result


def predict(
    df: DataFrame, models: DataFrame, spec: ModelSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Add a `prediction` column using the model for each row's group, or null if the group has no model."""
    return _with_prediction(
        lookup_join(df, _build_coefficient_structs(models, spec, by), by, "left"), spec
    ).drop("_model")


def predict_with_each_model(
    df: DataFrame, models: DataFrame, spec: ModelSpec, model_key: str = "model_id"
) -> DataFrame:
    """Return one row per input row and model, with the model's key and its `prediction`."""
    row_model_pairs = cross_join_variants(
        df, _build_coefficient_structs(models, spec, [model_key]), [model_key]
    )
    return _with_prediction(row_model_pairs, spec).drop("_model")


def compute_cell_errors(
    cells: DataFrame, models: DataFrame, spec: ModelSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Add `squared_error`, each cell's sum of squared errors, computed from its moments without rescanning rows.

    The value is null for cells whose rows would have no prediction.
    """
    weights = [
        *(f"coalesce(_model.{quoted(name)}, 0D)" for name in spec.numeric),
        "-1D",
    ]
    within_cell_sse = " + ".join(
        f"{1 if i == j else 2} * {weights[i]} * {weights[j]} * scatter[{index}]"
        for index, (i, j) in enumerate(scatter_index_pairs(len(weights)))
    )
    cell_means = cells.selectExpr(
        "*", *(f"means[{i}] AS {quoted(name)}" for i, name in enumerate(spec.measures))
    )
    scored = _with_prediction(
        lookup_join(
            cell_means, _build_coefficient_structs(models, spec, by), by, "left"
        ),
        spec,
    )
    return scored.selectExpr(
        *map(quoted, cells.columns),
        f"n * pow({quoted(spec.label)} - prediction, 2) + greatest({within_cell_sse}, 0D) AS squared_error",
    )


def register_sql_scorer(
    name: str,
    models: DataFrame,
    spec: ModelSpec,
    predictor_types: Mapping[str, str],
    model_key: str = "model_id",
) -> None:
    """Register the temporary SQL function `name(model_id, <predictors in order>)`.

    `predictor_types` maps each predictor to its SQL type. The function is a SQL UDF rather than a Python UDF,
    so Catalyst inlines it into the calling query.
    """
    spark = models.sparkSession
    coefficients = materialise_small_result(
        _build_coefficient_structs(models, spec, [model_key]).withColumnRenamed(
            model_key, "_key"
        )
    )
    view = f"{name}_models"
    coefficients.createOrReplaceTempView(view)
    if coefficients.isLocal():
        model_expr = f"try_element_at((SELECT map_from_entries(collect_list(struct(_key, _model))) FROM {view}), _model_id)"
    else:
        model_expr = f"(SELECT first(_model) FROM {view} WHERE _key = _model_id)"
    parameters = ", ".join(
        f"{quoted(predictor)} {predictor_types[predictor]}"
        for predictor in spec.predictors
    )
    key_type, model_type = (
        field.dataType.simpleString() for field in coefficients.schema
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}_of_model(_model {model_type}, {parameters}) "
        f"RETURNS DOUBLE RETURN {_prediction_expr(spec)}"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(_model_id {key_type}, {parameters}) "
        f"RETURNS DOUBLE RETURN {name}_of_model({model_expr}, {column_list_sql(spec.predictors)})"
    )


def _build_coefficient_structs(
    models: DataFrame, spec: ModelSpec, keys: Sequence[str]
) -> DataFrame:
    """Convert each fitted model's terms to a `_model` struct with the intercept and one field per predictor.

    Each field holds a slope or a level-to-coefficient map, or null if the model does not use the predictor.
    """
    fields = {INTERCEPT: f"coalesce(try_element_at(_estimates, '{INTERCEPT}'), 0D)"}
    fields |= {
        name: f"try_element_at(_estimates, {literal(name)})" for name in spec.numeric
    }
    for name in spec.categories:
        category_terms = f"map_filter(_estimates, (term, estimate) -> startswith(term, {literal(name + '=')}))"
        level_estimates = f"transform_keys({category_terms}, (term, estimate) -> substr(term, {len(name) + 2}))"
        fields[name] = f"if(cardinality({category_terms}) > 0, {level_estimates}, NULL)"
    estimates_expr = "map_from_entries(transform(terms, entry -> struct(entry.term, coalesce(entry.estimate, 0D))))"
    fitted_models = models.filter("exists(terms, entry -> entry.estimate IS NOT NULL)")
    return fitted_models.withColumn("_estimates", expr(estimates_expr)).selectExpr(
        *map(quoted, keys), f"{struct_of(fields)} AS _model"
    )


def _with_prediction(df: DataFrame, spec: ModelSpec) -> DataFrame:
    return df.withColumn("prediction", expr(_prediction_expr(spec)))


def _prediction_expr(spec: ModelSpec) -> str:
    term_exprs = [f"_model.{INTERCEPT}"]
    for name in spec.predictors:
        value = quoted(name)
        coefficient = f"_model.{quoted(name)}"
        effect = (
            f"try_element_at({coefficient}, string({value}))"
            if name in spec.categories
            else f"{coefficient} * {value}"
        )
        term_exprs.append(f"if({coefficient} IS NULL, 0D, {effect})")
    return finite_or_null(" + ".join(term_exprs))
