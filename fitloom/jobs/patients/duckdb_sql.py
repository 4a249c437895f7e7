"""DuckDB reference queries for the patient jobs that can be expressed in plain SQL."""

from fitloom.jobs.duckdb_sql import all_finite, draw, format_each, finite_or_null
from fitloom.jobs.patients.tables import (
    CATEGORICAL_COLUMNS,
    CONDITION_COLUMNS,
    COST_SPEC,
)

_HAS_COST = "isfinite(infection_cost) AND infection_cost > 0"
_IS_LATEST_MODEL = "model_id = (SELECT max(model_id) FROM cost_model_terms)"

RANDOM_SPLIT = f"""
    SELECT patientid, infection_cost, {draw("patientid")} AS draw, if(draw < 0.2, 'train', 'test') AS split_name
    FROM patient_history WHERE {_HAS_COST}
"""

SHUFFLED_NUMBERS = f"""
    SELECT patientid, row_number() OVER (ORDER BY {draw("patientid")}, patientid) AS instance_num FROM patient_history
"""

CATEGORY_LEVELS = f"""
    SELECT column_name, level_value,
           (row_number() OVER (PARTITION BY column_name ORDER BY level_value))::int AS level_no,
           count(*) AS n, level_no = 1 AS is_baseline
    FROM patient_history UNPIVOT (level_value FOR column_name IN ({", ".join(CATEGORICAL_COLUMNS)}))
    GROUP BY column_name, level_value
"""

_INDICATORS = "list_transform((SELECT list(DISTINCT {0} ORDER BY {0}) FROM kept)[2:], lambda v: ({0} = v)::double)"
DESIGN_MATRIX = f"""
    WITH kept AS (
        FROM patient_history WHERE {_HAS_COST} AND {all_finite(COST_SPEC.numeric)}
        AND {format_each(CATEGORICAL_COLUMNS, "{} IS NOT NULL".format, " AND ")}
    )
    SELECT *, len(features)::int AS num_features FROM (
        SELECT patientid, infection_cost,
               [1, age::double] || {format_each(CATEGORICAL_COLUMNS, _INDICATORS.format, " || ")}
               || [bmi, {", ".join(CONDITION_COLUMNS)}] AS features
        FROM kept)
"""

_NUMERIC_EFFECT = "sum(if(term = '{0}', estimate * coalesce({0}::double, 'nan'), 0))"
_LEVEL_EFFECT = "if(bool_or(starts_with(term, '{0}=')), sum(estimate) FILTER (term = '{0}=' || {0}), 0)"
COST_SCORES = f"""
    SELECT patientid, model_id, {finite_or_null("total")} AS prediction FROM (
        SELECT patientid, model_id, sum(if(term = 'intercept', estimate, 0))
               + {format_each(COST_SPEC.numeric, _NUMERIC_EFFECT.format, " + ")}
               + {format_each(CATEGORICAL_COLUMNS, _LEVEL_EFFECT.format, " + ")} AS total
        FROM patient_history, cost_model_terms GROUP BY patientid, model_id)
"""

NEWEST_COST_SCORES = f"""
    SELECT patientid, admitted_at, model_id, prediction
    FROM patient_history JOIN ({COST_SCORES}) USING (patientid) WHERE {_IS_LATEST_MODEL}
"""

MODEL_COMPARISON = f"""
    WITH scored AS (
        SELECT model_id, patientid, prediction AS p, if(prediction IS NULL, NULL, infection_cost) AS y
        FROM patient_history JOIN ({COST_SCORES}) USING (patientid) WHERE {_HAS_COST}
    )
    SELECT model_id, count(p) AS n_scored, count(patientid) - count(p) AS n_unscored, avg(y - p) AS mean_error,
           sqrt(avg((y - p) ^ 2)) AS rmse, 1 - avg((y - p) ^ 2) / nullif(var_pop(y), 0) AS r_square,
           if(min(p) < max(p) AND min(y) < max(y), corr(y, p) ^ 2, NULL) AS r_square_corr
    FROM (SELECT DISTINCT model_id FROM cost_model_terms) LEFT JOIN scored USING (model_id) GROUP BY model_id
"""

HOSPITAL_COMPARISON = f"""
    SELECT hospital_no, count(*) AS n_patients, count(prediction) AS n_scored,
           avg(infection_cost) FILTER (prediction IS NOT NULL) AS mean_actual, avg(prediction) AS mean_predicted
    FROM patient_history LEFT JOIN (FROM ({COST_SCORES}) WHERE {_IS_LATEST_MODEL}) USING (patientid)
    WHERE {_HAS_COST} GROUP BY hospital_no
"""
