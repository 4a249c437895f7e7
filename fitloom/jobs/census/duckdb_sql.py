"""Equivalent DuckDB queries for the census jobs that can be expressed in plain SQL."""

from fitloom.jobs.census.tables import PERSONS
from fitloom.jobs.duckdb_sql import finite_or_null

WAGES = f"SELECT *, {finite_or_null(f'earns / nullif({finite_or_null("hours")}, 0)')} AS wage FROM census_persons"

PERSONS_AND_HOMES = f"""
    SELECT p.* RENAME (h_state AS h_state_x), h.h_state AS h_state_y, rentshouse, married
    FROM ({WAGES}) p JOIN census_homes h ON p.row_id = h.row_id
"""

PREVIEW = f"SELECT row_id, h_state, earns, hours, wage FROM ({WAGES}) ORDER BY row_id LIMIT 10"

STATE_WAGES = f"""
    SELECT h_state, count(*) AS n_persons, count(wage) AS n_wages, avg(wage) AS mean_wage
    FROM ({WAGES}) GROUP BY h_state
"""

PARENTS = f"SELECT row_id, h_state, {finite_or_null('earns')} AS earns, children FROM census_persons WHERE children > 0"

WORKING_SCHEMA = """
    SELECT 'persons' AS table_name, unnest([1, 2, 3, 4]) AS column_no,
           unnest(['row_id', 'h_state', 'earns', 'hours']) AS column_name, 4 AS n_columns,
           (SELECT count(*) FROM census_persons) AS n_rows
    UNION ALL
    SELECT 'homes', unnest([1, 2, 3, 4]), unnest(['row_id', 'h_state', 'rentshouse', 'married']), 4,
           (SELECT 2 * count(*) FROM census_homes)
"""

COLUMN_STATISTICS = " UNION ALL ".join(
    f"""
    SELECT {column_no} AS column_no, '{column}' AS column_name, count(*) AS n_rows, count(*) - count(v) AS n_missing,
           count(DISTINCT v) AS n_distinct, avg(v) AS mean_value, var_samp(v) AS sample_variance,
           min(v)::double AS min_value, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2,
           quantile_cont(v, 0.75) AS q3, max(v)::double AS max_value,
           first(v ORDER BY copies DESC, v)::double AS most_frequent
    FROM (SELECT v, count(v) OVER (PARTITION BY v) AS copies FROM (SELECT {finite_or_null(column)} AS v FROM census_persons))"""
    for column_no, column in enumerate(PERSONS.columns, start=1)
)
