"""Equivalent DuckDB queries for the car jobs that can be expressed in plain SQL."""

from fitloom.jobs.cars.tables import CAR_FEED, CAR_LINE_FORMAT, FUEL_ECONOMY_SPEC
from fitloom.jobs.duckdb_sql import all_finite, format_each, parse_feed_sql

LOADED_CARS = f"""
    SELECT row_number() OVER (ORDER BY file_id, line_no) AS car_id, * EXCLUDE (outcome)
    FROM ({parse_feed_sql(CAR_FEED, CAR_LINE_FORMAT)}) WHERE outcome = 'loaded'
"""

COMPLETE_CASES = f"""
    SELECT body_style, count(*) AS n,
           {format_each(FUEL_ECONOMY_SPEC.columns, lambda c: f"count(*) FILTER (NOT {all_finite([c])}) AS missing_{c}")},
           count(*) FILTER ({all_finite(FUEL_ECONOMY_SPEC.predictors)}) AS n_scorable,
           count(*) FILTER ({all_finite(FUEL_ECONOMY_SPEC.columns)}) AS n_complete
    FROM car_specs GROUP BY body_style
"""

_SCALED = "if(min({0}) OVER style < max({0}) OVER style, {0} / stddev_pop({0}) OVER style, NULL) AS scaled_{0}"
SCALED_FEATURES = f"""
    SELECT car_id, body_style, {format_each(FUEL_ECONOMY_SPEC.predictors, _SCALED.format)}
    FROM car_specs WHERE body_style IS NOT NULL AND {all_finite(FUEL_ECONOMY_SPEC.columns)}
    WINDOW style AS (PARTITION BY body_style)
"""
