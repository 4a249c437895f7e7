"""DuckDB equivalents of the abalone jobs that can be expressed in plain SQL."""

from fitloom.jobs.abalone.tables import RINGS_SPEC, SAMPLE_FEED, SAMPLE_LINE_FORMAT
from fitloom.jobs.duckdb_sql import (
    format_each,
    finite_or_null,
    parse_feed_sql,
    try_cast_sql,
)

INFERRED_COLUMNS = f"""
    WITH fields AS (
        SELECT unnest({list(RINGS_SPEC.columns)}) AS column_name, unnest([{", ".join(RINGS_SPEC.columns)}]) AS field, line_no
        FROM ({parse_feed_sql(SAMPLE_FEED, SAMPLE_LINE_FORMAT)}) WHERE outcome = 'loaded'
    )
    SELECT list_position({list(RINGS_SPEC.columns)}, column_name) AS column_no, column_name,
           CASE WHEN count(field) = 0 OR count(number) < count(field) THEN 'string'
                WHEN count(whole) < count(field) THEN 'double' ELSE 'int' END AS inferred_type,
           count(field) AS n_values, count(line_no) - count(field) AS n_null,
           if(inferred_type = 'string', NULL, min(number)) AS min_value,
           if(inferred_type = 'string', NULL, max(number)) AS max_value,
           if(inferred_type = 'string', NULL, avg(number)) AS mean_value
    FROM unnest({list(RINGS_SPEC.columns)}) names(column_name)
    LEFT JOIN (SELECT *, {try_cast_sql("field", "int")} AS whole, {try_cast_sql("field", "double")} AS number FROM fields)
    USING (column_name)
    GROUP BY column_name
"""

PACKED_COLUMNS = f"""
    SELECT site_id, count(*) AS n, list(sample_id ORDER BY sample_id) AS sample_ids,
           list(sex ORDER BY sample_id) AS sex,
           {format_each(RINGS_SPEC.measures, lambda name: f"list({finite_or_null(name)} ORDER BY sample_id) AS {name}")}
    FROM abalone_samples WHERE site_id IS NOT NULL GROUP BY site_id
"""

SITE_LINES = """
    WITH points AS (
        SELECT site_id, shell_weight AS x, rings AS y, count(*) OVER (PARTITION BY site_id) AS n,
               row_number() OVER (PARTITION BY site_id ORDER BY shell_weight, sample_id) AS k
        FROM abalone_samples WHERE site_id IS NOT NULL AND isfinite(shell_weight) AND isfinite(rings)
    ), slopes AS (
        SELECT site_id, (median(y) FILTER (k > n - n // 3) - median(y) FILTER (k <= n // 3))
               / nullif(median(x) FILTER (k > n - n // 3) - median(x) FILTER (k <= n // 3), 0) AS slope
        FROM points GROUP BY site_id
    )
    SELECT site_id, n, if(slope IS NULL, 'no_fit', 'ok') AS status, slope, median(y - slope * x) AS intercept
    FROM points JOIN slopes USING (site_id) GROUP BY ALL
"""

SITE_LINE_SCORES = f"""
    SELECT sample_id, site_id, prediction, if(error < 1e-9, 0, error) AS site_mae
    FROM (SELECT sample_id, site_id, intercept + slope * {finite_or_null("shell_weight")} AS prediction,
                 avg(abs({finite_or_null("rings")} - prediction)) OVER (PARTITION BY site_id) AS error
          FROM abalone_samples JOIN ({SITE_LINES}) USING (site_id) WHERE status = 'ok')
"""

REGION_LINE_ERRORS = f"""
    SELECT region_no, count(*) AS n_samples, count(error) AS n_scored,
           avg(error) AS mean_error, avg(abs(error)) AS mean_absolute_error
    FROM (SELECT region_no, {finite_or_null("rings")} - intercept - slope * {finite_or_null("shell_weight")} AS error
          FROM abalone_samples LEFT JOIN ({SITE_LINES}) USING (site_id) WHERE site_id IS NOT NULL)
    GROUP BY region_no
"""
