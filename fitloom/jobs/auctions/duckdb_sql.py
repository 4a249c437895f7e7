"""Equivalent DuckDB queries for the auction jobs that can be expressed in plain SQL."""

from fitloom.jobs.auctions.reports import CANDIDATE_KEYS, TEXT_COLUMNS
from fitloom.jobs.auctions.tables import (
    AUCTION_FEED,
    AUCTION_LINE_FORMAT,
    BAD_BUY_SPEC,
    PRICES,
)
from fitloom.jobs.duckdb_sql import (
    all_finite,
    format_each,
    finite_or_null,
    parse_feed_sql,
    try_cast_sql,
    tree_traversal_sql,
)

_PARSED_LINES = parse_feed_sql(AUCTION_FEED, AUCTION_LINE_FORMAT)
_IS_CLEAN = "transmission IS NOT NULL AND " + format_each(
    PRICES, lambda price: f"{try_cast_sql(price, 'int')} IS NOT NULL", " AND "
)
_FEATURES = ", ".join(BAD_BUY_SPEC.features)

LOADED_PURCHASES = f"SELECT * EXCLUDE (file_id, line_no, outcome) FROM ({_PARSED_LINES}) WHERE outcome = 'loaded'"

UPDATED_PURCHASES = f"""
    WITH changes AS (
        SELECT * EXCLUDE (file_id, line_no, outcome) FROM ({_PARSED_LINES}) WHERE outcome = 'loaded' AND refid IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY refid ORDER BY file_id DESC, line_no DESC) = 1
    )
    SELECT *, if(refid IN (SELECT refid FROM auction_purchases), 'updated', 'inserted') AS change_kind FROM changes
    UNION ALL
    SELECT DISTINCT *, 'kept' FROM auction_purchases WHERE refid NOT IN (SELECT refid FROM changes)
"""

INGESTED_FILES = f"""
    SELECT file_id, count(*) AS n_lines,
           count(*) FILTER (outcome = 'header') AS n_header,
           count(*) FILTER (outcome = 'rejected') AS n_rejected,
           count(*) FILTER (outcome = 'loaded' AND NOT is_clean) AS n_unclean,
           count(*) FILTER (outcome = 'loaded' AND is_clean) AS n_loaded,
           coalesce(sum(price) FILTER (outcome = 'loaded' AND is_clean), 0)::bigint AS price_total
    FROM (SELECT *, {_IS_CLEAN} AS is_clean, {try_cast_sql("mmrcurrentauctionaverageprice", "int")} AS price FROM ({_PARSED_LINES}))
    GROUP BY file_id
"""

CLEAN_PURCHASES = f"""
    SELECT * REPLACE ({format_each(PRICES, lambda price: f"try_cast({price} AS int) AS {price}")})
    FROM auction_purchases WHERE {_IS_CLEAN}
"""

FEATURE_ROWS = f"""
    SELECT * REPLACE (try_cast(round_even({finite_or_null("vehbcost")}, 0) AS int) AS vehbcost) FROM ({CLEAN_PURCHASES})
"""

LARGE_STATE_ROWS = f"""
    SELECT refid, vnst, isbadbuy, count(*) OVER (PARTITION BY vnst) AS state_rows
    FROM ({CLEAN_PURCHASES}) WHERE vnst IS NOT NULL QUALIFY state_rows > 1000
"""

CLASS_WEIGHTS = f"""
    SELECT refid, vnst, isbadbuy, if(isbadbuy IN (0, 1), 0.5 / count(*) OVER (PARTITION BY vnst, isbadbuy), 0) AS weight
    FROM ({CLEAN_PURCHASES}) WHERE vnst IS NOT NULL
"""

PACKED_MATRICES = f"""
    SELECT vnst, (row_no - 1) // 1000 + 1 AS block_no, min(refid) AS first_refid, count(*)::int AS n_rows,
           15 AS num_features, flatten(list([isbadbuy, {_FEATURES}] ORDER BY row_no)) AS features_matrix
    FROM (SELECT *, row_number() OVER (PARTITION BY vnst ORDER BY refid) AS row_no FROM ({FEATURE_ROWS}))
    GROUP BY vnst, block_no
"""

SORTED_POSITIONS = f"""
    SELECT row_number() OVER (ORDER BY vnst NULLS LAST, vehbcost DESC NULLS FIRST, refid) AS row_no, *
    FROM (SELECT vnst, {finite_or_null("vehbcost")} AS vehbcost, refid FROM auction_purchases)
"""

AGE_PROFILE = """
    SELECT vehicleage, count(*) AS n, count(*) FILTER (isbadbuy = 0) AS n_good,
           count(*) FILTER (isbadbuy = 1) AS n_bad, n_bad / n AS frac_bad_buy
    FROM auction_purchases GROUP BY vehicleage
"""

_VALUE_COUNTS = """SELECT '{0}' AS name, "{0}"::varchar AS value, count(*) AS n FROM purchases GROUP BY value"""

TEXT_PROFILE = f"""
    WITH purchases AS (SELECT * REPLACE (purchdate::date AS purchdate) FROM auction_purchases)
    SELECT name AS column_name,
           coalesce(sum(n) FILTER (value IS NULL), 0)::bigint AS n_null,
           coalesce(sum(n) FILTER (value = 'NULL'), 0)::bigint AS n_sentinel,
           count(value) AS n_distinct, min(value) AS min_text, max(value) AS max_text,
           first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS most_frequent,
           max(n) FILTER (value IS NOT NULL) AS n_most_frequent,
           max(length(value))::int AS max_length
    FROM unnest({["purchdate", *TEXT_COLUMNS]}) names(name)
    LEFT JOIN ({format_each(["purchdate", *TEXT_COLUMNS], _VALUE_COUNTS.format, " UNION ALL ")}) USING (name)
    GROUP BY name
"""

KEY_SKEW = f"""
    WITH purchases AS (FROM auction_purchases)
    SELECT name AS key_column, count(n) AS n_groups, coalesce(sum(n) FILTER (value IS NULL), 0)::bigint AS n_null,
           first(value ORDER BY n DESC, value NULLS LAST) AS top_value, max(n) AS top_rows,
           max(n) / sum(n) AS top_share, max(n) / avg(n) AS skew_ratio
    FROM unnest({list(CANDIDATE_KEYS)}) names(name)
    LEFT JOIN ({format_each(CANDIDATE_KEYS, _VALUE_COUNTS.format, " UNION ALL ")}) USING (name)
    GROUP BY name
"""

BUYER_HISTORY = """
    WITH ordered AS (
        SELECT byrno, vehbcost, isbadbuy, count(*) OVER (PARTITION BY byrno) AS n,
               row_number() OVER (PARTITION BY byrno ORDER BY refid) AS k
        FROM auction_purchases WHERE byrno IS NOT NULL AND isfinite(vehbcost)
    ), runs AS (
        SELECT *, k - max(if(isbadbuy = 1, 0, k)) OVER (PARTITION BY byrno ORDER BY k) AS run FROM ordered
    )
    SELECT byrno, n, sum(vehbcost * if(k = 1, 1, 0.1) * pow(0.9, n - k)) AS smoothed_cost, max(run) AS longest_bad_run
    FROM runs GROUP BY byrno, n
"""

_ENTROPY_TERM = "if({0} > 0, ({0}) * log2(greatest({0}, 1e-300)), 0)"
ROOT_SPLITS = f"""
    WITH counts AS (
        SELECT vnst, feature, value, count(*) FILTER (isbadbuy = 0) AS good, count(*) FILTER (isbadbuy = 1) AS bad
        FROM (SELECT vnst, isbadbuy, unnest({list(BAD_BUY_SPEC.features)}) AS feature, unnest([{_FEATURES}])::double AS value
              FROM ({FEATURE_ROWS}) WHERE vnst IS NOT NULL AND isbadbuy IN (0, 1) AND {all_finite(BAD_BUY_SPEC.features)})
        GROUP BY ALL
    ), sides AS (
        SELECT vnst, feature, (value + lead(value) OVER up_to) / 2 AS threshold,
               (sum(good + bad) OVER up_to)::bigint AS n_left, (sum(good + bad) OVER whole)::bigint AS n,
               0.5 * sum(good) OVER up_to / sum(good) OVER whole AS g,
               0.5 * sum(bad) OVER up_to / sum(bad) OVER whole AS b
        FROM counts WINDOW whole AS (PARTITION BY vnst, feature), up_to AS (PARTITION BY vnst, feature ORDER BY value)
        QUALIFY sum(good) OVER whole > 0 AND sum(bad) OVER whole > 0
    ), best AS (
        SELECT *, 1 + {format_each(["g", "b", "0.5 - g", "0.5 - b"], _ENTROPY_TERM.format, " + ")}
                    - {format_each(["g + b", "1 - g - b"], _ENTROPY_TERM.format, " - ")} AS bits
        FROM sides WHERE n_left >= 7 AND n - n_left >= 7
        QUALIFY bits >= max(bits) OVER (PARTITION BY vnst, feature) - 1e-12
    )
    SELECT vnst, feature, threshold, if(bits < 1e-9, 0, bits) AS gain, n_left, n - n_left AS n_right
    FROM best QUALIFY threshold = min(threshold) OVER (PARTITION BY vnst, feature)
"""

_TREE_TRAVERSALS = tree_traversal_sql(
    f"SELECT refid, vnst, isbadbuy, purchdate, [{_FEATURES}] AS x FROM ({FEATURE_ROWS})",
    "state_tree_nodes",
    ["vnst"],
    BAD_BUY_SPEC.features,
)

TREE_PREDICTIONS = f"SELECT refid, vnst, isbadbuy AS actual_label, node_no, node_class AS pred_label FROM ({_TREE_TRAVERSALS})"

TREE_CONFUSION = f"""
    SELECT vnst, actual_label, pred_label, count(*) AS n
    FROM ({TREE_PREDICTIONS}) WHERE actual_label IN (0, 1) GROUP BY ALL
"""

MONTHLY_CONFUSION = f"""
    SELECT vnst, date_trunc('month', purchdate)::date AS month_start,
           count(DISTINCT refid) FILTER (node_class = 1 AND isbadbuy = 1) AS true_pos,
           count(DISTINCT refid) FILTER (node_class = 1 AND isbadbuy = 0) AS false_pos,
           count(DISTINCT refid) FILTER (node_class != 1 AND isbadbuy = 0) AS true_neg,
           count(DISTINCT refid) FILTER (node_class != 1 AND isbadbuy = 1) AS false_neg
    FROM ({_TREE_TRAVERSALS}) WHERE isbadbuy IN (0, 1) AND purchdate IS NOT NULL GROUP BY ALL
"""

TREE_RULES = """
    WITH RECURSIVE paths AS (
        SELECT *, []::struct(feature varchar, threshold double, above boolean)[] AS tests
        FROM state_tree_nodes WHERE node_no = 1
        UNION ALL
        SELECT n.*, list_append(p.tests, {feature: p.feature, threshold: p.threshold, above: n.node_no % 2 = 1})
        FROM paths p JOIN state_tree_nodes n ON n.vnst = p.vnst AND n.node_no // 2 = p.node_no
        WHERE p.feature IS NOT NULL AND isfinite(p.threshold)
    )
    SELECT vnst, node_no, test.feature AS feature,
           max(test.threshold) FILTER (test.above) AS greater_than,
           min(test.threshold) FILTER (NOT test.above) AS at_most, leaf_depth, node_class
    FROM (SELECT vnst, node_no, node_class, len(tests)::int AS leaf_depth, unnest(tests) AS test
          FROM paths WHERE feature IS NULL)
    GROUP BY ALL
"""
