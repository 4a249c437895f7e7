"""DuckDB reference queries for the land cover jobs that can be expressed in plain SQL."""

from fitloom.jobs.duckdb_sql import draw, parse_feed_sql, tree_traversal_sql
from fitloom.jobs.land_cover.tables import (
    FEATURES,
    HILLSHADES,
    PATCH_FEED,
    PATCH_LINES,
    SOIL_TYPES,
    WILDERNESS_AREAS,
)

_VECTOR = f"[{', '.join(FEATURES)}]"
_IS_COMPLETE = f"list_count({_VECTOR}) = {len(FEATURES)}"


def _majority_vote_sql(patches_sql: str, group_keys: str) -> str:
    input_sql = f"SELECT * FROM ({patches_sql}), (SELECT forest_id, tree_no FROM forests WHERE node_no = 1)"
    return f"""
        SELECT {group_keys}, forest_id, node_class AS pred_label, count(*)::int AS n_votes,
               (sum(count(*)) OVER ballot)::int AS n_trees
        FROM ({tree_traversal_sql(input_sql, "forests", ["forest_id", "tree_no"], FEATURES)})
        GROUP BY {group_keys}, forest_id, node_class WINDOW ballot AS (PARTITION BY {group_keys}, forest_id)
        QUALIFY row_number() OVER (ballot ORDER BY count(*) DESC, node_class) = 1"""


LOADED_PATCHES = f"""
    SELECT * EXCLUDE (file_id, line_no, outcome) FROM ({parse_feed_sql(PATCH_FEED, PATCH_LINES)}) WHERE outcome = 'loaded'
"""

USABLE_PATCHES = (
    f"SELECT * FROM forest_patches WHERE cover_type BETWEEN 1 AND 7 AND {_IS_COMPLETE}"
)

CLASS_BALANCE = f"""
    SELECT declared AS cover_type, count(id) AS n, count(id) FILTER ({_IS_COMPLETE}) AS n_complete,
           n / (SELECT nullif(count(*), 0) FROM forest_patches) AS row_share
    FROM unnest([1, 2, 3, 4, 5, 6, 7, NULL]) classes(declared)
    LEFT JOIN forest_patches ON declared IS NOT DISTINCT FROM if(cover_type BETWEEN 1 AND 7, cover_type, NULL)
    GROUP BY declared
"""

_CHECKS = {
    "binary": (WILDERNESS_AREAS + SOIL_TYPES, "list_min(v) >= 0 AND list_max(v) <= 1"),
    "one_wilderness": (WILDERNESS_AREAS, "len(list_filter(v, lambda x: x = 1)) = 1"),
    "one_soil": (SOIL_TYPES, "len(list_filter(v, lambda x: x = 1)) = 1"),
    "hillshade": (HILLSHADES, "list_min(v) >= 0 AND list_max(v) <= 255"),
}
_CHECK_RESULTS = " UNION ALL ".join(
    f"""SELECT cover_type, '{name}' AS check_name, if(list_count(v) = len(v), {predicate}, NULL) AS passed
        FROM (SELECT cover_type, [{", ".join(columns)}] AS v FROM forest_patches)"""
    for name, (columns, predicate) in _CHECKS.items()
)
DICTIONARY_CHECKS = f"""
    SELECT cover_type, check_name, count(*) AS n, count(*) FILTER (NOT passed) AS n_failed,
           count(*) FILTER (passed IS NULL) AS n_unknown, bool_and(passed) AS all_true
    FROM ({_CHECK_RESULTS}) GROUP BY ALL
"""

CLASS_SPLIT = f"""
    SELECT *, class_rank / class_size AS sample_pct, if(5 * class_rank <= 4 * class_size, 'train', 'test') AS split_name
    FROM (SELECT id, cover_type, row_number() OVER (PARTITION BY cover_type ORDER BY {draw("id")}, id) AS class_rank,
                 count(*) OVER (PARTITION BY cover_type) AS class_size
          FROM forest_patches)
"""

FOREST_VOTES = f"""
    WITH forests AS (FROM forest_tree_nodes)
    {_majority_vote_sql(f"SELECT DISTINCT id, {_VECTOR} AS x FROM forest_unlabeled", "id")}
"""

_LABELLED = f"SELECT id, cover_type, {_VECTOR} AS x FROM forest_patches WHERE cover_type BETWEEN 1 AND 7"
FOREST_CONFUSION = f"""
    WITH forests AS (FROM forest_tree_nodes)
    SELECT forest_id, cover_type AS actual_label, pred_label, count(*) AS n,
           n / sum(count(*)) OVER (PARTITION BY forest_id, cover_type) AS class_share
    FROM ({_majority_vote_sql(_LABELLED, "id, cover_type")})
    GROUP BY forest_id, cover_type, pred_label
"""

FEATURE_RELIANCE = f"""
    WITH forests AS (
        FROM forest_tree_nodes WHERE forest_id = (SELECT min(forest_id) FROM forest_tree_nodes WHERE node_no = 1)
    ), paired AS (
        SELECT id, cover_type, own, coalesce(lead(own) OVER ring, first_value(own) OVER ring) AS other
        FROM (SELECT id, cover_type, {_VECTOR} AS own FROM ({USABLE_PATCHES}))
        WINDOW ring AS (ORDER BY {draw("id")}, id)
    ), variants AS (
        SELECT id, cover_type, shuffled, list_transform(own, lambda v, i: if(i = shuffled, other[i], v)) AS x
        FROM paired, range({len(FEATURES) + 1}) positions(shuffled)
    ), scores AS MATERIALIZED (
        SELECT shuffled, count(*) FILTER (pred_label = cover_type) AS hits
        FROM range({len(FEATURES) + 1}) positions(shuffled)
        LEFT JOIN ({_majority_vote_sql("FROM variants", "id, cover_type, shuffled")}) USING (shuffled)
        GROUP BY shuffled
    )
    SELECT {list(FEATURES)}[shuffled] AS feature, (SELECT count(*) FROM paired) AS n,
           (SELECT hits FROM scores WHERE shuffled = 0) AS n_correct, hits AS n_correct_shuffled,
           ((SELECT hits FROM scores WHERE shuffled = 0) - hits)
           / (SELECT nullif(count(*), 0) FROM paired) AS accuracy_drop
    FROM scores WHERE shuffled > 0
"""
