"""SQL fragments for the `duckdb_sql` modules, which define the expected job results as DuckDB queries.

The queries refer to the input tables by name. The tests compare each job's output with its reference query.
"""

from collections.abc import Callable, Iterable, Sequence

from fitloom.sources.delimited import LineFormat


def format_each(
    names: Iterable[str], template: Callable[[str], str], separator: str = ", "
) -> str:
    """Apply `template` to each name and join the results with `separator`."""
    return separator.join(map(template, names))


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values of `expr` with null."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def all_finite(columns: Iterable[str]) -> str:
    """Return a SQL predicate that is true when all columns are non-null and finite."""
    return f"coalesce({format_each(columns, lambda name: f'isfinite({name})', ' AND ')}, false)"


def try_cast_sql(expr: str, data_type: str) -> str:
    """Return SQL that casts a string expression to `data_type`, yielding null for invalid input."""
    if data_type == "string":
        return expr
    pattern, cast_expr = {
        "int": (" *[+-]?[0-9]+ *", f"try_cast({expr} AS int)"),
        "bigint": (" *[+-]?[0-9]+ *", f"try_cast({expr} AS bigint)"),
        "double": (
            r" *[+-]?[0-9]+(\.[0-9]+)? *",
            finite_or_null(f"try_cast({expr} AS double)"),
        ),
        "timestamp_ntz": (
            "[0-9]{4}-[0-9]{2}-[0-9]{2}",
            f"if({expr} >= '0001', try_cast({expr} AS timestamp), NULL)",
        ),
    }[data_type]
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {cast_expr} END)"


def draw(key: str) -> str:
    """Return SQL that hashes `key` to a deterministic uniform value in [0, 1)."""
    return f"(('0x' || substr(md5('42:' || {key}), 1, 13))::bigint / 4503599627370496)"


def parse_feed_sql(feed: str, line_format: LineFormat) -> str:
    """Build a query that parses a feed's lines into `file_id`, `line_no`, `outcome` and the typed columns."""
    fields = "string_split(line, ',')"
    well_formed = "NOT regexp_matches(line, '[\\r\\n]')"
    if line_format.quoting:
        field_pattern = '("([^"]|"")*"|[^",]*),'
        unquoted = """if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)"""
        fields = f"list_transform(regexp_extract_all(line || ',', '{field_pattern}', 1), lambda f: {unquoted})"
        well_formed += f" AND regexp_full_match(line || ',', '({field_pattern})+')"
    null_markers = format_each(
        ("", *line_format.null_markers), lambda marker: f"'{marker}'"
    )
    columns = [
        (f"f[{i}]", name, dtype)
        for i, (name, dtype) in enumerate(line_format.columns.items(), start=1)
    ]
    all_castable = " AND ".join(
        f"({expr} IS NULL OR {try_cast_sql(expr, dtype)} IS NOT NULL)"
        for expr, _, dtype in columns
    )
    return f"""
        SELECT file_id, line_no,
               CASE WHEN {line_format.header} AND line_no = 1 THEN 'header'
                    WHEN {well_formed} AND len(f) = {len(columns)} AND {all_castable} THEN 'loaded'
                    ELSE 'rejected' END AS outcome,
               {", ".join(f'{try_cast_sql(expr, dtype)} AS "{name}"' for expr, name, dtype in columns)}
        FROM (SELECT *, list_transform({fields}, lambda f: if(f IN ({null_markers}), NULL, f)) AS f
              FROM delivery_lines WHERE feed = '{feed}')"""


def tree_traversal_sql(
    input_sql: str, nodes_table: str, tree_keys: Sequence[str], features: Sequence[str]
) -> str:
    """Build a recursive query that returns the final node of each decision tree traversal.

    `input_sql` must return one row per traversal, with the `tree_keys` columns and the feature vector `x`.
    """
    join_condition = format_each(tree_keys, lambda key: f"n.{key} = w.{key}", " AND ")
    return f"""
        WITH RECURSIVE walks AS (
            SELECT row_number() OVER () AS walk_no, w.*, n.node_no, n.feature, n.threshold, n.node_class
            FROM ({input_sql}) w JOIN {nodes_table} n ON {join_condition} AND n.node_no = 1
            UNION ALL
            SELECT w.* EXCLUDE (node_no, feature, threshold, node_class),
                   n.node_no, n.feature, n.threshold, n.node_class
            FROM walks w JOIN {nodes_table} n ON {join_condition} AND n.node_no = 2 * w.node_no::hugeint
                 + (w.x[list_position({list(features)}, w.feature)] > {finite_or_null("w.threshold")})::int
        )
        SELECT * EXCLUDE (x, feature, threshold) FROM walks
        QUALIFY node_no = max(node_no) OVER (PARTITION BY walk_no)"""
