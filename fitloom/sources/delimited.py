"""Parse CSV lines into typed records, with a reason for every rejected line.

Spark's CSV reader silently skips blank lines and repairs malformed quotes, so it cannot account for every
input line. This parser does, using built-in string and array functions, in both batch and streaming queries.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fitloom.functions.sql_text import literal, column_list_sql, quoted
from fitloom.functions.values import try_cast_strict
from fitloom.plans.execution import evaluate_once

# A field is either fully double-quoted, with inner quotes escaped by doubling, or contains no quotes or commas.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_VALID_QUOTING_PATTERN = rf"^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
# Formats guaranteed to be valid for each type. Most fields match, but one that does not may still be valid.
_FAST_PATH_PATTERNS = {
    "string": r'[^",\r\n]*+',
    "int": "-?[0-9]{1,9}+",
    "bigint": "-?[0-9]{1,18}+",
    "double": "-?[0-9]{1,18}+(?:[.][0-9]++)?",
    **dict.fromkeys(
        ("date", "timestamp_ntz"),
        "[1-9][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])",
    ),
}
_FAST_PATH_QUOTED_PATTERN = r'(?:"[^"\r\n]*+")++|[^",\r\n]*+'


@dataclass(frozen=True)
class LineFormat:
    """Format of a single-line record: ordered column names and SQL types. Empty fields are always null."""

    columns: Mapping[str, str]
    header: bool = False
    quoting: bool = False
    null_markers: tuple[str, ...] = ()


def parse_lines(
    lines_df: DataFrame, line_format: LineFormat, is_first_line: str = "line_no = 1"
) -> DataFrame:
    """Parse the `line` column, adding `outcome`, `reason` and the format's typed columns.

    The outcome is 'header', 'rejected' or 'loaded'. Only rejected lines have a reason, and only loaded
    lines have values: a single invalid field rejects the entire line.
    """
    is_header = is_first_line if line_format.header else "false"
    # The single-element array binds the fields to a lambda variable, so the line is split once for all checks.
    reason_expr = f"transform(array({_fields(line_format)}), fields -> {_rejection_reason_expr('fields', line_format)})[0]"
    validated_df = evaluate_once(
        lines_df,
        {
            "reason": f"if({is_header} OR {_fast_path_condition(line_format)}, NULL, {reason_expr})"
        },
    )
    outcome_expr = f"CASE WHEN {is_header} THEN 'header' WHEN reason IS NULL THEN 'loaded' ELSE 'rejected' END"
    fields_df = evaluate_once(
        validated_df.withColumn("outcome", expr(outcome_expr)),
        {"_fields": f"if(outcome = 'loaded', {_fields(line_format)}, NULL)"},
    )
    return fields_df.selectExpr(
        "* EXCEPT (_fields)",
        *(
            f"cast(get(_fields, {position}) AS {data_type}) AS {quoted(name)}"
            for position, (name, data_type) in enumerate(line_format.columns.items())
        ),
    )


def reject_where(parsed_df: DataFrame, condition: str, reason: str) -> DataFrame:
    """Mark loaded lines that match `condition` as rejected with the given `reason`."""
    should_reject = f"outcome = 'loaded' AND ({condition})"
    return parsed_df.withColumns(
        {
            "outcome": expr(f"if({should_reject}, 'rejected', outcome)"),
            "reason": expr(f"if({should_reject}, {literal(reason)}, reason)"),
        }
    )


def get_loaded_records(
    parsed_df: DataFrame, line_format: LineFormat, *lineage_cols: str
) -> DataFrame:
    """Return the loaded records, with the `lineage_cols` that identify their source before the typed columns."""
    return parsed_df.filter("outcome = 'loaded'").selectExpr(
        *map(quoted, [*lineage_cols, *line_format.columns])
    )


def get_rejected_lines(parsed_df: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return the raw rejected lines with their rejection `reason`."""
    return parsed_df.filter("outcome = 'rejected'").selectExpr(
        f"* EXCEPT (outcome, {column_list_sql(line_format.columns)})"
    )


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type (int, double or string) that fits all values of each string column."""
    values_df = df.selectExpr(
        f"posexplode(array({column_list_sql(df.columns)})) AS (position, text)"
    )
    type_rank_expr = (
        f"CASE WHEN {try_cast_strict('text', 'int')} IS NOT NULL THEN 0 "
        f"WHEN {try_cast_strict('text', 'double')} IS NOT NULL THEN 1 ELSE 2 END"
    )
    max_ranks = dict(
        values_df.filter("text IS NOT NULL")
        .groupBy("position")
        .agg(expr(f"max({type_rank_expr})"))
        .collect()
    )
    return {
        name: ("int", "double", "string")[max_ranks.get(position, 2)]
        for position, name in enumerate(df.columns)
    }


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast string columns to the types returned by `infer_types`."""
    types = infer_types(df)
    return df.selectExpr(
        *(
            f"cast({quoted(name)} AS {types[name]}) AS {quoted(name)}"
            for name in df.columns
        )
    )


def _fields(line_format: LineFormat) -> str:
    """Return SQL that splits `line` into an array of nullable fields, or yields null if its quoting is malformed."""
    fields_expr = "split(line, ',', -1)"
    if line_format.quoting:
        unquote_expr = """if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
        fields_expr = f"""
            CASE WHEN NOT contains(line, '"') THEN {fields_expr}
                 WHEN line RLIKE r'{_VALID_QUOTING_PATTERN}'
                 THEN transform(regexp_extract_all(line || ',', r'({_FIELD_PATTERN}),'), field -> {unquote_expr})
            END"""
    null_markers = ", ".join(map(literal, ("", *line_format.null_markers)))
    return (
        f"transform({fields_expr}, field -> if(field IN ({null_markers}), NULL, field))"
    )


def _fast_path_condition(line_format: LineFormat) -> str:
    """Return a single regex predicate that lets most lines skip the much slower per-field validation."""
    type_patterns = _FAST_PATH_PATTERNS | (
        {"string": _FAST_PATH_QUOTED_PATTERN} if line_format.quoting else {}
    )
    null_pattern = "|".join(map(re.escape, (*line_format.null_markers, "")))
    # Atomic groups prevent backtracking into matched fields, so a failed match takes linear time.
    line_pattern = "".join(
        f"(?>(?:{type_patterns[data_type]}|{null_pattern}),)"
        for data_type in line_format.columns.values()
    )
    return f"line || ',' RLIKE {literal(rf'^{line_pattern}\z')}"


def _rejection_reason_expr(fields_expr: str, line_format: LineFormat) -> str:
    """Return SQL for a line's rejection reason, which is null if the line is valid."""
    types = list(line_format.columns.values())
    type_checks = " ".join(
        f"WHEN '{data_type}' THEN {try_cast_strict('field', data_type)} IS NULL"
        for data_type in dict.fromkeys(types)
    )
    invalid_flags = f"zip_with({fields_expr}, {literal(types)}, (field, kind) -> field IS NOT NULL AND CASE kind {type_checks} END)"
    error_messages = literal(
        f"{name} is not a valid {data_type}"
        for name, data_type in line_format.columns.items()
    )
    return f"""
        CASE WHEN line IS NULL THEN 'no line'
             WHEN contains(line, chr(10)) OR contains(line, chr(13)) THEN 'line break'
             WHEN {fields_expr} IS NULL THEN 'misplaced quote'
             WHEN size({fields_expr}) != {len(types)} THEN concat(size({fields_expr}), ' fields instead of {len(types)}')
             ELSE get({error_messages}, int(array_position({invalid_flags}, true)) - 1)
        END"""
