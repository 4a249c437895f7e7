"""Safe quoting of identifiers and literals in Spark SQL expressions."""

import re
from collections.abc import Iterable, Mapping

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ =?.,:-]*")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | Iterable) -> str:
    """Format a value as a SQL literal. Iterables become arrays."""
    if isinstance(value, str):
        # Hex literals are unaffected by the session's escaping and variable-substitution settings.
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, int):
        return str(value)
    return array_sql(map(literal, value))


def column_list_sql(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def array_sql(elements: Iterable[str]) -> str:
    """Return SQL for an array of the given expressions."""
    return f"array({', '.join(elements)})"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Alias each expression with its key in the mapping."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def struct_of(fields: Mapping[str, str]) -> str:
    """Return SQL for a struct with one named field per expression."""
    return f"struct({', '.join(alias_expressions(fields))})"


def explode_rows_sql(rows: Iterable[Mapping[str, str]]) -> str:
    """Return an `inline` expression that explodes each input row into the given rows."""
    return f"inline({array_sql(map(struct_of, rows))})"


def and_conditions(conditions: Iterable[str]) -> str:
    """Combine conditions with AND. The expression is true if there are no conditions."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )
