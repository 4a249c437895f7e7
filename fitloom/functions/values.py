"""SQL expressions for missing-value handling, safe arithmetic and strict string casts.

A value is *missing* when it is null, NaN or infinite.
"""

INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(?:[.][0-9]+)? *\z"
DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_finite(number: str) -> str:
    """Return a predicate that is false if `number` is missing and true otherwise. Spark orders NaN above infinity."""
    return f"({number} IS NOT NULL AND {number} > double('-inf') AND {number} < double('inf'))"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinities with null."""
    return f"if(abs(double({number})) < double('inf'), {number}, NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning null if an operand is missing, the denominator is 0 or the result overflows."""
    return finite_or_null(f"try_divide({numerator}, {finite_or_null(denominator)})")


def zero_below(number: str, threshold: float) -> str:
    """Replace values below `threshold` with 0 to suppress numerical noise."""
    return f"if({number} < double('{threshold!r}'), 0D, {number})"


def round_to_int(number: str) -> str:
    """Round half to even to a 32-bit integer, returning null if the value is missing or out of range."""
    return f"if(rint({number}) BETWEEN -2147483648D AND 2147483647D, int(rint({number})), NULL)"


def try_cast_strict(expr: str, data_type: str) -> str:
    """Cast a string expression to `data_type`, returning null for invalid input.

    This is stricter than Spark's cast, which also accepts tabs, exponents, 'NaN' and partial dates. Integers must be
    ASCII digits with an optional sign and surrounding spaces, doubles may also have a fractional part, and
    dates and timestamps must be YYYY-MM-DD.
    """
    if data_type == "string":
        return expr
    if data_type in ("int", "bigint"):
        return _cast_if_matches(expr, INTEGER_PATTERN, data_type)
    if data_type == "double":
        return f"if({expr} RLIKE r'{DECIMAL_PATTERN}', {finite_or_null(f'try_cast({expr} AS double)')}, NULL)"
    if data_type in ("date", "timestamp_ntz"):
        return _cast_if_matches(expr, DATE_PATTERN, data_type)
    raise ValueError(f"cannot read text as {data_type}")


def valid_label_or_null(label: str, classes: str) -> str:
    """Replace labels that are not in the `classes` array with null."""
    return f"if(array_contains({classes}, {label}), {label}, NULL)"


def _cast_if_matches(expr: str, pattern: str, data_type: str) -> str:
    return f"if({expr} RLIKE r'{pattern}', try_cast({expr} AS {data_type}), NULL)"
