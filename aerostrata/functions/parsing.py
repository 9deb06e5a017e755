"""Parse numbers and dates from strings.

The functions take and return SQL expression strings, so a 60-column projection reaches Spark in a
single call. A regex guards each cast, because Spark would otherwise accept ``1d``, ``NaN`` and the
date ``2025``. None of the functions depends on the session's ANSI mode or time zone.
"""

import re
from collections.abc import Sequence

from aerostrata.functions.sql_text import literal

DEFAULT_DATE_FORMATS = ("yyyy-M-d",)

_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
_DECIMAL_PATTERN = r"^ *[+-]?(?:\d+(?:{mark}\d*)?|{mark}\d+)(?:[eE][+-]?\d+)? *\z"
_DATE_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "M": r"\d\d?",
    "MM": r"\d\d",
    "d": r"\d\d?",
    "dd": r"\d\d",
}


def try_parse_number(expr: str, data_type: str, decimal_comma: bool = False) -> str:
    """Parse ``expr`` as ``data_type``, returning null if it is malformed or out of range.

    With ``decimal_comma``, a comma is also a valid decimal separator, and integer types accept
    fractional values and truncate them toward zero. Thousands separators are never accepted.
    """
    if decimal_comma:
        pattern = _DECIMAL_PATTERN.format(mark="[.,]")
        value = f"try_cast(replace({expr}, ',', '.') AS double)"
    else:
        pattern = (
            _DECIMAL_PATTERN.format(mark="[.]")
            if data_type == "double"
            else _INTEGER_PATTERN
        )
        value = expr
    return f"IF({expr} RLIKE r'{pattern}', try_cast({value} AS {data_type}), NULL)"


def parse_number_strict(expr: str, data_type: str, decimal_comma: bool = False) -> str:
    """Parse ``expr`` like :func:`try_parse_number`, but fail the job on invalid non-null values."""
    return _raise_on_failed_cast(
        try_parse_number(expr, data_type, decimal_comma), expr, data_type
    )


def round_to_int(expr: str) -> str:
    """Round a double half to even, and fail the job if the result does not fit in an int."""
    return _raise_on_failed_cast(f"try_cast(rint({expr}) AS int)", expr, "int")


def try_parse_date(
    expr: str, date_formats: str | Sequence[str] = DEFAULT_DATE_FORMATS
) -> str:
    """Parse all of ``expr`` with the first format that yields a valid date, or return null."""
    formats = [date_formats] if isinstance(date_formats, str) else date_formats
    return (
        f"coalesce({', '.join(_parse_date_with_format(expr, fmt) for fmt in formats)})"
    )


def detect_date_format(expr: str, date_formats: Sequence[str]) -> str:
    """Return the format that :func:`try_parse_date` uses for ``expr``, or null if none matches."""
    cases = (
        f"WHEN {_parse_date_with_format(expr, fmt)} IS NOT NULL THEN {literal(fmt)}"
        for fmt in date_formats
    )
    return f"CASE {' '.join(cases)} END"


def _parse_date_with_format(expr: str, date_format: str) -> str:
    """Parse a date with three delimited numeric fields; use Spark's parser for other formats."""
    tokens = re.split("([A-Za-z]+)", date_format)
    field_order = [field[0] for field in tokens[1::2] if field in _DATE_FIELD_PATTERNS]
    if len(tokens) != 7 or sorted(field_order) != ["M", "d", "y"]:
        return f"try_to_date({expr}, {literal(date_format)})"
    regex_parts = (
        f"({_DATE_FIELD_PATTERNS[t]})" if t in _DATE_FIELD_PATTERNS else re.escape(t)
        for t in tokens
    )
    pattern = literal(rf"^{''.join(regex_parts)}\z")
    replacement = "-".join(f"${field_order.index(field) + 1}" for field in "yMd")
    iso_date = (
        expr
        if date_format == "yyyy-M-d"
        else f"regexp_replace({expr}, {pattern}, '{replacement}')"
    )
    return f"IF({expr} RLIKE {pattern}, try_cast({iso_date} AS date), NULL)"


def _raise_on_failed_cast(cast_expr: str, source_expr: str, data_type: str) -> str:
    message = literal(f"{source_expr} holds a value that is no {data_type}: ")
    error_expr = f"raise_error({message} || CAST({source_expr} AS string))"
    return f"IF({source_expr} IS NULL, NULL, coalesce({cast_expr}, {error_expr}))"
