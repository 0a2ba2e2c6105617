"""Spark SQL expression builders for validating and casting raw CSV fields.

Spark's casts trim whitespace and accept values such as ``1e3``, ``NaN`` or a date without a time, which in these
feeds indicate a corrupt record. Each field must therefore match its type's pattern before it is cast.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import DataType, IntegralType

# Month-day pairs that are valid in every year, and the leap years in which February 29 is also valid.
MONTH_DAY_PATTERN = "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
MULTIPLE_OF_FOUR_PATTERN = "(?:0[48]|[2468][048]|[13579][26])"
LEAP_YEAR_PATTERN = f"[0-9][0-9]{MULTIPLE_OF_FOUR_PATTERN}|{MULTIPLE_OF_FOUR_PATTERN}00"

# Source files format integers as 1 or 1.0, amounts with up to two decimals, and timestamps with second precision.
INTEGER_PATTERN = r"-?[0-9]{1,9}+(?:\.0)?+"
AMOUNT_PATTERN = r"-?(?:[0-9]{1,9}+(?:\.[0-9]{1,2})?+|\.[0-9]{1,2})"
TIMESTAMP_PATTERN = f"(?:(?!0000)[0-9]{{4}}-(?:{MONTH_DAY_PATTERN})|(?:{LEAP_YEAR_PATTERN})-02-29) (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

PATTERNS_BY_TYPE = {
    "double": AMOUNT_PATTERN,
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "timestamp_ntz": TIMESTAMP_PATTERN,
    "string": "[^,]++",
}


def full_match_sql(text_expr: str, pattern: str) -> str:
    """Return a SQL predicate that is true if the entire string matches the pattern."""
    return rf"({text_expr} RLIKE r'\A(?:{pattern})\z')"


def is_malformed_sql(field_expr: str, type_name_expr: str) -> str:
    """Return a SQL predicate that is true if a non-empty field is invalid for the type in ``type_name_expr``."""
    cases = " ".join(
        f"WHEN '{name}' THEN {full_match_sql(field_expr, pattern)}"
        for name, pattern in PATTERNS_BY_TYPE.items()
    )
    return f"({field_expr} <> '' AND NOT CASE {type_name_expr} {cases} ELSE true END)"


def has_valid_leading_fields_sql(line_expr: str, type_names: Iterable[str]) -> str:
    """Return a SQL predicate that is true if each of a line's leading fields is empty or valid for its type."""
    fields_pattern = ",".join(f"(?:{PATTERNS_BY_TYPE[name]})?+" for name in type_names)
    return full_match_sql(line_expr, f"{fields_pattern}(?s:,.*+)?+")


def cast_field_sql(field_expr: str, data_type: DataType) -> str:
    """Return SQL that casts a field to ``data_type``. The field must be well-formed or null."""
    value_expr = (
        f"substring_index({field_expr}, '.', 1)"
        if isinstance(data_type, IntegralType)
        else field_expr
    )
    return f"try_cast({value_expr} AS {data_type.simpleString()})"
