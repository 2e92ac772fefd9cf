"""Safe casts that never silently alter a value, regardless of the session time zone or ANSI mode.

Casts are built as SQL expression strings so that a wide table can be cast in a single Spark call.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from stormledger.functions.text import DECIMAL_PATTERN

TYPE_KINDS = {
    "integer": IntegralType,
    "float": (FloatType, DoubleType),
    "decimal": DecimalType,
    "text": (StringType, VarcharType, CharType),
    "timestamp": (TimestampType, TimestampNTZType),
}

# Integer types, ordered from narrowest to widest.
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint", "decimal(38,0)")

# Allow a trailing ".0", which appears when an ID has been stored in a float column.
ID_PATTERN = r"\A[+-]?[0-9]++(?:\.0*+)?\z"

# ISO 8601 timestamp components. Only the date is required.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?"
TIMEZONE_PATTERN = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"


def get_type_kind(data_type: DataType) -> str:
    """Classify a data type as integer, float, decimal, text, timestamp or other."""
    return next(
        (kind for kind, types in TYPE_KINDS.items() if isinstance(data_type, types)),
        "other",
    )


def cast_or_fail(expr: str, source_type: DataType, target_type: str) -> str:
    """Build a SQL cast that fails the job on any value `cast_or_null` rejects, including the value in the error."""
    cast_expr = _checked_cast(expr, source_type, target_type)
    if cast_expr is None:
        return _plain_cast(expr, source_type, target_type)
    value_label = (
        "a date"
        if target_type == "timestamp"
        else "an id" if _is_integer_type(target_type) else "an amount"
    )
    error_expr = (
        f"raise_error(concat('{value_label} does not fit {target_type}: ', {expr}))"
    )
    return f"CASE WHEN {expr} IS NOT NULL THEN coalesce({cast_expr}, {error_expr}) END"


def cast_or_null(expr: str, source_type: DataType, target_type: str) -> str:
    """Build a SQL cast that returns null for values that are invalid for the target type.

    IDs must be integral and in range, strings must parse as finite numbers or valid timestamps, and amounts must
    not overflow. Timestamps without a time zone are interpreted as UTC, and dates as midnight UTC.
    """
    return _checked_cast(expr, source_type, target_type) or _plain_cast(
        expr, source_type, target_type
    )


def can_cast_fail(source_type: DataType, target_type: str) -> bool:
    """Return whether casting from the source type to the target type can fail for some value."""
    return _checked_cast("value", source_type, target_type) is not None


def _is_integer_type(data_type: str) -> bool:
    return (
        data_type in INTEGER_TYPES
        or re.fullmatch(r"decimal\([0-9]+,0\)", data_type) is not None
    )


def _plain_cast(expr: str, source_type: DataType, target_type: str) -> str:
    if target_type == "timestamp" and isinstance(
        source_type, DateType | TimestampNTZType
    ):
        return f"timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', {expr}::timestamp_ntz))"
    return f"CAST({expr} AS {target_type})"


def _checked_cast(expr: str, source_type: DataType, target_type: str) -> str | None:
    """Build a SQL cast that maps invalid values to null, or return None if no validation is needed."""
    kind = get_type_kind(source_type)
    source_ddl = source_type.simpleString()
    if source_ddl == target_type or (
        source_ddl in INTEGER_TYPES
        and target_type in INTEGER_TYPES[INTEGER_TYPES.index(source_ddl) :]
    ):
        return None
    if _is_integer_type(target_type):
        # Check for a fractional part in the source type; comparing with the cast value would round it away first.
        return {
            "text": f"IF({expr} RLIKE r'{ID_PATTERN}', TRY_CAST(substring_index({expr}, '.', 1) AS {target_type}), NULL)",
            "float": f"TRY_CAST(IF({expr} % 1 = 0 AND abs({expr}) < pow(2, 63), {expr}, NULL)::bigint AS {target_type})",
            "decimal": f"IF({expr} % 1 = 0, TRY_CAST({expr} AS {target_type}), NULL)",
            "integer": f"TRY_CAST({expr} AS {target_type})",
        }.get(kind)
    if kind == "text" and (
        target_type == "double" or target_type.startswith("decimal")
    ):
        number_expr = f"TRY_CAST(IF({expr} RLIKE r'{DECIMAL_PATTERN}', {expr}, NULL) AS {target_type})"
        # The lambda parses the string only once and keeps many such casts from exceeding the codegen method size limit.
        return f"get(filter(array({number_expr}), parsed -> abs(parsed) < double('infinity')), 0)"
    if kind == "text" and target_type == "timestamp":
        return rf"""TRY_CAST(CASE
            WHEN {expr} RLIKE r'\A{DATE_PATTERN}{TIME_PATTERN}{TIMEZONE_PATTERN}\z' THEN regexp_replace({expr}, r'\A.{{16}}(?!:)', '$0:00')
            WHEN {expr} RLIKE r'\A{DATE_PATTERN}(?:{TIME_PATTERN})?\z'
            THEN concat({expr}, substr(' 00:00:00', length({expr}) - 9), 'Z')
        END AS timestamp)"""
    return (
        f"TRY_CAST({expr} AS {target_type})"
        if target_type.startswith("decimal")
        else None
    )
