"""String expressions for splitting delimited records, parsing values and deriving names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted string formats for each type. These are stricter than Spark's casts, which also accept
# surrounding whitespace, "NaN", "1d" and dates without a time.
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
TIMESTAMP_MILLIS_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
)

# A double-quoted field with inner quotes escaped by doubling. Possessive quantifiers make it safe for any length.
QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'

# Characters allowed in filenames, and the subset that is portable across file systems and locales.
VALID_FILENAME_PATTERN = r"[^/\\:\p{Cntrl}]*+"
PORTABLE_FILENAME_PATTERN = r"[A-Za-z0-9_-]*+"

# File systems limit names to 255 bytes; this leaves room for the other parts of a report filename.
MAX_FILENAME_BYTES = 200


def split_commas(line: Column) -> Column:
    """Split an unquoted comma-separated line into fields."""
    return F.split(line, ",")


def split_fields(record: Column, separator: str) -> Column:
    """Split a record and unquote its fields. Quoted fields may contain separators, line breaks and doubled quotes."""
    fields = split_keeping_quotes(record, separator)
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(fields)


def split_keeping_quotes(record: Column, separator: str) -> Column:
    """Split a record into raw fields, preserving quotes."""
    validate_separator(separator)
    escaped_sep = f"\\{separator}"
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(separator)),
        F.lit(f"({QUOTED_FIELD_PATTERN}|[^{escaped_sep}]*+){escaped_sep}"),
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, escaped_sep)
    )


def validate_separator(separator: str) -> None:
    if (
        len(separator) != 1
        or not separator.isascii()
        or separator.isalnum()
        or separator in '"\r\n'
    ):
        raise ValueError(f"{separator!r} cannot separate fields")


def _unquote(field: Column) -> Column:
    inner_text = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.rlike(rf"\A{QUOTED_FIELD_PATTERN}\z"),
        F.replace(inner_text, F.lit('""'), F.lit('"')),
    ).otherwise(field)


def parse_value(text: Column, data_type: str) -> Column:
    """Parse a string as `data_type`, returning null if it is invalid. Timestamps are interpreted as UTC."""
    if data_type == "string":
        return text
    if data_type == "bigint":
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    if data_type == "double":
        number = text.try_cast("double")
        return F.when(
            text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
        )
    if data_type == "timestamp":
        return F.when(
            text.rlike(TIMESTAMP_MILLIS_PATTERN),
            F.concat(text, F.lit("Z")).try_cast("timestamp"),
        )
    raise ValueError(f"cannot parse text as {data_type}")


def extract_country(location_name: Column | str) -> Column:
    """Return the location name's prefix before the first underscore, or the full name if it has none."""
    return F.substring_index(location_name, "_", 1)


def sanitize_filename(
    text: Column, allowed_pattern: str = PORTABLE_FILENAME_PATTERN
) -> Column:
    """Replace text that is too long or fails `allowed_pattern` with a slug plus an MD5 hash for uniqueness."""
    slug = F.left(F.regexp_replace(text, "[^A-Za-z0-9_]+", "-"), F.lit(60))
    fallback_name = F.concat(slug, F.lit("~"), F.md5(text))
    is_valid = text.rlike(rf"\A{allowed_pattern}\z") & (
        F.octet_length(text) <= MAX_FILENAME_BYTES
    )
    return F.when(is_valid, text).otherwise(fallback_name)
