"""Conversions for Parquet logical types that Spark does not support. Columns are read as physical types, then decoded.

TIME becomes a string with nine fractional digits, regardless of unit, and FLOAT16 becomes a float. A decimal with
precision above 38, as produced by Arrow's decimal arithmetic, becomes the nearest double, or decimal(38,0) if its
scale is zero; a value that would lose integer digits fails the job. Unused columns are pruned, so they are neither
read nor converted.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
)

# Field metadata key that holds the Parquet logical type, such as TIME(MILLIS,false).
FOREIGN = "foreign"

MAX_DECIMAL_PRECISION = 38
NANOS_PER_UNIT = {"MILLIS": 10**6, "MICROS": 10**3, "NANOS": 1}

# A wide decimal has eight 32-bit words. Their weights are split into eight-digit groups, least significant first.
DIGIT_GROUP_WEIGHTS = [
    [2 ** (32 * word) // 10 ** (8 * group) % 10**8 for word in range(8)]
    for group in range(9)
]


class TypeConversion(NamedTuple):
    """A column's raw type, its target type, and the function that converts it."""

    raw_type: DataType
    data_type: DataType
    convert: Callable[[Column], Column]


def get_type_conversion(logical_type: str) -> TypeConversion | None:
    """Return the conversion for a Parquet logical type, or None if no conversion is needed."""
    match logical_type.rstrip(")").replace("(", ",").split(","):
        case ["TIME", unit, _]:
            raw_type = IntegerType() if unit == "MILLIS" else LongType()
            return TypeConversion(
                raw_type, StringType(), partial(_format_time_of_day, unit=unit)
            )
        case ["FLOAT16"]:
            return TypeConversion(BinaryType(), FloatType(), _decode_float16)
        case ["DECIMAL", precision, scale] if int(precision) > MAX_DECIMAL_PRECISION:
            data_type = (
                DoubleType() if int(scale) else DecimalType(MAX_DECIMAL_PRECISION, 0)
            )
            return TypeConversion(
                BinaryType(),
                data_type,
                partial(_decode_wide_decimal, scale=int(scale), data_type=data_type),
            )
    return None


def _format_time_of_day(ticks: Column, unit: str) -> Column:
    nanos = ticks.cast("bigint") * NANOS_PER_UNIT[unit]
    hours, minutes, seconds = (
        F.call_function("div", nanos, F.lit(unit_secs * 10**9))
        for unit_secs in (3600, 60, 1)
    )
    formatted = F.format_string(
        "%02d:%02d:%02d.%09d", hours, minutes % 60, seconds % 60, nanos % 10**9
    )
    return F.when(ticks.isNotNull(), formatted)


def _decode_float16(stored: Column) -> Column:
    """Decode a little-endian half-precision float: one sign bit, five exponent bits and ten fraction bits."""
    low, high = (
        F.conv(F.hex(F.substring(stored, pos, 1)), 16, 10).cast("int") for pos in (1, 2)
    )
    exponent = F.shiftright(high, 2) % 32
    fraction = high % 4 * 256 + low
    magnitude = (
        F.when(exponent == 0, fraction * 2.0**-24)
        .when(exponent == 31, F.when(fraction == 0, math.inf).otherwise(math.nan))
        .otherwise((fraction + 1024) * F.pow(2.0, exponent - 25))
    )
    return F.when(high < 128, magnitude).otherwise(-magnitude).cast("float")


def _decode_wide_decimal(stored: Column, scale: int, data_type: DataType) -> Column:
    def cast_or_raise(text: Column) -> Column:
        number = text.try_cast(data_type)
        in_range = (F.length(stored) <= 32) & (
            F.abs(number) < 2.0**53 if scale else number.isNotNull()
        )
        return F.when(in_range, number).otherwise(
            F.raise_error(F.concat(F.lit("too large to be read: "), text))
        )

    decimal_text = F.concat(_twos_complement_to_string(stored), F.lit(f"E-{scale}"))
    return F.when(
        stored.isNotNull(), F.transform(F.array(decimal_text), cast_or_raise)[0]
    )


def _twos_complement_to_string(stored: Column) -> Column:
    """Convert a big-endian two's complement integer to an exact decimal string using long multiplication."""
    is_negative = F.substring(stored, 1, 1) >= F.lit(b"\x80")
    padded = F.lpad(
        stored, 32, F.when(is_negative, F.lit(b"\xff")).otherwise(F.lit(b"\x00"))
    )

    def extract_word(pos: Column) -> Column:
        bits = F.conv(F.hex(F.substring(padded, pos, 4)), 16, 10).cast("bigint")
        return bits.bitwiseXOR(is_negative.cast("bigint") * (2**32 - 1))

    def sum_digit_groups(words: Column) -> Column:
        return F.array(
            *(
                sum(words[i] * weight for i, weight in enumerate(row) if weight)
                for row in DIGIT_GROUP_WEIGHTS
            )
        )

    def propagate_carry(acc: Column, group_sum: Column) -> Column:
        total = acc["carry"] + group_sum
        digits = F.concat(F.lpad((total % 10**8).cast("string"), 8, "0"), acc["digits"])
        return F.struct(
            F.call_function("div", total, F.lit(10**8)).alias("carry"),
            digits.alias("digits"),
        )

    def format_with_sign(acc: Column) -> Column:
        return F.concat(
            F.when(is_negative, "-").otherwise(""),
            acc["carry"].cast("string"),
            acc["digits"],
        )

    words = F.transform(F.sequence(F.lit(29), F.lit(1), F.lit(-4)), extract_word)
    # The magnitude of a negative number is its bitwise complement plus one.
    initial = F.struct(
        is_negative.cast("bigint").alias("carry"), F.lit("").alias("digits")
    )
    return F.aggregate(
        F.transform(F.array(words), sum_digit_groups)[0],
        initial,
        propagate_carry,
        format_with_sign,
    )
