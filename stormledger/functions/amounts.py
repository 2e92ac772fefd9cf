"""Arithmetic on monetary amounts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Spark, dividing the first type by the second yields the third. Wider operands would reduce the result's scale.
AMOUNT_DECIMAL_TYPE = "decimal(26,6)"
DIVISOR_DECIMAL_TYPE = "decimal(11,0)"
RESULT_DECIMAL_TYPE = "decimal(38,18)"


def zero_if_null(amount: Column | str) -> Column:
    """Replace null amounts with 0."""
    return F.coalesce(amount, F.lit(0))


def total(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount))


def sum_amounts(amounts: Iterable[Column]) -> Column:
    """Return the row-wise sum of the amount columns."""
    return sum(amounts, F.lit(0.0))


def positive_part(amount: Column | str) -> Column:
    """Replace null or negative amounts with 0."""
    return F.greatest(amount, F.lit(0.0))


def clamp(amount: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the amount to the range [`low`, `high`], preserving nulls."""
    return F.when(amount < low, low).when(amount > high, high).otherwise(amount)


def round_to_cents(amount: Column | str) -> Column:
    """Round the amount half-even to cents and cast it to decimal so that sums are exact."""
    return F.bround(amount, 2).cast("decimal(28,2)")


def exact_quotient(amount: Column, divisor: Column) -> Column:
    """Divide an amount by an integer using decimal arithmetic, rounding once to 18 decimal places."""
    return amount.cast(AMOUNT_DECIMAL_TYPE) / divisor.cast(DIVISOR_DECIMAL_TYPE)
