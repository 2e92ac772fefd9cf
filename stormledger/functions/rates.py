"""Conversions between a period's rank, exceedance rate and return period."""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# A return period matches a target when they are equal to this many decimal places.
MATCH_DIGITS = 8


@dataclass(frozen=True)
class RateScale:
    """Fixed-point scale for the exceedance rate rank/periods, optionally rounded half-even to `digits` places.

    Rates are represented as integer ticks, where `unit` ticks equal a rate of 1. Tick-weighted sums
    need only one final division, which avoids accumulating rounding error.
    """

    periods: int
    digits: int | None = None

    def __post_init__(self) -> None:
        if self._ticks_at(1) == 0:
            raise ValueError(
                f"with {self.periods} periods the first rate rounds to zero at {self.digits} places; "
                "use more places or none"
            )

    @property
    def unit(self) -> int:
        needs_rounding = self.digits is not None and 10**self.digits % self.periods != 0
        return 10**self.digits if needs_rounding else self.periods

    def ticks(self, rank: Column) -> Column:
        """Return the exceedance rate for each rank, in ticks."""
        if self.unit == self.periods:
            return rank
        return F.rint(rank * float(self.unit) / self.periods).cast("bigint")

    def first_rank_with_rate_of(self, rank: Column) -> Column:
        """Return the lowest rank with the same rounded rate as `rank`. At most two ranks can share a rate."""
        if self.unit >= self.periods:
            return rank
        return F.when(self.ticks(rank - 1) == self.ticks(rank), rank - 1).otherwise(
            rank
        )

    def nearest_rank(self, target: float) -> int:
        """Return the rank whose return period is nearest the target on an unbounded curve. Ties use the lower rank."""
        exact_target = Fraction(str(target))
        upper_rank = self._first_rank_reaching(self.unit / exact_target)
        lower_rank = self._first_rank_reaching(self._ticks_at(upper_rank - 1))
        return min(
            lower_rank,
            upper_rank,
            key=lambda rank: abs(self._return_period_at(rank) - exact_target),
        )

    def matching_rank(self, target: float) -> int | None:
        """Return the rank whose return period matches the target, or None if there is no match."""
        rank = self.nearest_rank(target)
        return (
            rank
            if round(self._return_period_at(rank), MATCH_DIGITS)
            == Fraction(str(target))
            else None
        )

    def _ticks_at(self, rank: int) -> int:
        return round(Fraction(rank * self.unit, self.periods))

    def _return_period_at(self, rank: int) -> Fraction:
        return Fraction(self.unit, self._ticks_at(rank))

    def _first_rank_reaching(self, ticks: Fraction | int) -> int:
        ranks = range(1, math.ceil((ticks + 1) * self.periods / self.unit) + 2)
        return ranks[bisect_left(ranks, ticks, key=self._ticks_at)]
