"""Configuration for simulations and the exceedance tables computed from them."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from stormledger.functions.rates import RateScale

Lobs = Mapping[str, int]

# The standard lines of business and their IDs.
STANDARD_LOBS: Lobs = {
    "AGR": 1,
    "AUTO": 2,
    "COM": 3,
    "IND": 4,
    "SPER": 5,
    "FRST": 6,
    "GLH": 7,
}

# Default return periods for an exceedance table, in years.
RETURN_PERIODS = (10000, 5000, 1000, 500, 250, 200, 100, 50, 25, 10, 5, 2)

# Financial perspectives: losses before and after policy terms.
GROUND_UP = "GU"
GROSS = "GR"

# Report aggregation levels.
LOB_LEVEL = "Lob"
PORTFOLIO_LEVEL = "Portfolio"


@dataclass(frozen=True)
class Simulation:
    """The number of years and samples in a model run.

    Each year of each sample is one period, and all periods are equally likely. The period count is
    configured rather than derived from the data, because a period without losses has no rows.
    """

    years: int = 50_000
    samples: int = 5

    def __post_init__(self) -> None:
        for name, value in (("years", self.years), ("samples", self.samples)):
            if not isinstance(value, int) or value < 1:
                raise ValueError(
                    f"{name} must be a positive whole number, not {value!r}"
                )

    @property
    def periods(self) -> int:
        return self.years * self.samples

    def tail_periods(self, return_period: float) -> int:
        """Return the number of periods ranked at or above the 1-in-`return_period`-year loss."""
        if return_period <= 0:
            raise ValueError(f"a return period must be positive, not {return_period!r}")
        return max(1, int(self.periods // return_period))


@dataclass(frozen=True)
class EpMethod:
    """Options for computing an exceedance probability (EP) table from loss rows.

    Attributes:
        targets: The return periods to report.
        dated_events: Whether an event that occurs twice in a period counts as two occurrences.
        rate_digits: Decimal places to round exceedance rates to, or None to disable rounding.
        exact_match: Omit targets that match no rank exactly, instead of using the nearest rank.
        decimal: Use decimal instead of floating-point arithmetic.
    """

    targets: tuple[float, ...] = RETURN_PERIODS
    dated_events: bool = True
    rate_digits: int | None = 6
    exact_match: bool = False
    decimal: bool = False

    def __post_init__(self) -> None:
        if not self.targets or not all(
            0 < target < math.inf for target in self.targets
        ):
            raise ValueError(
                f"targets must be positive return periods, not {self.targets!r}"
            )
        if len(set(self.targets)) < len(self.targets):
            raise ValueError(f"targets must differ from each other: {self.targets!r}")
        if self.rate_digits is not None and self.rate_digits < 1:
            raise ValueError(
                f"rate_digits must be positive or None, not {self.rate_digits!r}"
            )

    def rate_scale(self, simulation: Simulation) -> RateScale:
        """Return the simulation's rank-to-rate scale. Raises if the first rank's rate would round to zero."""
        return RateScale(simulation.periods, self.rate_digits)


STANDARD_RUN = Simulation()

STANDARD_EP = EpMethod()
UNROUNDED_EP = EpMethod(dated_events=False, rate_digits=None)
EXACT_EP = EpMethod(dated_events=False, rate_digits=None, exact_match=True)
DECIMAL_EP = EpMethod(dated_events=False, decimal=True)
