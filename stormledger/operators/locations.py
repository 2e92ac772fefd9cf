"""Insured locations: exposure values, data quality checks, and joins to loss rows.

A location table has one row per line of the location file, with a unique `line_no`. The business
key, `locnum`, may be null or duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.amounts import sum_amounts, positive_part
from stormledger.layouts import EARTHQUAKE_VALUES, INSURED_VALUES, WIND_VALUES
from stormledger.operators.joins import lookup
from stormledger.operators.tables import matching_condition_names, require_columns


@dataclass(frozen=True)
class Peril:
    """A peril, identified by `number` in exposure databases and by `code` in loss rows."""

    number: int
    code: str
    value_columns: tuple[str, str, str]

    @property
    def insured_value(self) -> Column:
        """The sum of a location's three coverage values, treating null and negative values as 0."""
        return sum_amounts(map(positive_part, self.value_columns))


EARTHQUAKE = Peril(1, "EQ", EARTHQUAKE_VALUES)
WIND = Peril(2, "WS", WIND_VALUES)
PERILS = (EARTHQUAKE, WIND)

COVERAGE_NAMES = ("building", "contents", "interruption")


def get_peril_by_number(number: int) -> Peril:
    """Return the peril with the given number, or raise ValueError if it is unknown."""
    for peril in PERILS:
        if peril.number == number:
            return peril
    raise ValueError(f"the peril must be 1 (earthquake) or 2 (wind), not {number!r}")


def has_coordinates() -> Column:
    """Check that latitude and longitude are in range and are not the (0, 0) placeholder."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    is_valid = (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )
    return F.coalesce(is_valid, F.lit(False))


def deduplicate_locations(locations: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per non-null `locnum`, taking `columns` from the row with the lowest `line_no`."""
    with_locnum = locations.filter(F.col("locnum").isNotNull())
    return with_locnum.groupBy("locnum").agg(
        *(F.min_by(name, "line_no").alias(name) for name in columns)
    )


def with_location_columns(
    losses: DataFrame, locations: DataFrame, columns: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join location `columns` onto loss rows. Unmatched rows are kept only if `how` is left."""
    return lookup(
        losses,
        deduplicate_locations(locations, columns).withColumnRenamed(
            "locnum", "locationid"
        ),
        "locationid",
        how,
    )


def with_locnum_problem(locations: DataFrame) -> DataFrame:
    """Add `locnum_problem`: missing_locnum, repeated_locnum, or null if `locnum` is present and unique."""
    counts = locations.filter(F.col("locnum").isNotNull()).groupBy("locnum").count()
    duplicates = counts.filter(F.col("count") > 1).select(
        "locnum", F.lit("repeated_locnum").alias("locnum_problem")
    )
    problem = F.when(F.col("locnum").isNull(), "missing_locnum").otherwise(
        F.col("locnum_problem")
    )
    return lookup(locations, duplicates, "locnum", "left").withColumn(
        "locnum_problem", problem
    )


def find_location_problems(locations: DataFrame) -> DataFrame:
    """Return one row per line and `problem` that would fail or corrupt a load. Coordinates are checked if present."""
    require_columns(
        locations.columns, ["line_no", "locnum", *INSURED_VALUES], "the location file"
    )
    checks = {
        "missing_value": sum_amounts(map(F.col, INSURED_VALUES)).isNull(),
        "negative_value": F.least(*INSURED_VALUES) < 0,
    }
    if {"latitude", "longitude"} <= {name.lower() for name in locations.columns}:
        checks["bad_coordinates"] = ~has_coordinates()
    checked = with_locnum_problem(
        locations.select(
            "line_no", "locnum", matching_condition_names(checks).alias("problems")
        )
    )
    problems = F.explode(F.array_append("problems", F.col("locnum_problem")))
    return checked.select("line_no", "locnum", problems.alias("problem")).filter(
        F.col("problem").isNotNull()
    )


def exposure_totals(locations: DataFrame) -> DataFrame:
    """Roll up insured values per peril to zone, country and portfolio level, as indicated by `area_level`."""
    area_level = F.when(F.grouping("cntrycode") == 1, "portfolio").when(
        F.grouping("zonecode") == 1, "country"
    )
    area_totals = locations.rollup("cntrycode", "zonecode").agg(
        area_level.otherwise("zone").alias("area_level"),
        F.count("*").alias("line_count"),
        *(F.sum(positive_part(name)).alias(name) for name in INSURED_VALUES),
    )
    peril_structs = [
        F.struct(
            F.lit(peril.code).alias("peril"),
            *(
                F.col(column).alias(name)
                for column, name in zip(peril.value_columns, COVERAGE_NAMES)
            ),
            peril.insured_value.alias("total_value"),
        )
        for peril in PERILS
    ]
    return area_totals.select("*", F.inline(F.array(*peril_structs))).select(
        "peril",
        "area_level",
        "cntrycode",
        "zonecode",
        "line_count",
        *COVERAGE_NAMES,
        "total_value",
    )
