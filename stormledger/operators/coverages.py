"""Reshape locations into the numbered, sharded rows of an exposure database."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.operators.locations import get_peril_by_number, with_locnum_problem
from stormledger.operators.ordering import number_rows, block_index
from stormledger.operators.tables import require_columns

LOCATIONS_PER_SHARD = 10_000


class CoverageCodes(NamedTuple):
    losstype: int
    labelid: int
    covgmode: int


# Exposure database codes for building, contents and business interruption coverage.
COVERAGES = (CoverageCodes(1, 7, 0), CoverageCodes(2, 8, 3), CoverageCodes(3, 9, 0))


class ValidatedLocations(NamedTuple):
    """Validation result: the rows that can be loaded, and the rejected rows with their `reason`."""

    accepted: DataFrame
    rejected: DataFrame


def validate_locations(locations: DataFrame) -> ValidatedLocations:
    """Reject every row whose `locnum` is null or not unique."""
    checked = with_locnum_problem(locations)
    problem = F.col("locnum_problem")
    return ValidatedLocations(
        checked.filter(problem.isNull()).drop("locnum_problem"),
        checked.filter(problem.isNotNull()).withColumnRenamed(
            "locnum_problem", "reason"
        ),
    )


def shard_locations(
    locations: DataFrame,
    shard_size: int = LOCATIONS_PER_SHARD,
    in_file_order: bool = False,
    after: int = 0,
) -> DataFrame:
    """Assign each row a 1-based `position`, a 0-based `shard`, and the `locid` to load it under.

    By default, rows are ordered by `locnum`, which is also their id. With `in_file_order` they are ordered by
    `line_no` and their position is their id. For incremental loads, set `after` to the last loaded position.
    """
    if shard_size < 1:
        raise ValueError(f"the shard size must be positive, not {shard_size!r}")
    numbered = number_rows(locations, ["line_no" if in_file_order else "locnum"])
    position = F.col("row_no") + after
    return numbered.withColumns(
        {
            "position": position,
            "locid": position if in_file_order else F.col("locnum"),
            "shard": block_index(position, shard_size),
        }
    ).drop("row_no", "row_total")


def unpivot_coverages(locations: DataFrame, peril: int) -> DataFrame:
    """Unpivot the peril's three value columns into `valueamt` rows with coverage codes, keeping all other columns."""
    value_columns = get_peril_by_number(peril).value_columns
    require_columns(locations.columns, value_columns, "the location file")
    coverages = [
        F.struct(
            F.lit(codes.losstype).alias("losstype"),
            F.col(column).cast("double").alias("valueamt"),
            F.lit(codes.covgmode).alias("covgmode"),
            F.lit(codes.labelid).alias("labelid"),
        )
        for column, codes in zip(value_columns, COVERAGES)
    ]
    return locations.select("*", F.inline(F.array(*coverages))).drop(*value_columns)


def coverage_rows(sharded: DataFrame, peril: int) -> DataFrame:
    """Build coverage rows from `shard_locations` output. Ids are derived from `position` to avoid another sort."""
    loccvgid = (F.col("position") - 1) * len(COVERAGES) + F.col("losstype")
    insured_values = sharded.select(
        "position", "locid", "shard", *get_peril_by_number(peril).value_columns
    )
    return unpivot_coverages(insured_values, peril).select(
        loccvgid.alias("loccvgid"),
        "locid",
        "losstype",
        "labelid",
        "covgmode",
        "valueamt",
        "shard",
    )


def earthquake_detail_rows(sharded: DataFrame) -> DataFrame:
    """Build one earthquake detail row per location from `shard_locations` output."""
    return sharded.select(F.col("position").alias("eqdetid"), "locid", "shard")
