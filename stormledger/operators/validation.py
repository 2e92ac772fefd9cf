"""Data quality checks for loss rows, and consistency checks between ground-up and gross inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.amounts import sum_amounts, zero_if_null, total
from stormledger.functions.dates import has_sub_millis_precision
from stormledger.operators.comparison import TOLERANCE
from stormledger.operators.joins import sum_losses_by_side
from stormledger.operators.lobs import lob_id
from stormledger.operators.losses import OCCURRENCE, fill_null_losses
from stormledger.settings import STANDARD_LOBS, STANDARD_RUN, Lobs, Simulation

WEIGHT_TOLERANCE = 1e-12

# Inclusive lower bounds on ground-up loss for size bands 1, 2, ...
SIZE_BANDS = (1_000, 10_000, 100_000, 1_000_000)


def build_loss_row_checks(
    simulation: Simulation = STANDARD_RUN, lobs: Lobs = STANDARD_LOBS
) -> dict[str, Column]:
    """Map each check name to the condition under which a loss row fails it. A null result counts as a pass."""
    expected_id = lob_id(lobs)
    weight = F.col("weight")
    return {
        "missing_key": F.isnull("periodid")
        | F.isnull("eventid")
        | F.isnull("eventdate"),
        "period_out_of_range": ~F.col("periodid").between(1, simulation.periods),
        "missing_loss": F.isnull("loss"),
        "negative_loss": F.col("loss") < 0,
        "unknown_lob": expected_id.isNull(),
        "wrong_lobid": expected_id.isNotNull()
        & ~expected_id.eqNullSafe(F.col("lobid")),
        "loss_before_event": F.col("lossdate") < F.col("eventdate"),
        "sub_millisecond": has_sub_millis_precision("eventdate")
        | has_sub_millis_precision("lossdate"),
        "odd_weight": weight.isNull()
        | (F.abs(weight - 1 / simulation.periods) > WEIGHT_TOLERANCE),
    }


def summarize_files(losses_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the row count, null loss count, total loss and period range of each input file."""
    return losses_df.groupBy(*group_cols, "file_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("loss")).alias("null_loss_count"),
        F.sum("loss").alias("total_loss"),
        F.min("periodid").alias("min_periodid"),
        F.max("periodid").alias("max_periodid"),
    )


def find_gross_above_ground_up(
    ground_up_df: DataFrame, gross_df: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Find location losses where gross exceeds ground-up or has no ground-up match.

    Policy terms cannot explain either case.
    """
    join_keys = [*OCCURRENCE, "locationid"]
    excess = F.col("gr_loss") - F.col("gu_loss")
    problem = F.when(~F.col("in_gu"), "no_ground_up").when(
        excess > tolerance, "gross_higher"
    )
    return (
        sum_losses_by_side(
            fill_null_losses(ground_up_df),
            fill_null_losses(gross_df),
            join_keys,
            ("gu", "gr"),
        )
        .select(
            *join_keys,
            "gu_loss",
            "gr_loss",
            excess.alias("excess"),
            problem.alias("problem"),
        )
        .filter(F.col("problem").isNotNull())
    )


def compute_gross_ratios(
    ground_up_df: DataFrame,
    gross_df: DataFrame,
    size_bands: Sequence[float] = SIZE_BANDS,
) -> DataFrame:
    """Compute the ratio of gross to ground-up loss by line of business and ground-up occurrence size band."""
    occurrences_df = sum_losses_by_side(
        ground_up_df, gross_df, ["lobname", *OCCURRENCE], ("gu", "gr")
    )
    size_band = sum_amounts(
        (zero_if_null("gu_loss") >= threshold).cast("int") for threshold in size_bands
    ).cast("int")
    return occurrences_df.groupBy("lobname", size_band.alias("size_band")).agg(
        F.count("*").alias("occurrence_count"),
        total("gu_loss").alias("gu_loss"),
        total("gr_loss").alias("gr_loss"),
        F.try_divide(total("gr_loss"), total("gu_loss")).alias("gross_ratio"),
    )
