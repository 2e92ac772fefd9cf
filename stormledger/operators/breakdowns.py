"""Losses broken down by country, region, peril, account and zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.amounts import total
from stormledger.functions.text import (
    VALID_FILENAME_PATTERN,
    extract_country,
    sanitize_filename,
)
from stormledger.operators.exceedance import (
    curve_length,
    rank_periods,
    build_ranked_curves,
    compute_return_period_losses,
)
from stormledger.operators.joins import join_on_keys
from stormledger.operators.locations import (
    PERILS,
    deduplicate_locations,
    with_location_columns,
)
from stormledger.operators.losses import (
    OCCURRENCE,
    filter_rows_with_period,
    fill_null_losses,
    aggregate_occurrence_losses,
    period_losses,
    compute_period_totals,
)
from stormledger.operators.periods import get_losses_at_return_periods
from stormledger.settings import (
    RETURN_PERIODS,
    STANDARD_EP,
    STANDARD_RUN,
    EpMethod,
    Simulation,
)

ZONE_RETURN_PERIODS = (1000, 250, 100, 50, 10)

# Labels for the grouping sets of a cube over region and peril, indexed by Spark's `grouping_id`.
BREAKDOWNS = ["region_peril", "region", "peril", "total"]


def get_most_common_country(losses: DataFrame) -> str:
    """Return the most common country prefix in location names as a safe directory name, or "" if there are none."""
    named_losses = losses.filter(F.col("locationname").isNotNull())
    counts = named_losses.groupBy(
        extract_country("locationname").alias("country")
    ).count()
    sanitized_name = sanitize_filename(F.col("country"), VALID_FILENAME_PATTERN)
    top_row = counts.orderBy(F.desc("count"), "country").select(sanitized_name).first()
    return top_row[0] if top_row else ""


def compute_ep_by_country(
    losses: DataFrame,
    simulation: Simulation = STANDARD_RUN,
    method: EpMethod = STANDARD_EP,
) -> DataFrame:
    """Compute return-period losses and average annual loss per country."""
    group_cols = ["country"]
    df = losses.withColumn("country", extract_country("locationname"))
    curves = build_ranked_curves(
        period_losses(
            aggregate_occurrence_losses(df, group_cols, method.dated_events), group_cols
        ),
        group_cols,
    )
    totals = curves.filter(F.col("curve") == "AEP")
    aal = totals.groupBy("country").agg(
        (F.sum("loss") / simulation.periods).alias("aal")
    )
    points = compute_return_period_losses(curves, group_cols, simulation, method)
    return join_on_keys(points, aal, group_cols).select(
        "country", "target", "returnperiod", "oep", "aep", "aal"
    )


def compute_ep_by_region_and_peril(
    losses: DataFrame,
    simulation: Simulation = STANDARD_RUN,
    targets: Sequence[float] = RETURN_PERIODS,
) -> DataFrame:
    """Compute return-period losses by region, by peril, by both and overall, ranking each group independently."""
    grouping_sets = [["region", "peril"], ["region"], ["peril"], []]
    occurrences = (
        aggregate_occurrence_losses(
            filter_rows_with_period(losses), ["region", "peril"]
        )
        .groupingSets(
            [[*OCCURRENCE, *columns] for columns in grouping_sets],
            *OCCURRENCE,
            "region",
            "peril",
        )
        .agg(
            F.get(F.lit(BREAKDOWNS), F.grouping_id().cast("int")).alias("breakdown"),
            F.sum("loss").alias("loss"),
        )
    )
    group_cols = ["breakdown", "region", "peril"]
    curves = build_ranked_curves(period_losses(occurrences, group_cols), group_cols)
    points = compute_return_period_losses(
        curves, group_cols, simulation, EpMethod(tuple(targets), rate_digits=None)
    )
    return points.select(*group_cols, "target", "returnperiod", "oep", "aep")


def compute_ep_by_account(
    losses: DataFrame,
    locations: DataFrame,
    simulation: Simulation = STANDARD_RUN,
    targets: Sequence[float] = RETURN_PERIODS,
) -> DataFrame:
    """Compute each account's OEP, AEP and AEP tail conditional expectation at exactly matching return periods."""
    group_cols = ["accntnum"]
    df = with_location_columns(
        filter_rows_with_period(losses).select(*OCCURRENCE, "locationid", "loss"),
        locations,
        group_cols,
    )
    occurrences = fill_null_losses(
        aggregate_occurrence_losses(
            df.filter(F.col("accntnum").isNotNull()), group_cols
        )
    )
    method = EpMethod(tuple(targets), rate_digits=None, exact_match=True)
    first_rank = min(
        filter(None, map(method.rate_scale(simulation).matching_rank, targets)),
        default=1,
    )
    # There are almost as many account-period rows as loss rows, so rescanning one column is cheaper than materializing.
    curves = build_ranked_curves(
        period_losses(occurrences, group_cols),
        group_cols,
        losses.agg(curve_length()).first()[0],
        first_rank,
    )
    points = compute_return_period_losses(curves, group_cols, simulation, method)
    return points.select(
        "accntnum", F.col("target").alias("returnperiod"), "oep", "aep", "tce_aep"
    )


def compute_aep_by_zone(
    losses: DataFrame,
    locations: DataFrame,
    simulation: Simulation = STANDARD_RUN,
    targets: Sequence[float] = ZONE_RETURN_PERIODS,
) -> DataFrame:
    """Compute each zone's aggregate (AEP) loss at the target return periods, for use in a loss map.

    This is cheaper than a full EP table because it skips the per-occurrence aggregation. Ranks are exact:
    a zone's period totals are barely larger than a quantile sketch, so approximating would save nothing.
    """
    group_cols = ["zonecode"]
    df = with_location_columns(
        filter_rows_with_period(losses).select("periodid", "locationid", "loss"),
        locations,
        group_cols,
    )
    points = get_losses_at_return_periods(
        rank_periods(compute_period_totals(df, group_cols), group_cols),
        group_cols,
        simulation,
        targets,
    )
    return points.select(
        "zonecode", "target", "period_count", F.col("loss").alias("aep")
    )


def compute_loss_cost_by_zone(
    losses: DataFrame, locations: DataFrame, simulation: Simulation = STANDARD_RUN
) -> DataFrame:
    """Compute average annual loss per 1000 of insured value for each zone and peril."""
    location_losses = losses.groupBy(F.col("locationid").alias("locnum")).agg(
        *(
            F.sum(F.when(F.col("peril") == peril.code, F.col("loss"))).alias(peril.code)
            for peril in PERILS
        )
    )
    peril_structs = [
        F.struct(
            F.lit(peril.code).alias("peril"),
            peril.insured_value.alias("value"),
            F.col(peril.code).alias("loss"),
        )
        for peril in PERILS
    ]
    value_cols = [name for peril in PERILS for name in peril.value_columns]
    joined = deduplicate_locations(locations, ["zonecode", *value_cols]).join(
        location_losses, "locnum", "left"
    )
    aal = total("loss") / simulation.periods
    return (
        joined.select("zonecode", F.inline(F.array(*peril_structs)))
        .groupBy("zonecode", "peril")
        .agg(
            F.count("*").alias("location_count"),
            F.sum("value").alias("insured_value"),
            aal.alias("aal"),
            F.try_divide(1000 * aal, F.sum("value")).alias("loss_cost"),
        )
    )
