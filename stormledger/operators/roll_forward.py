"""Roll modelled losses forward to reflect changes in insured values without rerunning the model."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.amounts import zero_if_null, total
from stormledger.functions.literals import create_literal_df, infer_numeric_type
from stormledger.layouts import INSURED_VALUES
from stormledger.operators.exceedance import CURVES, curve_length, build_ranked_curves
from stormledger.operators.joins import lookup
from stormledger.operators.location_changes import changes_to_versions, latest_versions
from stormledger.operators.locations import PERILS, deduplicate_locations
from stormledger.operators.losses import (
    OCCURRENCE,
    filter_rows_with_period,
    period_losses,
)
from stormledger.operators.periods import get_losses_at_return_periods
from stormledger.settings import RETURN_PERIODS, STANDARD_RUN, Simulation
from stormledger.workspace import materialize_with_metric

LOSS_COLUMN_BY_BASIS = {"modelled": "loss", "rolled": "rolled_loss"}


def with_rolled_loss(
    losses: DataFrame, locations: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add `rolled_loss`: the loss scaled by the ratio of new to old insured value for its location and peril.

    Only the latest change per location applies. Deleted locations get a factor of 0. The loss is
    unchanged if the location has no change record or no positive old insured value.
    """
    baseline = deduplicate_locations(locations, list(INSURED_VALUES))
    baseline = baseline.select(
        "locnum", *(peril.insured_value.alias(f"old_{peril.code}") for peril in PERILS)
    )
    ratios = {
        f"ratio_{peril.code}": F.try_divide(peril.insured_value, f"old_{peril.code}")
        for peril in PERILS
    }
    latest_changes = (
        latest_versions(changes_to_versions(changes))
        .join(baseline, "locnum", "left")
        .withColumns(ratios)
    )
    factors = latest_changes.select(
        F.col("locnum").alias("locationid"), "is_deleted", *ratios
    )

    peril_ratios = [
        F.when(F.col("peril") == peril.code, F.col(name))
        for peril, name in zip(PERILS, ratios)
    ]
    factor = F.coalesce(F.when(F.col("is_deleted"), 0.0), *peril_ratios, F.lit(1.0))
    rolled = lookup(losses, factors, "locationid", "left").withColumn(
        "rolled_loss", F.col("loss") * factor
    )
    return rolled.drop("is_deleted", *ratios)


def roll_forward(
    losses: DataFrame,
    locations: DataFrame,
    changes: DataFrame,
    simulation: Simulation = STANDARD_RUN,
    targets: Sequence[float] = RETURN_PERIODS,
) -> DataFrame:
    """Compute `oep`, `aep` and `aal` for each `target` return period and `basis` (modelled or rolled).

    Both bases are aggregated in one pass. The loss is 0 where a curve has too few periods for a target.
    """
    occurrences = (
        with_rolled_loss(filter_rows_with_period(losses), locations, changes)
        .groupBy(*OCCURRENCE)
        .agg(
            *(
                total(loss_column).alias(basis)
                for basis, loss_column in LOSS_COLUMN_BY_BASIS.items()
            )
        )
        .unpivot("periodid", list(LOSS_COLUMN_BY_BASIS), "basis", "loss")
    )
    periods, max_curve_length = materialize_with_metric(
        period_losses(occurrences, ["basis"]), curve_length()
    )
    curves = build_ranked_curves(periods, ["basis"], max_curve_length)
    points = get_losses_at_return_periods(
        curves, ["basis", "curve"], simulation, targets
    ).filter("reached")
    key_schema = {"basis": "string", "target": infer_numeric_type(targets)}
    all_keys = create_literal_df(
        losses.sparkSession, product(LOSS_COLUMN_BY_BASIS, targets), key_schema
    )
    curve_aggregations = [
        F.max(F.when(F.col("curve") == curve, F.col("loss"))).alias(curve.lower())
        for curve in CURVES
    ]
    aal = periods.groupBy("basis").agg(
        (F.sum("sum_loss") / simulation.periods).alias("aal")
    )
    return (
        all_keys.join(
            points.groupBy("basis", "target").agg(*curve_aggregations),
            ["basis", "target"],
            "left",
        )
        .join(aal, "basis", "left")
        .withColumns({name: zero_if_null(name) for name in ("oep", "aep", "aal")})
    )
