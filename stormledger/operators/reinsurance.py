"""Excess-of-loss reinsurance on occurrence losses."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.amounts import sum_amounts, clamp, total
from stormledger.functions.literals import explode_literal_rows, infer_numeric_type
from stormledger.operators.exceedance import rank_periods
from stormledger.operators.losses import (
    get_damaging_occurrences,
    filter_rows_with_period,
    loss_desc_order,
    aggregate_occurrence_losses,
)
from stormledger.operators.ordering import rank_by_sums, with_running_sum
from stormledger.operators.periods import get_losses_at_return_periods
from stormledger.settings import RETURN_PERIODS, STANDARD_RUN, Simulation


class Layer(NamedTuple):
    """A reinsurance layer covering occurrence loss in excess of `attachment`, up to `limit`."""

    attachment: float
    limit: float


STANDARD_LAYERS = (
    Layer(50_000, 50_000),
    Layer(100_000, 150_000),
    Layer(250_000, 750_000),
    Layer(1_000_000, 9_000_000),
)
CEDED_PERCENTS = (5, 10, 25, 50)


def _compute_ceded_by_period(
    losses: DataFrame, layers: Sequence[Layer], reinstatements: int
) -> DataFrame:
    """Compute each period's `gross` loss and an array of the losses `ceded` to each layer.

    A layer's annual aggregate limit is `limit * (1 + reinstatements)`.
    """
    if (
        not layers
        or reinstatements < 0
        or any(attachment < 0 or limit <= 0 for attachment, limit in layers)
    ):
        raise ValueError(
            "layers need positive limits, and attachments and reinstatements cannot be negative"
        )
    ceded = [
        F.least(
            total(clamp(F.col("loss") - attachment, 0.0, limit)),
            F.lit(limit * (1 + reinstatements)),
        )
        for attachment, limit in layers
    ]
    periods = aggregate_occurrence_losses(filter_rows_with_period(losses)).groupBy(
        "periodid"
    )
    return periods.agg(total("loss").alias("gross"), F.array(*ceded).alias("ceded"))


def price_layers(
    losses: DataFrame,
    simulation: Simulation = STANDARD_RUN,
    layers: Sequence[Layer] = STANDARD_LAYERS,
    reinstatements: int = 1,
) -> DataFrame:
    """Compute each layer's expected annual loss and annual attachment and exhaustion probabilities."""
    periods = _compute_ceded_by_period(losses, layers, reinstatements)
    amount_type = infer_numeric_type(chain.from_iterable(layers), "bigint")

    def build_layer_metrics(index: int, attachment: float, limit: float) -> Column:
        ceded = F.col("ceded")[index]
        return F.struct(
            F.lit(attachment).cast(amount_type).alias("attachment"),
            F.lit(limit).cast(amount_type).alias("layer_limit"),
            (total(ceded) / simulation.periods).alias("expected_loss"),
            (F.count_if(ceded > 0) / simulation.periods).alias("attach_probability"),
            (
                F.count_if(ceded == limit * (1 + reinstatements)) / simulation.periods
            ).alias("exhaust_probability"),
        )

    layer_metrics = F.array(
        *(build_layer_metrics(index, *layer) for index, layer in enumerate(layers))
    )
    return periods.agg(layer_metrics.alias("prices")).select(F.inline("prices"))


def compute_aep_net_of_layers(
    losses: DataFrame,
    simulation: Simulation = STANDARD_RUN,
    layers: Sequence[Layer] = STANDARD_LAYERS,
    reinstatements: int = 1,
    targets: Sequence[float] = RETURN_PERIODS,
) -> DataFrame:
    """Compute gross, ceded and net AEP losses for a reinsurance programme at each target return period.

    Each perspective is ranked independently, so ceded and net losses need not add up to the gross loss.
    """
    if any(sum(lower) > upper[0] for lower, upper in pairwise(sorted(layers))):
        raise ValueError("the layers of one programme must not overlap")
    ceded = sum_amounts(F.col("ceded")[index] for index in range(len(layers)))
    perspectives = {
        "gross_aep": F.col("gross"),
        "ceded_aep": ceded,
        "net_aep": F.col("gross") - ceded,
    }
    periods = _compute_ceded_by_period(losses, layers, reinstatements).withColumns(
        perspectives
    )
    ranked = rank_periods(
        periods.unpivot("periodid", list(perspectives), "book", "loss"), ["book"]
    )
    points = get_losses_at_return_periods(ranked, ["book"], simulation, targets)
    return (
        points.groupBy("target")
        .pivot("book", list(perspectives))
        .agg(total(F.when(F.col("reached"), F.col("loss"))))
    )


def solve_attachments(
    losses: DataFrame,
    scope: Sequence[str] = (),
    simulation: Simulation = STANDARD_RUN,
    ceded_percents: Sequence[float] = CEDED_PERCENTS,
) -> DataFrame:
    """Find the per-occurrence retention that cedes each given percentage of a group's loss.

    If only the k largest occurrences exceed the retention d, the ceded amount is their sum minus k * d.
    Solving for d with any other k underestimates the retention, so taking the maximum over all k
    gives the result without an iterative search.
    """
    if not all(0 < percent < 100 for percent in ceded_percents):
        raise ValueError(
            f"ceded percentages must lie between 0 and 100, not {ceded_percents!r}"
        )
    ranked = with_running_sum(
        rank_by_sums(get_damaging_occurrences(losses, scope), loss_desc_order(), scope),
        "loss",
        scope,
    )
    ceded = F.col("loss_overall") * F.col("ceded_percent") / 100
    retention = (F.col("loss_before") + F.col("loss") - ceded) / F.col("row_no")
    return (
        ranked.select(
            "*",
            explode_literal_rows(
                zip(ceded_percents),
                {"ceded_percent": infer_numeric_type(ceded_percents)},
            ),
        )
        .groupBy(*scope, "ceded_percent")
        .agg(
            F.max(retention).alias("attachment"),
            (F.max(ceded) / simulation.periods).alias("ceded_aal"),
        )
    )
