"""Outlier detection for location losses, based on event, zone and building type."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.amounts import sum_amounts, zero_if_null
from stormledger.operators.joins import Dimension
from stormledger.operators.locations import PERILS, with_location_columns
from stormledger.operators.losses import OCCURRENCE
from stormledger.workspace import materialize_with_metric

# Shrinks each group's effect towards 0, as if the group had this many extra observations with zero residual.
PRIOR_WEIGHT = 2

# Lower bound on the residual standard deviation of the log damage ratios.
MIN_SPREAD = 0.25

# Width of the year-built bins. A building type is a combination of occupancy, construction class and bin.
YEARS_PER_AGE_BAND = 20

FACTORS = ("building", "eventid", "zonecode")


class _Effects(NamedTuple):
    mean: float
    by_factor: dict[str, Dimension]
    spread: float


def flag_implausible_losses(
    losses: DataFrame, locations: DataFrame, max_z_score: float = 4.0
) -> DataFrame:
    """Return the loss rows that need review before reporting, each with a `reason` and an `expected_loss`.

    Rule-based checks flag `negative_loss`, `unknown_location`, `unknown_peril`, `no_insured_value`
    (for the row's peril) and `above_insured_value`.

    For the remaining rows, the log damage ratio (loss / insured value) is modelled as a global mean plus
    building type, event and zone effects. A loss is `unusually_high` or `unusually_low` if its `score`,
    the standardized residual, exceeds `max_z_score` in absolute value.

    The loss rows are never materialized and are scanned twice: once to compute moments and once for scoring.
    """
    loss = F.col("loss")
    insured_value = F.col("insured_value")
    df = _with_exposure(losses, locations)
    effects = _fit_effects(
        df.filter((loss > 0) & (loss <= insured_value)),
        F.log(loss / insured_value),
        FACTORS,
    )
    for factor, effect in effects.by_factor.items():
        df = effect.join(df, factor, "left")

    expected_log_ratio = effects.mean + sum_amounts(
        zero_if_null(f"{factor}_effect") for factor in FACTORS
    )
    z_score = F.round(
        (F.log(F.try_divide(loss, insured_value)) - expected_log_ratio)
        / effects.spread,
        3,
    )
    reason = (
        F.when(loss < 0, "negative_loss")
        .when(F.isnull("building"), "unknown_location")
        .when(insured_value.isNull(), "unknown_peril")
        .when(insured_value == 0, "no_insured_value")
        .when(loss > insured_value, "above_insured_value")
        .when(
            F.abs(z_score) > max_z_score,
            F.when(z_score > 0, "unusually_high").otherwise("unusually_low"),
        )
    )
    return df.filter(reason.isNotNull()).select(
        *OCCURRENCE,
        "locationid",
        "peril",
        "loss",
        "insured_value",
        F.round(insured_value * F.exp(expected_log_ratio), 2).alias("expected_loss"),
        z_score.alias("score"),
        reason.alias("reason"),
    )


def _fit_effects(df: DataFrame, target: Column, factors: Sequence[str]) -> _Effects:
    """Fit additive effects sequentially, each on the residuals left by the mean and the preceding factors."""
    moments = [
        F.count("*").alias("size"),
        F.avg(target).alias("mean"),
        F.var_pop(target).alias("variance"),
    ]
    weighted_mean = F.expr("coalesce(sum(size * mean) / sum(size), 0)")
    group_stats, global_mean = materialize_with_metric(
        df.groupBy(*factors).agg(*moments), weighted_mean
    )
    group_stats = group_stats.withColumn("mean", F.col("mean") - global_mean)
    by_factor = {}
    for factor in factors:
        by_factor[factor] = Dimension.of(_effect(group_stats, factor))
        joined = by_factor[factor].join(group_stats, factor, "left")
        group_stats = joined.withColumn(
            "mean", F.col("mean") - zero_if_null(f"{factor}_effect")
        )
    stddev = group_stats.agg(
        F.expr("sqrt(sum(size * (variance + mean * mean)) / sum(size))")
    ).first()[0]
    return _Effects(global_mean, by_factor, max(stddev or 0.0, MIN_SPREAD))


def _effect(group_stats: DataFrame, factor: str) -> DataFrame:
    return group_stats.groupBy(factor).agg(
        F.expr(f"sum(size * mean) / (sum(size) + {PRIOR_WEIGHT}) AS {factor}_effect")
    )


def _with_exposure(losses: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the non-zero losses, enriched with the location's zone, building type and insured value for the peril."""
    values = {f"value_{peril.code}": peril.insured_value for peril in PERILS}
    building_type = F.struct(
        "occtype",
        "bldgclass",
        F.floor(F.col("yearbuilt") / YEARS_PER_AGE_BAND).alias("age_band"),
    )
    exposure = locations.withColumns(
        {"building": F.xxhash64(F.to_json(building_type)), **values}
    )
    nonzero_losses = losses.filter(F.col("loss") != 0).select(
        *OCCURRENCE, "locationid", "peril", "loss"
    )
    enriched = with_location_columns(
        nonzero_losses, exposure, ["zonecode", "building", *values], "left"
    )
    insured_value = F.coalesce(
        *(
            F.when(F.col("peril") == peril.code, F.col(name))
            for peril, name in zip(PERILS, values)
        )
    )
    return enriched.withColumn("insured_value", insured_value).drop(*values)
