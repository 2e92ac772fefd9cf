"""Average annual loss (AAL) and other statistics of annual losses.

Averages divide by the number of simulated periods, so a period with no rows counts as zero loss.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormledger.functions.amounts import zero_if_null, positive_part, total
from stormledger.functions.dates import utc_month
from stormledger.functions.literals import typed_literal
from stormledger.layouts import REPORT_ID_TYPE
from stormledger.operators.joins import sum_losses_by_side
from stormledger.operators.lobs import filter_known_lobs, lob_id, lob_sums
from stormledger.operators.losses import (
    get_damaging_occurrences,
    filter_rows_with_period,
    fill_null_losses,
    aggregate_occurrence_losses,
    period_losses,
    sum_losses_at_both_levels,
)
from stormledger.operators.ordering import rank_by_sums, with_running_sum
from stormledger.settings import STANDARD_LOBS, STANDARD_RUN, Lobs, Simulation

QUANTILES_PER_MILLE = (250, 500, 750, 900, 990, 999)

PAIR_MOMENTS_TYPE = "array<struct<a: int, b: int, joint_periods: bigint, covariance: double, variance_a: double, variance_b: double>>"


def _null_spread_columns() -> list[Column]:
    """Return the null `std` and `cv` placeholder columns used in reports; see `compute_annual_loss_spread`."""
    return [F.lit(None).cast("double").alias(name) for name in ("std", "cv")]


def compute_portfolio_stats(
    losses: DataFrame, simulation: Simulation = STANDARD_RUN
) -> DataFrame:
    """Return a single row with the portfolio AAL, even for empty input."""
    return losses.agg(
        (total("loss") / simulation.periods).alias("aal"), *_null_spread_columns()
    )


def compute_lob_stats(
    losses: DataFrame,
    scope: Sequence[str] = (),
    simulation: Simulation = STANDARD_RUN,
    lobs: Lobs = STANDARD_LOBS,
) -> DataFrame:
    """Compute AAL per LOB name, including unknown LOBs, and rank by AAL descending."""
    aal_by_lob = losses.groupBy(*scope, "lobname").agg(
        (F.sum("loss") / simulation.periods).alias("aal")
    )
    ranked = rank_by_sums(aal_by_lob, lob_stats_order(), scope)
    lobid = lob_id(lobs).cast(REPORT_ID_TYPE).alias("lobid")
    return ranked.select(
        *scope, "row_no", "aal", *_null_spread_columns(), lobid, "lobname"
    )


def lob_stats_order() -> list[Column]:
    """Return the report sort order: AAL descending, then LOB name ascending, both with nulls last."""
    return [F.desc_nulls_last("aal"), F.asc_nulls_last("lobname")]


def compute_aal_by_lob(
    losses: DataFrame, simulation: Simulation = STANDARD_RUN
) -> DataFrame:
    """Compute AAL for each non-null LOB name."""
    lob_losses = losses.filter(F.col("lobname").isNotNull())
    return lob_losses.groupBy("lobname").agg(
        (total("loss") / simulation.years / simulation.samples).alias("aal")
    )


def compute_annual_loss_spread(
    losses: DataFrame, scope: Sequence[str] = (), simulation: Simulation = STANDARD_RUN
) -> DataFrame:
    """Compute AAL, standard deviation and coefficient of variation of annual loss at LOB and portfolio level."""
    periods = sum_losses_at_both_levels(
        filter_rows_with_period(losses), [*scope, "periodid"]
    )
    aal = total("loss") / simulation.periods
    std = F.sqrt(
        positive_part(
            total(F.col("loss") * F.col("loss")) / simulation.periods - aal * aal
        )
    )
    return periods.groupBy(*scope, "report_level", "lobname").agg(
        aal.alias("aal"), std.alias("std"), F.try_divide(std, aal).alias("cv")
    )


def compute_aal_by_location(
    ground_up: DataFrame, gross: DataFrame, simulation: Simulation = STANDARD_RUN
) -> DataFrame:
    """Compute ground-up and gross AAL per location, with rank and cumulative share by ground-up AAL."""
    sums = sum_losses_by_side(ground_up, gross, ["locationid"], ("gu", "gr")).filter(
        F.col("locationid").isNotNull()
    )
    location_losses = sums.select(
        "locationid",
        zero_if_null("gu_loss").alias("gu_loss"),
        zero_if_null("gr_loss").alias("gr_loss"),
    )
    ranked = with_running_sum(
        rank_by_sums(location_losses, [F.desc("gu_loss"), "locationid"]), "gu_loss"
    )
    total_loss = F.col("gu_loss_overall")
    cumulative_loss = F.when(
        F.col("row_no") < F.col("row_total"), F.col("gu_loss_before") + F.col("gu_loss")
    ).otherwise(total_loss)
    return ranked.select(
        "locationid",
        (F.col("gu_loss") / simulation.periods).alias("gu_aal"),
        (F.col("gr_loss") / simulation.periods).alias("gr_aal"),
        F.col("row_no").alias("rank_no"),
        F.try_divide(cumulative_loss, total_loss).alias("cumulative_share"),
    )


def compute_aal_by_month(
    losses: DataFrame, simulation: Simulation = STANDARD_RUN
) -> DataFrame:
    """Compute occurrence count and AAL per peril and calendar month, with each month's share of the peril's AAL."""
    monthly_losses = (
        aggregate_occurrence_losses(losses, ["peril"])
        .groupBy("peril", utc_month("eventdate").alias("event_month"))
        .agg(F.count("*").alias("occurrence_count"), total("loss").alias("loss"))
    )
    return monthly_losses.select(
        "peril",
        "event_month",
        "occurrence_count",
        (F.col("loss") / simulation.periods).alias("aal"),
        F.try_divide("loss", F.sum("loss").over(Window.partitionBy("peril"))).alias(
            "aal_share"
        ),
    )


def compute_occurrence_frequency(
    losses: DataFrame, simulation: Simulation = STANDARD_RUN
) -> DataFrame:
    """Count the periods with 0, 1, 2, ... damaging occurrences per peril, and compute their AAL contribution."""
    periods = period_losses(get_damaging_occurrences(losses, ["peril"]), ["peril"])
    # Each peril's subtotal counts its periods with losses, so the complement gives the zero-occurrence row.
    is_subtotal = F.grouping("occurrence_count") == 1
    period_count = F.when(
        is_subtotal, F.greatest(simulation.periods - F.count("*"), F.lit(0))
    ).otherwise(F.count("*"))
    counts = periods.groupingSets(
        [["peril", "occurrence_count"], ["peril"]], "peril", "occurrence_count"
    ).agg(
        period_count.alias("period_count"),
        (period_count / simulation.periods).alias("probability"),
        F.when(is_subtotal, 0.0)
        .otherwise(F.sum("sum_loss") / simulation.periods)
        .alias("aal"),
    )
    return counts.withColumn("occurrence_count", zero_if_null("occurrence_count"))


def compute_lob_correlation(
    losses: DataFrame, simulation: Simulation = STANDARD_RUN, lobs: Lobs = STANDARD_LOBS
) -> DataFrame:
    """Compute the covariance and correlation of annual losses for each pair of known LOBs.

    Losses are pivoted to one row per period and one column per LOB, so a single aggregation computes all moments.
    """
    lobs = dict(sorted(lobs.items(), key=lambda lob: lob[1]))
    sums = [
        lob_sum.alias(f"line_{index}") for index, lob_sum in enumerate(lob_sums(lobs))
    ]
    periods = (
        fill_null_losses(filter_rows_with_period(filter_known_lobs(losses, lobs)))
        .groupBy("periodid")
        .agg(F.count("*"), *sums)
    )

    def mean_sql(*lob_indices: int) -> str:
        return f"coalesce(sum({' * '.join(f'line_{index}' for index in lob_indices)}) / {simulation.periods}, 0)"

    def covariance_sql(a: int, b: int) -> str:
        return f"{mean_sql(a, b)} - {mean_sql(a)} * {mean_sql(b)}"

    moments_sql = ", ".join(
        f"({a}, {b}, count(line_{a} + line_{b}), {covariance_sql(a, b)}, {covariance_sql(a, a)}, {covariance_sql(b, b)})"
        for a, b in combinations(range(len(lobs)), 2)
    )
    pairs = periods.agg(
        F.expr(f"CAST(array({moments_sql}) AS {PAIR_MOMENTS_TYPE}) AS pairs")
    ).select(F.inline("pairs"))
    lob_names = typed_literal(list(lobs), "array<string>")
    std_product = F.sqrt(positive_part("variance_a") * positive_part("variance_b"))
    return pairs.select(
        F.get(lob_names, "a").alias("lob_a"),
        F.get(lob_names, "b").alias("lob_b"),
        "joint_periods",
        "covariance",
        F.try_divide("covariance", std_product).alias("correlation"),
    )


def estimate_loss_quantiles(
    losses: DataFrame,
    scope: Sequence[str],
    per_mille: Sequence[int] = QUANTILES_PER_MILLE,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate row-level loss quantiles with a mergeable sketch. Relative rank error is at most about 1/`accuracy`."""
    approx_quantiles = (
        losses.filter(F.col("loss").isNotNull())
        .groupBy(*scope)
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx(
                "loss", [level / 1000 for level in per_mille], accuracy
            ).alias("quantiles"),
        )
    )
    points = F.explode(F.map_from_arrays(F.lit(list(per_mille)), "quantiles")).alias(
        "per_mille", "loss"
    )
    return approx_quantiles.select(*scope, "row_count", points).select(
        *scope, "per_mille", "row_count", "loss"
    )
