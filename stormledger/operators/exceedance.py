"""Exceedance probability (EP) curves and the tables derived from them.

The OEP curve ranks periods by their largest occurrence loss and the AEP curve by their total loss. The
loss at rank k has an exceedance rate of k/N and a return period of N/k years. Periods without rows are
not zero-filled. The tail conditional expectation (TCE) at a rank is its loss plus the ratio of the area
under the curve beyond that loss (by the trapezoidal rule) to its rate.
"""

from __future__ import annotations

from collections.abc import Sequence
from operator import truediv

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormledger.functions.amounts import (
    AMOUNT_DECIMAL_TYPE,
    RESULT_DECIMAL_TYPE,
    exact_quotient,
)
from stormledger.functions.literals import (
    typed_literal,
    create_literal_df,
    infer_numeric_type,
)
from stormledger.functions.rates import RateScale
from stormledger.operators.joins import broadcast_if_small
from stormledger.operators.losses import (
    loss_desc_order,
    aggregate_occurrence_losses,
    period_losses,
    compute_period_maxima,
    compute_period_totals,
)
from stormledger.operators.ordering import (
    fits_one_task,
    number_rows,
    with_adjacent_value,
    with_running_sum,
)
from stormledger.operators.tables import union_all
from stormledger.settings import STANDARD_EP, STANDARD_RUN, EpMethod, Simulation
from stormledger.workspace import materialize, materialize_with_metric

# Maps each curve to the period loss column it ranks by.
CURVES = {"OEP": "max_loss", "AEP": "sum_loss"}

# The measures of an exceedance table, in report order.
EP_TYPES = ["OEP", "AEP", "TCE-OEP", "TCE-AEP"]


def unpivot_curve_losses(periods: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Unpivot each row of `period_losses` output into one `loss` row per `curve`."""
    # Unlike `unpivot`, a generator preserves Spark's partitioning information.
    points = [
        F.struct(F.lit(curve).alias("curve"), F.col(column).alias("loss"))
        for curve, column in CURVES.items()
    ]
    return periods.select(*scope, "periodid", F.inline(F.array(*points)))


def curve_length() -> Column:
    """Return an approximate distinct period count, which bounds curve length for any number of rows or curves."""
    return F.approx_count_distinct("periodid")


def rank_periods(periods: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Assign `row_no` by `loss` descending with nulls last, breaking ties by lowest `periodid`."""
    materialized, longest_curve = materialize_with_metric(periods, curve_length())
    return number_rows(
        materialized, loss_desc_order(["periodid"]), scope, longest_curve
    )


def build_ranked_curves(
    periods: DataFrame,
    scope: Sequence[str] = (),
    longest_curve: int | None = None,
    fewest_periods: int = 1,
) -> DataFrame:
    """Build OEP and AEP curves from `period_losses` output for each scope with at least `fewest_periods` periods.

    Rows are numbered as in `rank_periods`. The input is materialized to measure its `curve_length`,
    unless the caller passes a `longest_curve` that fits in one task.
    """
    if not fits_one_task(longest_curve):
        periods, longest_curve = materialize_with_metric(
            periods.drop("occurrence_count"), curve_length()
        )
    if scope and fewest_periods > 1 and fits_one_task(longest_curve):
        # Filter out short curves early. The ranking reuses this shuffle.
        with_counts = periods.withColumn(
            "_periods", F.count("*").over(Window.partitionBy(*scope))
        )
        periods = with_counts.filter(F.col("_periods") >= fewest_periods)
    curves = number_rows(
        unpivot_curve_losses(periods, scope),
        loss_desc_order(["periodid"]),
        [*scope, "curve"],
        longest_curve,
    )
    return curves.filter(F.col("row_total") >= fewest_periods)


def compute_curve_points(
    curves: DataFrame,
    scope: Sequence[str] = (),
    simulation: Simulation = STANDARD_RUN,
    method: EpMethod = STANDARD_EP,
) -> DataFrame:
    """Compute `returnperiod`, `loss` and `tce` at each `target` for each `curve` from `build_ranked_curves`.

    Values are not interpolated, so `returnperiod` is that of the selected rank. TCE requires at least one
    trapezoid and is null at rank 1, except in decimal mode, where it equals the loss.
    """
    scale = method.rate_scale(simulation)
    amount_type, divide = (
        (RESULT_DECIMAL_TYPE, exact_quotient) if method.decimal else ("double", truediv)
    )
    rank = F.col("row_no")
    end_rank = F.col("end_rank")
    loss = F.col("loss")
    tails = _with_end_ranks(curves, scale, method).filter(rank <= end_rank)
    points = tails.groupBy(*scope, "curve", "target", "end_rank").agg(
        F.max(F.when(rank == end_rank, loss)).cast(amount_type).alias("loss"),
        F.sum(loss * _trapezoid_weight(rank, end_rank, scale)).alias("weighted"),
    )
    has_tce = loss.isNotNull() & ((end_rank > 1) | method.decimal)
    return points.select(
        *scope,
        "curve",
        "target",
        divide(F.lit(scale.unit), scale.ticks(end_rank)).alias("returnperiod"),
        loss,
        F.when(has_tce, divide(F.col("weighted"), 2 * scale.ticks(end_rank))).alias(
            "tce"
        ),
    )


def compute_return_period_losses(
    curves: DataFrame,
    scope: Sequence[str] = (),
    simulation: Simulation = STANDARD_RUN,
    method: EpMethod = STANDARD_EP,
) -> DataFrame:
    """Pivot `compute_curve_points` to one row per target: `returnperiod`, `oep`, `aep`, `tce_oep` and `tce_aep`."""
    measures = [
        F.expr(
            f"max({measure}) FILTER (WHERE curve = '{curve}') AS {prefix}{curve.lower()}"
        )
        for measure, prefix in (("loss", ""), ("tce", "tce_"))
        for curve in CURVES
    ]
    return (
        compute_curve_points(curves, scope, simulation, method)
        .groupBy(*scope, "target", "returnperiod")
        .agg(*measures)
    )


def _with_end_ranks(curves: DataFrame, scale: RateScale, method: EpMethod) -> DataFrame:
    """Explode each period into one row per `target` whose tail may include it, with that tail's `end_rank`.

    Return periods decrease with rank, so if a curve is too short to reach a target, its end is the nearest match.
    """
    find_rank = scale.matching_rank if method.exact_match else scale.nearest_rank
    end_ranks = sorted(
        ((rank, target) for target in method.targets if (rank := find_rank(target))),
        reverse=True,
    )
    schema = (
        f"array<struct<target: {infer_numeric_type(method.targets)}, end_rank: bigint>>"
    )
    targets_by_rank_desc = typed_literal(
        [{"target": target, "end_rank": rank} for rank, target in end_ranks], schema
    )
    target_count = F.expr(
        " + ".join(["0", *(f"int(row_no <= {rank})" for rank, _ in end_ranks)])
    )
    exploded = curves.select(
        "*", F.inline(F.slice(targets_by_rank_desc, 1, target_count))
    )
    if method.exact_match:
        return exploded.filter(F.col("end_rank") <= F.col("row_total"))
    return exploded.withColumn(
        "end_rank",
        F.least("end_rank", scale.first_rank_with_rate_of(F.col("row_total"))),
    )


def _trapezoid_weight(rank: Column, end_rank: Column, scale: RateScale) -> Column:
    """Return the weight of a loss in the TCE at `end_rank`, in half ticks.

    Regrouping the trapezoid terms by loss weights each loss by the rate interval from the midpoint with the
    previous rank (0 for the first) to the midpoint with the next (its own rate for the last). This makes
    the TCE a weighted mean, which needs no window function.
    """
    upper = scale.ticks(rank) + scale.ticks(F.least(rank + 1, end_rank))
    lower = F.when(rank == 1, 0).otherwise(scale.ticks(rank - 1) + scale.ticks(rank))
    return upper - lower


def ep_table(
    losses: DataFrame | Sequence[DataFrame],
    scope: Sequence[str] = (),
    simulation: Simulation = STANDARD_RUN,
    method: EpMethod = STANDARD_EP,
) -> DataFrame:
    """Build the exceedance table for each scope, with `loss` and `returnperiod` per `eptype` and `target`.

    `losses` may be several DataFrames, provided no scope spans more than one. They are aggregated separately
    because a union would discard their partitioning information.
    """
    method.rate_scale(
        simulation
    )  # Fail fast on invalid settings before reading any data.
    loss_dfs = [losses] if isinstance(losses, DataFrame) else losses
    if method.decimal:
        loss_dfs = [
            df.withColumn("loss", F.col("loss").cast(AMOUNT_DECIMAL_TYPE))
            for df in loss_dfs
        ]
    periods = union_all(
        period_losses(
            aggregate_occurrence_losses(df, scope, method.dated_events), scope
        )
        for df in loss_dfs
    )
    return build_ep_table_from_curves(
        build_ranked_curves(periods, scope), scope, simulation, method
    )


def build_ep_table_from_curves(
    curves: DataFrame,
    scope: Sequence[str] = (),
    simulation: Simulation = STANDARD_RUN,
    method: EpMethod = STANDARD_EP,
) -> DataFrame:
    """Build the same table as `ep_table` from precomputed `build_ranked_curves` output."""
    measures = F.expr(
        "stack(2, curve, loss, concat('TCE-', curve), tce) AS (eptype, loss)"
    )
    return (
        compute_curve_points(curves, scope, simulation, method)
        .select(*scope, "target", "returnperiod", measures)
        .select(*scope, "eptype", "target", "loss", "returnperiod")
    )


def ep_table_order(method: EpMethod = STANDARD_EP) -> list[Column]:
    """Return the report sort keys: measure, loss descending (decimal mode only), then return period descending."""
    by_measure = F.array_position(F.lit(EP_TYPES), F.col("eptype"))
    by_loss = [F.desc_nulls_last("loss")] if method.decimal else []
    return [by_measure, *by_loss, F.desc("returnperiod")]


def full_curves(
    ranked: DataFrame,
    scope: Sequence[str] = (),
    simulation: Simulation = STANDARD_RUN,
    rate_digits: int | None = STANDARD_EP.rate_digits,
    tail_digits: int | None = None,
) -> DataFrame:
    """Compute the rate, return period (`rps`) and TCE, with its intermediate terms, for every ranked period.

    `tce_1` is the trapezoid area up to the next rank. `tce_2` is the sum of all preceding areas times the
    return period, rounded to `tail_digits` if given. `tce_final` is `tce_2` plus the loss.
    """
    scale = RateScale(simulation.periods, rate_digits)
    rank, loss = F.col("row_no"), F.col("loss")
    area = (loss - F.col("next_loss")) * (scale.ticks(rank) + scale.ticks(rank + 1))
    with_next_loss = with_adjacent_value(ranked, "loss", 1, "next_loss", scope)
    # Materialize because the running sum reads its input twice.
    trapezoids = materialize(with_next_loss.withColumn("area", area).drop("next_loss"))

    rate = scale.ticks(rank) / scale.unit
    excess = F.when(
        (rank > 1) & loss.isNotNull(), F.col("area_before") / (2 * scale.ticks(rank))
    )
    if tail_digits is not None:
        excess = F.bround(excess, tail_digits)
    return with_running_sum(trapezoids, "area", scope).select(
        *scope,
        rank.alias("rank_no"),
        "periodid",
        "loss",
        F.lit(1 / simulation.periods).alias("rate"),
        rate.alias("cumrate"),
        (1 / rate).alias("rps"),
        (F.col("area") / (2 * scale.unit)).alias("tce_1"),
        excess.alias("tce_2"),
        (loss + excess).alias("tce_final"),
    )


def oep_curve(losses: DataFrame, simulation: Simulation = STANDARD_RUN) -> DataFrame:
    """Build the full occurrence exceedance probability (OEP) curve over all rows."""
    return _named(
        "max_loss",
        "tce_oep",
        full_curves(rank_periods(compute_period_maxima(losses)), simulation=simulation),
    )


def build_aep_curve(
    losses: DataFrame, simulation: Simulation = STANDARD_RUN
) -> DataFrame:
    """Build the full aggregate exceedance probability (AEP) curve over all rows."""
    return _named(
        "s_sum_loss",
        "tce_aep",
        full_curves(rank_periods(compute_period_totals(losses)), simulation=simulation),
    )


def _named(loss_col: str, tce_prefix: str, curve: DataFrame) -> DataFrame:
    tce_renames = {
        f"tce_{suffix}": f"{tce_prefix}_{suffix}" for suffix in ("1", "2", "final")
    }
    return curve.withColumnsRenamed({"loss": loss_col, **tce_renames})


def locate_periods(
    losses: DataFrame,
    periods: DataFrame | Sequence[int],
    scope: Sequence[str] = (),
    simulation: Simulation = STANDARD_RUN,
) -> DataFrame:
    """Look up the rank and return period of `periods` (ids or a DataFrame with `periodid`) on each scope's curves."""
    if not isinstance(periods, DataFrame):
        periods = create_literal_df(
            losses.sparkSession, zip(periods), {"periodid": "bigint"}
        )
    curves = build_ranked_curves(
        period_losses(aggregate_occurrence_losses(losses, scope), scope), scope
    )
    return curves.join(
        broadcast_if_small(periods.select("periodid").distinct()), "periodid"
    ).select(
        *scope,
        "curve",
        "periodid",
        "loss",
        F.col("row_no").alias("rank_no"),
        (simulation.periods / F.col("row_no")).alias("returnperiod"),
    )
