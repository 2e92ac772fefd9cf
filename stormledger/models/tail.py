"""Fitting a generalized Pareto distribution to the largest occurrence losses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormledger.functions.amounts import clamp
from stormledger.operators.joins import join_on_keys, lookup
from stormledger.operators.losses import get_damaging_occurrences, loss_desc_order
from stormledger.operators.ordering import rank_by_sums
from stormledger.workspace import materialize

SHAPE_RANGE = (-0.5, 2.0)
MIN_EXCESSES = 30

# Safety margin of 100 times the relative rank error of `percentile_approx`.
SKETCH_MARGIN = 0.01

# Excesses are grouped into 1% bins and replaced by the bin mean, changing the likelihood by at most about 1e-5.
BINS_PER_LOG_UNIT = 100

# Step size of each grid search pass. Later passes refine the search around the previous best point.
GRID_STEPS = (0.25, 0.005)


def fit_pareto_tails(
    losses: DataFrame, group_col: str = "lobname", one_in_n: int = 10
) -> DataFrame:
    """Fit a peaks-over-threshold model to the top 1/`one_in_n` of each group's damaging occurrences.

    `tail_shape` and `tail_scale` are maximum likelihood estimates over all excesses, or null if there are too
    few. The excesses are aggregated in one pass into a histogram whose size depends only on their range.
    """
    candidates = _filter_top_fraction(
        materialize(get_damaging_occurrences(losses, [group_col])),
        group_col,
        1 / one_in_n,
    )
    ranked = rank_by_sums(candidates, loss_desc_order(), [group_col])
    at_threshold = ranked.filter(
        F.col("row_no") == F.ceil(F.col("group_size") / one_in_n)
    )
    thresholds = at_threshold.select(group_col, F.col("loss").alias("threshold"))

    excess = F.when(
        F.col("loss") > F.col("threshold"), F.col("loss") - F.col("threshold")
    )
    group_window = Window.partitionBy(group_col)
    histogram = materialize(
        lookup(ranked.select(group_col, "loss"), thresholds, group_col)
        .filter(F.col("loss") >= F.col("threshold"))
        .groupBy(
            group_col,
            "threshold",
            F.floor(F.log(excess) * BINS_PER_LOG_UNIT).alias("bin"),
        )
        .agg(
            F.count(excess).alias("count"),
            F.avg(excess).alias("excess"),
            F.max(excess).alias("largest"),
        )
        .withColumns(
            {
                "excess_count": F.sum("count").over(group_window),
                "largest": F.max("largest").over(group_window),
                "smallest": F.min("excess").over(group_window),
            }
        )
    )
    eligible_bins = histogram.filter(
        (F.col("excess_count") >= MIN_EXCESSES) & (F.col("count") > 0)
    )
    fits = _maximise_likelihood(eligible_bins, [group_col]).select(
        group_col, "tail_shape", "tail_scale"
    )
    return (
        histogram.select(group_col, "threshold", "excess_count")
        .distinct()
        .join(fits, group_col, "left")
    )


def _filter_top_fraction(
    occurrences: DataFrame, group_col: str, fraction: float
) -> DataFrame:
    """Keep at least the top `fraction` of each group by loss and add `group_size`. Avoids sorting the other rows."""
    cutoff = F.percentile_approx("loss", max(0.0, 1 - fraction - SKETCH_MARGIN))
    cutoffs = occurrences.groupBy(group_col).agg(
        cutoff.alias("floor"), F.count("*").alias("group_size")
    )
    return (
        lookup(occurrences, cutoffs, group_col)
        .filter(F.col("loss") >= F.col("floor"))
        .drop("floor")
    )


def _maximise_likelihood(histogram: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Maximise the one-dimensional profile likelihood, using the optimal shape for each shape/scale ratio.

    The grid search runs over log(1 + largest excess * shape/scale), where the likelihood is smooth and
    every value is feasible. The search bounds extend past the lightest- and heaviest-tailed shapes.
    """
    low = -F.log("excess_count") - 3
    high = F.log(F.col("largest") / F.col("smallest")) + 3
    best_fit = _grid_search(histogram, group_cols, low, high, GRID_STEPS[0])
    for radius, step in zip(GRID_STEPS, GRID_STEPS[1:]):
        with_centre = join_on_keys(
            histogram,
            best_fit.select(*group_cols, F.col("point").alias("centre")),
            group_cols,
        )
        best_fit = _grid_search(
            with_centre,
            group_cols,
            F.col("centre") - radius,
            F.col("centre") + radius,
            step,
        )
    return best_fit


def _grid_search(
    histogram: DataFrame,
    group_cols: Sequence[str],
    low: Column,
    high: Column,
    step: float,
) -> DataFrame:
    # Offset the grid points by half a step to avoid dividing by a shape/scale ratio of 0.
    grid = histogram.withColumn(
        "index", F.explode(F.sequence(F.floor(low / step), F.ceil(high / step)))
    )
    point = (F.col("index") + 0.5) * step
    ratio = F.expm1(point) / F.col("largest")
    unclamped_shape = F.sum(F.col("count") * F.log1p(ratio * F.col("excess"))) / F.sum(
        "count"
    )
    profile = grid.groupBy(*group_cols, "index", "largest").agg(
        unclamped_shape.alias("growth")
    )

    shape = clamp(F.col("growth"), *SHAPE_RANGE)
    log_likelihood = -F.log(shape / ratio) - (1 + 1 / shape) * F.col("growth")
    fit = F.struct(
        point.alias("point"),
        shape.alias("tail_shape"),
        (shape / ratio).alias("tail_scale"),
    )
    return (
        profile.groupBy(*group_cols)
        .agg(F.max_by(fit, log_likelihood).alias("fit"))
        .select(*group_cols, "fit.*")
    )
