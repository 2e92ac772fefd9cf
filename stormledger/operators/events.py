"""Event-level and occurrence-level loss tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.operators.losses import (
    OCCURRENCE,
    PORTFOLIO_PLT_KEYS,
    UNDATED_OCCURRENCE,
    get_damaging_occurrences,
    loss_desc_order,
    fill_null_losses,
    aggregate_occurrence_losses,
    build_period_loss_table,
)
from stormledger.operators.ordering import (
    number_rows,
    rank_by_sums,
    with_running_sum,
    with_delta,
)
from stormledger.settings import STANDARD_RUN, Simulation
from stormledger.workspace import materialize


def build_event_loss_table(losses: DataFrame, dated: bool = True) -> DataFrame:
    """Return each occurrence with its `sum_loss`, numbered and sorted by loss descending."""
    keys = OCCURRENCE if dated else UNDATED_OCCURRENCE
    ranked = rank_by_sums(
        aggregate_occurrence_losses(losses, dated=dated), loss_desc_order(keys)
    )
    return ranked.select("row_no", *keys, F.col("loss").alias("sum_loss"))


def compute_event_loss_deltas(losses: DataFrame) -> DataFrame:
    """Rank occurrence losses in descending order and compute the difference between consecutive losses."""
    ranked = rank_by_sums(aggregate_occurrence_losses(losses), loss_desc_order())
    return with_delta(ranked, "loss", "loss_difference").select(
        "row_no", "loss", "loss_difference"
    )


def compute_occurrence_return_periods(
    losses: DataFrame, simulation: Simulation = STANDARD_RUN
) -> DataFrame:
    """For each damaging occurrence, count the periods with one at least as large and derive its return period.

    Occurrences and period maxima are sorted together so that a running count of the maxima can
    replace a non-equi join.
    """
    occurrences = materialize(get_damaging_occurrences(losses))
    period_maxima = occurrences.groupBy("periodid").agg(
        F.max("loss").alias("loss"), F.lit(1).alias("maxima")
    )
    combined = occurrences.withColumn("maxima", F.lit(0)).unionByName(
        period_maxima, allowMissingColumns=True
    )
    running_counts = with_running_sum(
        number_rows(combined, [F.desc("loss"), F.desc("maxima"), *OCCURRENCE]), "maxima"
    )
    period_count = F.col("maxima_before")
    return running_counts.filter(F.col("maxima") == 0).select(
        *OCCURRENCE,
        "loss",
        period_count.alias("periods_reaching"),
        (simulation.periods / period_count).alias("returnperiod"),
    )


def aggregate_undated_event_losses(
    losses: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Sum losses per event and period across dates, including the date count and largest single-date loss."""
    return (
        aggregate_occurrence_losses(losses, scope)
        .groupBy(*scope, *UNDATED_OCCURRENCE)
        .agg(
            F.sum("loss").alias("sum_loss"),
            F.count("*").alias("date_count"),
            F.max("loss").alias("largest_dated_loss"),
        )
    )


def aggregate_location_max_event_losses(
    losses: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Sum each location's maximum loss per event and period."""
    keys = [*scope, *UNDATED_OCCURRENCE]
    location_maxima = losses.groupBy(*keys, "locationid").agg(
        F.max("loss").alias("loss")
    )
    return location_maxima.groupBy(*keys).agg(
        F.sum("loss").alias("max_loss_sum"), F.count("*").alias("location_count")
    )


def get_largest_occurrences(
    losses: DataFrame, scope: Sequence[str] = (), top_n: int = 10
) -> DataFrame:
    """Return the `top_n` occurrences by loss in each scope."""
    occurrences = aggregate_occurrence_losses(
        losses.filter(F.col("loss").isNotNull()), scope
    )
    # Below this threshold, Spark keeps only each task's top N rows per group before the window shuffle.
    if top_n < int(
        losses.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rank = F.row_number().over(
            Window.partitionBy(*scope).orderBy(*loss_desc_order())
        )
        ranked = occurrences.withColumn("row_no", rank)
    else:
        ranked = rank_by_sums(occurrences, loss_desc_order(), scope)
    return ranked.filter(F.col("row_no") <= top_n).select(
        *scope,
        F.col("row_no").cast("bigint").alias("rank_no"),
        *OCCURRENCE,
        F.col("loss").alias("sum_loss"),
    )


def get_most_frequent_event(losses: DataFrame) -> int | None:
    """Return the event id with the most rows (lowest id on ties), or None if no row has an event id."""
    counts = losses.filter(F.col("eventid").isNotNull()).groupBy("eventid").count()
    most_frequent = counts.orderBy(F.desc("count"), "eventid").first()
    return most_frequent.eventid if most_frequent else None


def filter_by_event(losses: DataFrame, event_id: int | None = None) -> DataFrame:
    """Filter losses to one event, defaulting to the event with the most rows."""
    return losses.filter(
        F.col("eventid")
        == F.lit(get_most_frequent_event(losses) if event_id is None else event_id)
    )


def trace_event(losses: DataFrame, event_id: int | None = None) -> DataFrame:
    """Build the portfolio period loss table for one event, numbered in period order."""
    period_loss_table = build_period_loss_table(
        filter_by_event(losses, event_id), PORTFOLIO_PLT_KEYS
    )
    numbered = number_rows(
        period_loss_table, [F.asc_nulls_last(key) for key in PORTFOLIO_PLT_KEYS]
    )
    return numbered.select(
        "row_no", *OCCURRENCE, "lossdate", "loss", "region", "peril", "weight"
    )


def summarize_events(
    losses: DataFrame, simulation: Simulation = STANDARD_RUN
) -> DataFrame:
    """Compute each catalogue event's frequency and loss statistics (mean, standard deviation, maximum and AAL)."""
    occurrences = fill_null_losses(
        aggregate_occurrence_losses(losses.dropna(subset=UNDATED_OCCURRENCE))
    )
    return occurrences.groupBy("eventid").agg(
        F.count("*").alias("occurrence_count"),
        (F.count("*") / simulation.periods).alias("rate"),
        F.avg("loss").alias("mean_loss"),
        F.stddev_pop("loss").alias("std_loss"),
        F.max("loss").alias("max_loss"),
        (F.sum("loss") / simulation.periods).alias("aal"),
    )


def estimate_footprints(losses: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Estimate the distinct damaged locations per event, in one shuffle of at most one sketch per event and task.

    A theta sketch keeps the 2**`sketch_bits` smallest location hashes. The count is exact up to that size
    and has about 1% error beyond it by default. Row order and duplicates do not affect it.
    """
    positive_losses = losses.filter(
        F.col("eventid").isNotNull()
        & F.col("locationid").isNotNull()
        & (F.col("loss") > 0)
    )
    return positive_losses.groupBy("eventid").agg(
        F.count("*").alias("row_count"),
        F.sum("loss").alias("total_loss"),
        F.theta_sketch_estimate(F.theta_sketch_agg("locationid", sketch_bits)).alias(
            "location_count"
        ),
    )
