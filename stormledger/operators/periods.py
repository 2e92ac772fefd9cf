"""Exceedance probabilities, confidence intervals, convergence and downsampling for simulated periods."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.amounts import zero_if_null, total
from stormledger.functions.literals import (
    explode_literal_rows,
    create_literal_df,
    infer_numeric_type,
)
from stormledger.operators.exceedance import CURVES, unpivot_curve_losses, rank_periods
from stormledger.operators.joins import lookup
from stormledger.operators.lobs import filter_known_lobs
from stormledger.operators.losses import (
    OCCURRENCE,
    fill_null_losses,
    aggregate_occurrence_losses,
    period_losses,
    compute_period_totals,
)
from stormledger.operators.ordering import block_index
from stormledger.settings import (
    RETURN_PERIODS,
    STANDARD_LOBS,
    STANDARD_RUN,
    Lobs,
    Simulation,
)

LOSS_THRESHOLDS = (1_000, 10_000, 100_000, 1_000_000, 10_000_000)
CONVERGENCE_RETURN_PERIODS = (10000, 1000, 250, 100)
INTERVAL_COLUMNS = ["aep", "aep_low", "aep_high"]


def get_losses_at_return_periods(
    ranked: DataFrame,
    scope: Sequence[str],
    simulation: Simulation,
    targets: Sequence[float],
) -> DataFrame:
    """Return each group's `loss` at each `target` return period, or its smallest loss if `reached` is false."""
    ranks = [(target, simulation.tail_periods(target)) for target in targets]
    exploded = ranked.select(
        "*",
        explode_literal_rows(
            ranks, {"target": infer_numeric_type(targets), "rank": "bigint"}
        ),
    )
    return exploded.filter(F.col("row_no") == F.least("rank", "row_total")).select(
        *scope,
        "target",
        "loss",
        F.col("row_total").alias("period_count"),
        (F.col("rank") <= F.col("row_total")).alias("reached"),
    )


def compute_exceedance_at_thresholds(
    losses: DataFrame,
    simulation: Simulation = STANDARD_RUN,
    lobs: Lobs = STANDARD_LOBS,
    thresholds: Sequence[float] = LOSS_THRESHOLDS,
) -> DataFrame:
    """Compute annual exceedance probabilities (OEP and AEP) per LOB and threshold, without sorting."""
    threshold_schema = {"threshold": infer_numeric_type(thresholds, "bigint")}
    key_schema = {"lobname": "string", "curve": "string", **threshold_schema}
    occurrences = fill_null_losses(
        aggregate_occurrence_losses(filter_known_lobs(losses, lobs), ["lobname"])
    )
    curves = unpivot_curve_losses(period_losses(occurrences, ["lobname"]), ["lobname"])
    exploded = curves.select(
        "*", explode_literal_rows(zip(thresholds), threshold_schema)
    )
    counts = (
        exploded.filter(F.col("loss") > F.col("threshold")).groupBy(*key_schema).count()
    )
    all_keys = create_literal_df(
        losses.sparkSession, product(lobs, CURVES, thresholds), key_schema
    )
    return all_keys.join(counts, list(key_schema), "left").select(
        *key_schema,
        zero_if_null("count").alias("period_count"),
        (zero_if_null("count") / simulation.periods).alias("probability"),
        (simulation.periods / F.col("count")).alias("returnperiod"),
    )


def compute_aep_confidence_intervals(
    losses: DataFrame,
    simulation: Simulation = STANDARD_RUN,
    targets: Sequence[float] = RETURN_PERIODS,
    confidence: float = 0.9,
) -> DataFrame:
    """Compute the AEP loss and its bootstrap confidence interval at each target return period.

    No resampling is needed. The kth largest loss in a resample is at least the jth largest original loss
    exactly when k or more draws come from the top j periods, and that count is binomial. The interval
    bounds are therefore the losses at two fixed ranks.
    """
    if not 0 < confidence < 1:
        raise ValueError(f"confidence must lie between 0 and 1, not {confidence!r}")
    z_score = NormalDist().inv_cdf((1 + confidence) / 2)
    ranks = []
    for target in targets:
        rank = simulation.tail_periods(target)
        margin = z_score * math.sqrt(rank * max(0.0, 1 - rank / simulation.periods))
        lower_bound_rank, upper_bound_rank = math.ceil(rank + margin), max(
            1, math.ceil(rank - margin)
        )
        ranks += [
            (target, measure, row_no)
            for measure, row_no in zip(
                INTERVAL_COLUMNS, (rank, lower_bound_rank, upper_bound_rank)
            )
        ]

    rank_schema = {
        "target": infer_numeric_type(targets),
        "measure": "string",
        "row_no": "bigint",
    }
    ranked = rank_periods(compute_period_totals(losses).filter(F.col("loss") > 0))
    return (
        create_literal_df(losses.sparkSession, ranks, rank_schema)
        .join(
            ranked.filter(F.col("row_no").isin([row_no for *_, row_no in ranks])),
            "row_no",
            "left",
        )
        .groupBy("target")
        .pivot("measure", INTERVAL_COLUMNS)
        .agg(total("loss"))
    )


def compute_sample_convergence(
    losses: DataFrame,
    simulation: Simulation = STANDARD_RUN,
    targets: Sequence[float] = CONVERGENCE_RETURN_PERIODS,
) -> DataFrame:
    """Compute AAL and AEP return-period losses for each sample, both alone and pooled with all preceding samples."""
    totals = compute_period_totals(
        losses.filter(F.col("periodid").between(1, simulation.periods))
    )
    source_sample = (block_index(F.col("periodid"), simulation.years) + 1).cast("int")
    samples = range(1, simulation.samples + 1)
    exploded = totals.select(
        "*",
        explode_literal_rows(
            product(samples, (False, True)), {"sample_no": "int", "pooled": "boolean"}
        ),
    )
    in_sample_set = (source_sample == F.col("sample_no")) | (
        F.col("pooled") & (source_sample < F.col("sample_no"))
    )
    target_schema = {"target": infer_numeric_type(targets)}
    ranked = rank_periods(
        exploded.filter(in_sample_set), ["sample_no", "pooled"]
    ).select("*", explode_literal_rows(zip(targets), target_schema))

    aggregations = []
    for prefix, condition, period_count in (
        ("sample", ~F.col("pooled"), F.lit(simulation.years)),
        (
            "pooled",
            F.col("pooled"),
            F.col("sample_no").cast("bigint") * simulation.years,
        ),
    ):
        rank = F.greatest(F.floor(period_count / F.col("target")), F.lit(1))
        loss = F.when(condition, F.col("loss"))
        aggregations.append((total(loss) / period_count).alias(f"{prefix}_aal"))
        aggregations.append(
            total(F.when(F.col("row_no") == rank, loss)).alias(f"{prefix}_aep")
        )
    all_keys = create_literal_df(
        losses.sparkSession,
        product(samples, targets),
        {"sample_no": "int", **target_schema},
    )
    return all_keys.join(
        ranked.groupBy(*all_keys.columns).agg(*aggregations), all_keys.columns, "left"
    ).fillna(0.0)


def downsample_periods(
    losses: DataFrame, simulation: Simulation = STANDARD_RUN, one_in: int = 25
) -> DataFrame:
    """Downsample the simulation, keeping the middle period of every `one_in` ranks to preserve the AEP curve."""
    if one_in < 1:
        raise ValueError(f"one_in must be positive, not {one_in!r}")
    rank = F.col("row_no")
    sampled_periods = rank_periods(compute_period_totals(losses)).filter(
        (rank - 1) % one_in == one_in // 2
    )
    period_id_mapping = sampled_periods.select(
        "periodid", (block_index(rank, one_in) + 1).alias("new_periodid")
    )
    return (
        lookup(
            losses.select(*OCCURRENCE, "lobname", "loss"), period_id_mapping, "periodid"
        )
        .groupBy("new_periodid", *OCCURRENCE, "lobname")
        .agg(
            total("loss").alias("loss"),
            F.lit(one_in / simulation.periods).alias("weight"),
        )
    )
