"""Allocation of portfolio tail losses by line of business (LOB), location and account.

For N simulated periods, the tail is the top N / return period periods by total loss, with ties broken by
ascending `periodid`. Tail losses are averaged over that many periods, even if fewer periods have rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.functions.amounts import zero_if_null, total
from stormledger.functions.literals import (
    explode_literal_rows,
    create_literal_df,
    infer_numeric_type,
)
from stormledger.operators.exceedance import CURVES, rank_periods, build_ranked_curves
from stormledger.operators.joins import lookup
from stormledger.operators.lobs import lob_sums
from stormledger.operators.locations import with_location_columns
from stormledger.operators.losses import (
    OCCURRENCE,
    filter_rows_with_period,
    loss_desc_order,
    fill_null_losses,
    compute_period_totals,
    sum_losses,
)
from stormledger.operators.ordering import rank_by_sums
from stormledger.operators.periods import get_losses_at_return_periods
from stormledger.settings import (
    RETURN_PERIODS,
    STANDARD_LOBS,
    STANDARD_RUN,
    Lobs,
    Simulation,
)
from stormledger.workspace import materialize, materialize_with_metric

TAIL_RETURN_PERIOD = 250
MARGINAL_RETURN_PERIODS = (10000, 1000, 250, 100)

# Tails up to this length avoid a full sort and are applied as an IN filter, which allows predicate pushdown.
LONGEST_LISTED_TAIL = 10_000

PRUNING_STEPS = {
    "round_no": "int",
    "accntnum": "bigint",
    "contribution": "double",
    "tail_before": "double",
    "tail_after": "double",
}


class Tail(NamedTuple):
    """The total loss of the tail periods, and a function that filters a DataFrame to those periods."""

    loss: float
    keep: Callable[[DataFrame], DataFrame]


def find_tail(losses: DataFrame, length: int) -> Tail:
    """Find the top `length` periods by total loss."""
    totals = compute_period_totals(losses)
    if length <= LONGEST_LISTED_TAIL:
        top_periods = dict(totals.orderBy(F.desc("loss"), "periodid").take(length))
        predicate = (
            f"periodid IN ({', '.join(f'{period}L' for period in top_periods)})"
            if top_periods
            else "false"
        )
        return Tail(math.fsum(top_periods.values()), lambda df: df.filter(predicate))
    tail_df, tail_loss = materialize_with_metric(
        rank_periods(totals).filter(F.col("row_no") <= length), total("loss")
    )
    return Tail(
        tail_loss, lambda df: lookup(df, tail_df.select("periodid"), "periodid")
    )


def allocate_tail_by_lob(
    losses: DataFrame,
    simulation: Simulation = STANDARD_RUN,
    targets: Sequence[float] = RETURN_PERIODS,
) -> DataFrame:
    """Compute each LOB's loss and share of the portfolio tail at each target return period."""
    lob_totals = materialize(compute_period_totals(losses, ["lobname"]))
    ranks = rank_periods(compute_period_totals(lob_totals)).select("periodid", "row_no")
    tail_lengths = [(target, simulation.tail_periods(target)) for target in targets]
    tails = (
        lob_totals.join(ranks, "periodid")
        .select(
            "*",
            explode_literal_rows(
                tail_lengths,
                {"target": infer_numeric_type(targets), "length": "bigint"},
            ),
        )
        .filter(F.col("row_no") <= F.col("length"))
    )
    return sum_losses(tails, ["target", "length", "lobname"]).select(
        "target",
        "lobname",
        (F.col("loss") / F.col("length")).alias("tail_loss"),
        F.try_divide("loss", F.sum("loss").over(Window.partitionBy("target"))).alias(
            "tail_share"
        ),
    )


def allocate_tail_by_location(
    losses: DataFrame,
    simulation: Simulation = STANDARD_RUN,
    return_period: float = TAIL_RETURN_PERIOD,
) -> DataFrame:
    """Compute each location's loss, share and rank in the portfolio tail."""
    length = simulation.tail_periods(return_period)
    tail = find_tail(losses, length)
    location_totals = (
        compute_period_totals(tail.keep(losses), ["locationid"])
        .groupBy("locationid")
        .agg(F.count("*").alias("period_count"), F.sum("loss").alias("loss"))
    )
    return rank_by_sums(location_totals, loss_desc_order(["locationid"])).select(
        "locationid",
        "period_count",
        (F.col("loss") / length).alias("tail_loss"),
        F.try_divide("loss", F.lit(tail.loss)).alias("tail_share"),
        F.col("row_no").alias("rank_no"),
    )


def compute_marginal_lob_impact(
    losses: DataFrame,
    simulation: Simulation = STANDARD_RUN,
    lobs: Lobs = STANDARD_LOBS,
    targets: Sequence[float] = MARGINAL_RETURN_PERIODS,
) -> DataFrame:
    """Compute return-period losses for the portfolio, each standalone LOB and the portfolio excluding that LOB.

    All these books of business are aggregated as separate columns in a single pass. A book with too few
    periods for a target return period gets a loss of 0 for that target.
    """
    lobname, loss = F.col("lobname"), F.col("loss")
    books, lob_book_pairs = {"portfolio": F.sum(loss)}, []
    for index, (name, standalone_loss) in enumerate(zip(lobs, lob_sums(lobs))):
        books[f"standalone_{index}"] = standalone_loss
        books[f"without_{index}"] = F.sum(F.when(~lobname.eqNullSafe(name), loss))
        lob_book_pairs += [
            (name, "portfolio"),
            (name, f"standalone_{index}"),
            (name, f"without_{index}"),
        ]
    periods = (
        fill_null_losses(filter_rows_with_period(losses))
        .groupBy(*OCCURRENCE)
        .agg(*(amount.alias(book) for book, amount in books.items()))
        .groupBy("periodid")
        .agg(
            *(
                F.expr(
                    f"struct(max({book}) AS max_loss, sum({book}) AS sum_loss) AS {book}"
                )
                for book in books
            )
        )
        .unpivot("periodid", list(books), "book", "amounts")
        .select("book", "periodid", "amounts.*")
        .filter(F.col("sum_loss").isNotNull())
    )
    points = get_losses_at_return_periods(
        build_ranked_curves(periods, ["book"]), ["book", "curve"], simulation, targets
    )

    expected_keys = create_literal_df(
        losses.sparkSession,
        [
            (*pair, curve, target)
            for pair, curve, target in product(lob_book_pairs, CURVES, targets)
        ],
        {
            "lobname": "string",
            "book": "string",
            "curve": "string",
            "target": infer_numeric_type(targets),
        },
    )
    agg_exprs = [
        zero_if_null(
            F.max(F.when(F.col("book").startswith(book_type), F.col("loss")))
        ).alias(f"{book_type}_loss")
        for book_type in ("portfolio", "standalone", "without")
    ]
    return (
        expected_keys.join(
            points.filter("reached"), ["book", "curve", "target"], "left"
        )
        .groupBy("lobname", "curve", "target")
        .agg(*agg_exprs)
        .withColumn("marginal_loss", F.col("portfolio_loss") - F.col("without_loss"))
        .withColumn(
            "diversification", F.col("standalone_loss") - F.col("marginal_loss")
        )
    )


def prune_accounts(
    losses: DataFrame,
    locations: DataFrame,
    simulation: Simulation = STANDARD_RUN,
    return_period: float = TAIL_RETURN_PERIOD,
    most_accounts: int = 5,
) -> DataFrame:
    """Iteratively remove the account with the largest tail loss, recomputing the tail after each removal.

    Returns one row per removed account. Rows with no account are never removed. The loss rows are scanned
    once; each iteration uses the materialized totals per account and period.
    """
    length = simulation.tail_periods(return_period)
    df = filter_rows_with_period(losses).select("periodid", "locationid", "loss")
    remaining = materialize(
        compute_period_totals(
            with_location_columns(df, locations, ["accntnum"], "left"), ["accntnum"]
        )
    )
    tail = find_tail(remaining, length)

    steps = []
    for step_no in range(1, most_accounts + 1):
        tail_df = tail.keep(remaining.filter(F.col("accntnum").isNotNull()))
        top_account = (
            sum_losses(tail_df, ["accntnum"])
            .orderBy(F.desc("loss"), "accntnum")
            .first()
        )
        if top_account is None or top_account.loss <= 0:
            break
        remaining = remaining.filter(
            ~F.col("accntnum").eqNullSafe(top_account.accntnum)
        )
        prev_tail = tail
        tail = find_tail(remaining, length)
        steps.append(
            (
                step_no,
                top_account.accntnum,
                top_account.loss / length,
                prev_tail.loss / length,
                tail.loss / length,
            )
        )
    return create_literal_df(losses.sparkSession, steps, PRUNING_STEPS)
