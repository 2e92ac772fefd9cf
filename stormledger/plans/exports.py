"""Standalone jobs that export a single result, mostly for reconciliation against another system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.layouts import EP_PORTFOLIO
from stormledger.operators.events import build_event_loss_table
from stormledger.operators.exceedance import (
    build_ep_table_from_curves,
    ep_table_order,
    full_curves,
    build_ranked_curves,
)
from stormledger.operators.lobs import filter_known_lobs, filter_by_lob
from stormledger.operators.losses import (
    UNDATED_OCCURRENCE,
    loss_desc_order,
    fill_null_losses,
    aggregate_occurrence_losses,
    period_losses,
)
from stormledger.operators.ordering import number_rows
from stormledger.operators.statistics import compute_aal_by_lob
from stormledger.operators.tables import conform_to_schema
from stormledger.plans.report_tables import (
    EP_COLUMNS,
    LOB_EP_COLUMNS,
    LOB_STATS_COLUMNS,
    write_lob_ep,
)
from stormledger.session import map_concurrently
from stormledger.settings import (
    GROUND_UP,
    STANDARD_EP,
    STANDARD_LOBS,
    STANDARD_RUN,
    UNROUNDED_EP,
    EpMethod,
    Lobs,
    Simulation,
)
from stormledger.sources.csv_tables import read_csv, write_csv
from stormledger.sources.loss_files import read_losses
from stormledger.sources.parquet import ParquetSource, save_table, write_parquet
from stormledger.sources.report_files import ReportFolder
from stormledger.workspace import materialize

UNDATED_COLUMNS = (*UNDATED_OCCURRENCE, "lobname", "loss")

# Decimal places of the tail term in exported curves.
TAIL_DIGITS = 6


def export_aal_by_lob(
    spark: SparkSession,
    source: ParquetSource,
    output: str,
    simulation: Simulation = STANDARD_RUN,
) -> DataFrame:
    """Write the average annual loss per LOB, sorted by name, and return the saved table with row numbers."""
    aal_df = compute_aal_by_lob(
        read_losses(spark, source, LOB_STATS_COLUMNS), simulation
    ).orderBy("lobname")
    saved_df = save_table(aal_df.toDF("LobName", "AAL"), output).toDF("lobname", "aal")
    return number_rows(saved_df, ["lobname"]).select("row_no", "lobname", "aal")


def export_event_losses(
    spark: SparkSession, source: ParquetSource, output: str
) -> DataFrame:
    """Write the loss per occurrence in descending order, and return the saved table."""
    return save_table(
        build_event_loss_table(read_losses(spark, source, EP_COLUMNS)), output
    )


def export_undated_lob_ep(
    spark: SparkSession,
    source: ParquetSource,
    output: str,
    simulation: Simulation = STANDARD_RUN,
    lobs: Lobs = STANDARD_LOBS,
) -> DataFrame:
    """Write undated event losses for the known LOBs, then derive and write their EP tables with unrounded rates."""
    losses_df = filter_known_lobs(read_losses(spark, source, UNDATED_COLUMNS), lobs)
    events_df = save_table(
        aggregate_occurrence_losses(losses_df, ["lobname"], dated=False),
        f"{output}/event_losses",
    )
    return write_lob_ep(
        {GROUND_UP: events_df}, ReportFolder(output), simulation, UNROUNDED_EP, lobs
    )


def export_lob_curves(
    spark: SparkSession,
    source: ParquetSource,
    output: str,
    lob: str,
    simulation: Simulation = STANDARD_RUN,
) -> DataFrame:
    """Return the full OEP and AEP curves for one LOB's undated events, and write the OEP curve as CSV in rank order."""
    losses_df = filter_by_lob(read_losses(spark, source, UNDATED_COLUMNS), lob).dropna(
        subset=UNDATED_OCCURRENCE
    )
    ranked_df = build_ranked_curves(
        period_losses(
            fill_null_losses(aggregate_occurrence_losses(losses_df, dated=False))
        )
    )
    curves_df = full_curves(
        ranked_df, ["curve"], simulation, rate_digits=None, tail_digits=TAIL_DIGITS
    )
    curves_df = materialize(curves_df.drop("rate"))
    write_csv(_filter_oep_curve(curves_df).orderBy("rank_no"), output)
    return curves_df


def export_lob_ep(
    spark: SparkSession,
    source: ParquetSource,
    output: str,
    lob: str,
    simulation: Simulation = STANDARD_RUN,
    method: EpMethod = STANDARD_EP,
) -> DataFrame:
    """Write each stage of one LOB's EP calculation as CSV, and return the EP table read back from CSV.

    The outputs are `event_losses.csv`, `oep_curve.csv` and `ep_table.csv`. The EP table is also written
    to `ep_table.parquet`.
    """
    losses_df = filter_by_lob(read_losses(spark, source, LOB_EP_COLUMNS), lob)
    events_df = materialize(
        aggregate_occurrence_losses(losses_df, dated=method.dated_events)
    )
    ranked_df = build_ranked_curves(period_losses(events_df))
    oep_df = full_curves(
        _filter_oep_curve(ranked_df),
        simulation=simulation,
        rate_digits=method.rate_digits,
    )
    # A single partition is safe: there are four rows per target, regardless of input size.
    ep_df = materialize(
        build_ep_table_from_curves(ranked_df, simulation=simulation, method=method)
    ).coalesce(1)
    ep_df = ep_df.sortWithinPartitions(ep_table_order(method))

    stages = {
        "event_losses": events_df.orderBy(
            loss_desc_order(events_df.columns[:-1])
        ).withColumnRenamed("loss", "sum_loss"),
        "oep_curve": oep_df.select(
            (F.col("rank_no") - 1).alias("index"), *oep_df.columns[1:]
        ).orderBy("index"),
        "ep_table": ep_df,
    }
    map_concurrently(
        spark, lambda name: write_csv(stages[name], f"{output}/{name}.csv"), stages
    )
    write_parquet(conform_to_schema(ep_df, EP_PORTFOLIO), f"{output}/ep_table.parquet")
    return read_csv(spark, f"{output}/ep_table.csv", dict(ep_df.dtypes))


def _filter_oep_curve(curves_df: DataFrame) -> DataFrame:
    return curves_df.filter(F.col("curve") == "OEP").drop("curve")
