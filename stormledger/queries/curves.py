"""Queries for full exceedance probability (EP) curves and EP analyses beyond the standard report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormledger.operators import breakdowns, exceedance, periods
from stormledger.operators.events import filter_by_event
from stormledger.operators.lobs import filter_known_lobs
from stormledger.plans.exports import export_lob_curves, export_lob_ep
from stormledger.plans.report_tables import EP_COLUMNS, LOB_EP_COLUMNS
from stormledger.queries.data_folder import DataFolder
from stormledger.settings import GROUND_UP, EpMethod, Simulation
from stormledger.workspace import new_work_path

EXPORTED_LOB = "AUTO"

# A simulation whose rates need more than six decimal places, with target return periods
# that fall between ranks and outside the curve's range.
CUSTOM_RUN = Simulation(years=30_000, samples=9)
CUSTOM_EP = EpMethod(targets=(1_000_000, 190_000, 20_000, 2475, 975, 475, 72, 7.5, 1))


def oep_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank periods by maximum ground-up occurrence loss, with rate and tail conditional expectation (TCE)."""
    return exceedance.oep_curve(DataFolder(spark, data_dir).ground_up(*EP_COLUMNS))


def aep_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank periods by total ground-up loss, with rate and tail conditional expectation (TCE)."""
    return exceedance.build_aep_curve(
        DataFolder(spark, data_dir).ground_up("periodid", "loss")
    )


def single_lob_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full OEP and AEP curves for the AUTO line of business (LOB) and export the OEP curve to CSV."""
    source_path = DataFolder(spark, data_dir).loss_paths[GROUND_UP]
    return export_lob_curves(
        spark, source_path, new_work_path(spark, "curve"), EXPORTED_LOB
    )


def single_lob_ep_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every step of the AUTO LOB's EP calculation to CSV and read back the EP table."""
    source_path = DataFolder(spark, data_dir).loss_paths[GROUND_UP]
    return export_lob_ep(
        spark, source_path, new_work_path(spark, "export"), EXPORTED_LOB
    )


def ep_custom_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portfolio's ground-up EP table for 30,000 years and 9 samples at custom return periods."""
    losses = DataFolder(spark, data_dir).ground_up(*EP_COLUMNS)
    return exceedance.ep_table(losses, simulation=CUSTOM_RUN, method=CUSTOM_EP)


def lookup_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each LOB's curve positions for the periods containing the event with the most rows."""
    reader = DataFolder(spark, data_dir)
    losses = reader.ground_up(*LOB_EP_COLUMNS)
    return exceedance.locate_periods(
        filter_known_lobs(losses, reader.lobs()), filter_by_event(losses), ["lobname"]
    )


def ep_by_region_peril(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross return-period losses by region, by peril, by region and peril, and for the portfolio."""
    return breakdowns.compute_ep_by_region_and_peril(
        DataFolder(spark, data_dir).gross(*EP_COLUMNS, "region", "peril")
    )


def ep_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross return-period losses and TCE per account for underwriting."""
    reader = DataFolder(spark, data_dir)
    return breakdowns.compute_ep_by_account(
        reader.gross(*EP_COLUMNS, "locationid"), reader.locations()
    )


def approx_ep_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ground-up AEP losses per zone at five return periods for a loss map."""
    reader = DataFolder(spark, data_dir)
    return breakdowns.compute_aep_by_zone(
        reader.ground_up("periodid", "locationid", "loss"), reader.locations()
    )


def exceedance_at_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each LOB's annual exceedance probability at fixed ground-up loss thresholds."""
    reader = DataFolder(spark, data_dir)
    return periods.compute_exceedance_at_thresholds(
        reader.ground_up(*LOB_EP_COLUMNS), lobs=reader.lobs()
    )


def ep_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portfolio's ground-up AEP losses with 90% confidence intervals for sampling error."""
    return periods.compute_aep_confidence_intervals(
        DataFolder(spark, data_dir).ground_up("periodid", "loss")
    )


def sample_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-sample and cumulatively pooled results to assess convergence over five samples."""
    return periods.compute_sample_convergence(
        DataFolder(spark, data_dir).ground_up("periodid", "loss")
    )


def reduced_period_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the loss table to 10,000 periods, preserving the shape of the ground-up AEP curve."""
    return periods.downsample_periods(
        DataFolder(spark, data_dir).ground_up(*LOB_EP_COLUMNS)
    )
