"""Queries for annual loss statistics that are not included in the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormledger.operators import breakdowns, statistics
from stormledger.plans.report_tables import EP_COLUMNS
from stormledger.queries.data_folder import DataFolder


def stats_with_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics table with the standard deviation and coefficient of variation populated."""
    losses = DataFolder(spark, data_dir).both("periodid", "lobname", "loss")
    return statistics.compute_annual_loss_spread(losses, ["perspective"])


def aal_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by average annual loss and compute their cumulative share of the portfolio total."""
    reader = DataFolder(spark, data_dir)
    return statistics.compute_aal_by_location(
        *reader.ground_up_and_gross("locationid", "loss")
    )


def aal_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ground-up occurrence counts and average annual loss by peril and calendar month to show seasonality."""
    return statistics.compute_aal_by_month(
        DataFolder(spark, data_dir).ground_up(*EP_COLUMNS, "peril")
    )


def loss_cost_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the technical rate by zone and peril: ground-up average annual loss per 1000 of insured value."""
    reader = DataFolder(spark, data_dir)
    return breakdowns.compute_loss_cost_by_zone(
        reader.ground_up("locationid", "peril", "loss"), reader.locations()
    )


def occurrence_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of loss-causing occurrences per year for each peril to show clustering."""
    return statistics.compute_occurrence_frequency(
        DataFolder(spark, data_dir).ground_up(*EP_COLUMNS, "peril")
    )


def lob_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise covariance and correlation of annual ground-up losses between known lines of business."""
    reader = DataFolder(spark, data_dir)
    return statistics.compute_lob_correlation(
        reader.ground_up("periodid", "lobname", "loss"), lobs=reader.lobs()
    )


def approx_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of row-level ground-up and gross losses for each line of business."""
    losses = DataFolder(spark, data_dir).both("lobname", "loss")
    return statistics.estimate_loss_quantiles(losses, ["perspective", "lobname"])
