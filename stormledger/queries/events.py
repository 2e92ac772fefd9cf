"""Queries for event, occurrence and period loss tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormledger.operators import events
from stormledger.operators.hours_clause import compute_hours_clause_claims
from stormledger.operators.lobs import filter_known_lobs
from stormledger.operators.losses import OCCURRENCE, build_year_loss_table
from stormledger.plans.exports import export_event_losses
from stormledger.plans.report_tables import EP_COLUMNS, LOB_EP_COLUMNS, PLT_COLUMNS
from stormledger.queries.data_folder import DataFolder
from stormledger.settings import GROUND_UP
from stormledger.workspace import new_work_path


def event_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ground-up loss per occurrence, numbered in descending loss order, and return the exported rows."""
    return export_event_losses(
        spark,
        DataFolder(spark, data_dir).loss_paths[GROUND_UP],
        new_work_path(spark, "events"),
    )


def event_losses_undated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum losses across dates per LOB, period and event, with the largest single-date loss for comparison."""
    return events.aggregate_undated_event_losses(
        DataFolder(spark, data_dir).ground_up(*LOB_EP_COLUMNS), ["lobname"]
    )


def event_losses_location_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event losses per LOB using only each location's maximum loss."""
    losses = DataFolder(spark, data_dir).ground_up(
        "periodid", "eventid", "lobname", "locationid", "loss"
    )
    return events.aggregate_location_max_event_losses(losses, ["lobname"])


def period_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each period's maximum and total occurrence loss at LOB and portfolio level, ground-up and gross."""
    return build_year_loss_table(
        DataFolder(spark, data_dir).both(*OCCURRENCE, "lobname", "loss"),
        ["perspective"],
    )


def lookup_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period loss table records for the event with the most rows, ordered by period."""
    return events.trace_event(DataFolder(spark, data_dir).ground_up(*PLT_COLUMNS))


def top_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten occurrences by loss for each known LOB, ground-up and gross."""
    reader = DataFolder(spark, data_dir)
    losses = filter_known_lobs(
        reader.both(*OCCURRENCE, "lobname", "loss"), reader.lobs()
    )
    return events.get_largest_occurrences(losses, ["perspective", "lobname"])


def successive_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute differences between consecutive sorted gross occurrence losses to detect gaps and plateaus."""
    return events.compute_event_loss_deltas(
        DataFolder(spark, data_dir).gross(*EP_COLUMNS)
    )


def occurrence_return_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the return period on the OEP curve for each occurrence with a positive ground-up loss."""
    return events.compute_occurrence_return_periods(
        DataFolder(spark, data_dir).ground_up(*EP_COLUMNS)
    )


def event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each catalog event's annual rate and the mean and standard deviation of its ground-up loss."""
    return events.summarize_events(DataFolder(spark, data_dir).ground_up(*EP_COLUMNS))


def approx_event_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of damaged locations per event."""
    return events.estimate_footprints(
        DataFolder(spark, data_dir).ground_up("eventid", "locationid", "loss")
    )


def hours_clause_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group gross event losses into 72-hour claims, following the reinsurance hours clause."""
    return compute_hours_clause_claims(
        DataFolder(spark, data_dir).gross(*EP_COLUMNS, "peril")
    )
