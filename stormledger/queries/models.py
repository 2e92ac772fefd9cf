"""Queries that fit models to losses and locations. They have no SQL equivalent, so tests measure their accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormledger.models import locations, plausibility, policy_terms, scenarios, tail
from stormledger.operators.lobs import filter_known_lobs
from stormledger.plans.report_tables import EP_COLUMNS, LOB_EP_COLUMNS
from stormledger.queries.data_folder import DataFolder


def fit_tail_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a generalized Pareto tail to each LOB's largest ground-up occurrences to smooth and extrapolate its curve."""
    reader = DataFolder(spark, data_dir)
    return tail.fit_pareto_tails(
        filter_known_lobs(reader.ground_up(*LOB_EP_COLUMNS), reader.lobs())
    )


def predict_gross_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict gross location losses from ground-up losses, for use when only a ground-up run is available."""
    reader = DataFolder(spark, data_dir)
    return policy_terms.predict_gross_loss(
        *reader.ground_up_and_gross(*EP_COLUMNS, "locationid")
    )


def predict_location_aal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict average annual loss from location attributes, for quoting without running the catastrophe model."""
    reader = DataFolder(spark, data_dir)
    return locations.predict_location_aal(
        reader.ground_up("locationid", "loss"), reader.locations()
    )


def impute_building_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a building value for every location row so missing values can be imputed before a load."""
    return locations.impute_building_values(DataFolder(spark, data_dir).locations())


def event_scenario_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalog events into eight clusters by their loss share per LOB, for selecting stress scenarios."""
    reader = DataFolder(spark, data_dir)
    return scenarios.cluster_events(
        reader.ground_up("eventid", "lobname", "loss"), reader.lobs()
    )


def flag_implausible_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ground-up location losses that are anomalous for their event, area and building, with a reason for each."""
    reader = DataFolder(spark, data_dir)
    return plausibility.flag_implausible_losses(
        reader.ground_up(*EP_COLUMNS, "locationid", "peril"), reader.locations()
    )
