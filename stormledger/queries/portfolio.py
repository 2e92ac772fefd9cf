"""Portfolio management queries: gross tail risk allocation and reinsurance analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormledger.operators import allocation, reinsurance
from stormledger.operators.insurance_terms import Terms, apply_terms
from stormledger.operators.lobs import filter_known_lobs
from stormledger.operators.location_changes import CHANGE_SCHEMA
from stormledger.operators.roll_forward import roll_forward
from stormledger.plans.report_tables import EP_COLUMNS, LOB_EP_COLUMNS
from stormledger.queries.data_folder import DataFolder


def tail_share_by_lob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the gross tail loss at each return period to LOBs based on their losses in the tail periods."""
    return allocation.allocate_tail_by_lob(
        DataFolder(spark, data_dir).gross("periodid", "lobname", "loss")
    )


def tail_share_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by their contribution to the 250-year gross tail loss."""
    return allocation.allocate_tail_by_location(
        DataFolder(spark, data_dir).gross("periodid", "locationid", "loss")
    )


def marginal_lob_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reduction in gross return-period losses from excluding each LOB, and its diversification benefit."""
    reader = DataFolder(spark, data_dir)
    return allocation.compute_marginal_lob_impact(
        reader.gross(*LOB_EP_COLUMNS), lobs=reader.lobs()
    )


def prune_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select five accounts to remove, each the top contributor to the remaining 250-year gross tail loss."""
    reader = DataFolder(spark, data_dir)
    return allocation.prune_accounts(
        reader.gross("periodid", "locationid", "loss"), reader.locations()
    )


def layer_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected loss of four excess-of-loss layers on gross occurrences, with one reinstatement."""
    return reinsurance.price_layers(DataFolder(spark, data_dir).gross(*EP_COLUMNS))


def aep_net_of_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portfolio's gross, ceded and net AEP losses under the four excess-of-loss layers."""
    return reinsurance.compute_aep_net_of_layers(
        DataFolder(spark, data_dir).gross(*EP_COLUMNS)
    )


def solve_attachment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for the per-occurrence retention at which each LOB cedes 5, 10, 25 and 50 percent of its gross loss."""
    reader = DataFolder(spark, data_dir)
    return reinsurance.solve_attachments(
        filter_known_lobs(reader.gross(*LOB_EP_COLUMNS), reader.lobs()), ["lobname"]
    )


def apply_policy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's payout per occurrence after policy terms.

    Applies a 1,000 deductible, a 100,000 location limit and a 150,000 account limit.
    """
    reader = DataFolder(spark, data_dir)
    terms = Terms(deductible=1000, location_limit=100_000, account_limit=150_000)
    return apply_terms(
        reader.ground_up(*EP_COLUMNS, "locationid"), reader.locations(), terms
    )


def roll_forward_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ground-up return-period losses both as modeled and scaled for later changes in insured values."""
    reader = DataFolder(spark, data_dir)
    losses = reader.ground_up(*EP_COLUMNS, "locationid", "peril")
    return roll_forward(
        losses, reader.locations(), reader.read("location_changes", *CHANGE_SCHEMA)
    )
